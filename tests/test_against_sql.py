"""Compare each job with its reference SQL on the sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_fleet import generate_edge_case_tables
from tests.support import to_multiset, duck, rows_of, write_tables
from tillbook.catalog import discover_jobs
from tillbook.sql import has_reference_sql, build_reference_sql

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(fleet, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": fleet,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, dataset: str):
        result_df = JOBS[name](spark, folders[dataset])
        return dict(result_df.dtypes), rows_of(result_df)

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in module_tests
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_job, *case) for case in dict.fromkeys(cases)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, folders, name, tables):
    columns, rows = results[name, tables].result()
    reference = duck(folders[tables]).sql(build_reference_sql(name))
    actual = to_multiset(rows)
    expected = to_multiset(reference.fetchall())

    assert list(columns) == list(reference.columns)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    assert bool(rows) == (tables != "empty")


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_documented_schema(results, name, tables):
    markdown = (Path(__file__).parents[1] / "docs" / "results.md").read_text("utf-8")
    documented_schema = re.search(rf"(?s)### `\w+\.{name}`.*?```(.*?)```", markdown)[1]
    columns, _ = results[name, tables].result()

    assert ", ".join(map(" ".join, columns.items())) == " ".join(
        documented_schema.split()
    )
