"""Tests for the CLI. All uploads in this module are dry runs."""

import pyarrow.parquet as pq
import pytest

from tests.support import rows_of, write_tables
from tillbook.cli import main
from tillbook.storage.table import read_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def shop(tmp_path):
    def build_args(**device) -> list[str]:
        source = write_tables(tmp_path, devices=[device], tickets=[{}], lines=[{}])
        return ["--source", source, "--output", f"{tmp_path}/out"]

    return build_args


@pytest.mark.parametrize(
    "command",
    [
        ["export", "2024-01-15"],
        ["sync", "--at", "2024-01-15 12:00"],
        ["due", "--at", "2024-01-15 23:30"],
        ["scheduled", "--run-date", "2024-01-15"],
        ["reconcile", "2", "--as-of", "2024-01-16"],
        ["resume", "--as-of", "2024-01-16"],
    ],
)
def test_delivery_prints_results_and_exits_with_0(shop, capsys, command):
    assert main([*command, *shop(), "--dry-run"]) == 0
    assert "2024-01-15: rows=1 upload=OK http=200" in capsys.readouterr().out


def test_invalid_vat_rate_exits_with_1_unless_overridden(shop, capsys):
    command = ["export", "2024-01-15", *shop(tva="ten"), "--dry-run"]
    assert main(command) == 1
    assert "export FAILED" in capsys.readouterr().out
    assert main([*command, "--vat-rate", "20"]) == 0


def test_loads_settings_from_config_files(shop, tmp_path):
    (tmp_path / "a.conf").write_text(
        "[query]\ntva = 20\n[api]\nurl = https://made-up.invalid/\n"
    )
    config_args = ["--configs", f"{tmp_path}/a.conf"]

    assert (
        main(["export", "2024-01-15", *shop(tva="ten"), *config_args, "--dry-run"]) == 0
    )
    assert ",11.00,9.17,1.83," in next(tmp_path.rglob("*.csv")).read_text()


def test_dry_run_does_not_write_to_real_run_log(shop, tmp_path):
    main(["export", "2024-01-15", *shop(), "--dry-run"])
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["dry-run"]


@pytest.mark.parametrize(
    "command",
    [
        ["export", "yesterday"],
        ["run", "nothing"],
        ["run", "daily_sales", "--set", "x=1"],
    ],
)
def test_invalid_arguments_exit_with_2(shop, command):
    with pytest.raises(SystemExit, match="2"):
        main([*command, *shop()])


def test_runs_job_by_name_with_settings(spark, shop, tmp_path):
    period = "period=2024-01-14..2024-01-15"
    assert main(["run", "daily_row_counts", *shop(), "--set", period]) == 0

    result_df = read_table(spark, f"{tmp_path}/out/daily_row_counts/result")
    assert rows_of(result_df, "n_rows") == [(0,), (1,)]


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "\nvat_return: VAT collected" in capsys.readouterr().out


def test_missing_source_column_fails_export_and_preserves_existing_files(
    shop, tmp_path, capsys
):
    path_args = shop()
    assert main(["run", "export_and_deliver", *path_args]) == 0
    csv_path = next(tmp_path.rglob("*.csv"))
    lines_path = tmp_path / "pos_lines.parquet"
    original_bytes = csv_path.read_bytes()
    pq.write_table(pq.read_table(lines_path).drop_columns("mtt_total"), lines_path)

    assert main(["run", "export_and_deliver", *path_args]) == 1
    assert "NULL|       NULL|export_failed" in capsys.readouterr().out
    assert csv_path.read_bytes() == original_bytes
    assert main(["run", "daily_sales", *path_args]) == 1


def test_truncated_output_reports_omitted_row_count(shop, capsys):
    assert main(["run", "trailing_days", *shop()]) == 0
    assert "... and 10 more rows" in capsys.readouterr().out
