import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillbook.storage.folders import materialize


@pytest.fixture(scope="session")
def corpus(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls, empty and very long texts, duplicate rows and ids, conflicting columns."""
    return with_conflicting_columns(
        materialize(documents(spark, EDGE_CASE_TEXTS), "odd")
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(documents(spark, []), "none")
