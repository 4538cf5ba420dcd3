import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture(autouse=True)
def session(spark) -> None:
    """Ensure an active SparkSession, which every test in this package uses to build its DataFrames."""


@pytest.fixture
def odd() -> DataFrame:
    return with_conflicting_columns(table("documents", EDGE_CASE_ROWS))


@pytest.fixture
def empty() -> DataFrame:
    return table("documents", [])
