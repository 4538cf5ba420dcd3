import os
from collections import defaultdict
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.session import build_session
from kerbside.sinks.keyed_table import KeyedTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.plans import changed_settings, get_query_plan
from tests.support.tables import SourceFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kerbside-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: about 2,700 orders over two weeks."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    source_folder = SourceFolder(tmp_path_factory.mktemp("awkward"))
    for table_name, rows in generate_edge_case_tables().items():
        source_folder.add(table_name, rows[: len(rows) // 2])
        source_folder.add(table_name, rows[len(rows) // 2 :])
    return source_folder.data_dir


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark, tmp_path) -> SourceFolder:
    return SourceFolder(tmp_path)


@pytest.fixture
def configure(spark):
    """Override Spark session configs for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


@pytest.fixture
def nothing_broadcast(configure) -> None:
    """Disable automatic broadcast joins, as if every table exceeded the threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def written_plans(monkeypatch, configure) -> dict[str, list[str]]:
    """Capture the query plan of every write, per keyed table. The DataFrame a dashboard job returns is only a table scan."""
    plans = defaultdict(list)
    original_write = KeyedTable._write

    def capture_plan_and_write(table: KeyedTable, df):
        plans[table.layout.name].append(get_query_plan(df))
        return original_write(table, df)

    configure("spark.sql.maxMetadataStringLength", 10_000)
    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    return plans
