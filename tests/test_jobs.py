"""Tests common to all jobs: results match the reference SQL, empty tables are handled and query plans scale."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from kerbside import jobs
from kerbside.operators.timelines import MIN_HOT_KEY_ROWS_SETTING
from tests.support.compare import REFERENCE_SQL_FILES, assert_matches_sql
from tests.support.plans import changed_settings, get_query_plan
from tests.support.tables import SourceFolder

JOBS_REQUIRING_ONLY_TABLES = [
    job.__name__
    for job in jobs.JOBS
    if [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    == ["spark", "data_dir"]
]

ADVERSARIAL_SESSION_SETTINGS = {
    # This time zone has a DST transition on 9 March 2025, within the test data's date range.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    MIN_HOT_KEY_ROWS_SETTING: 100,
}


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> dict[str, Future]:
    """Check the jobs for the selected tests only, running them concurrently since each leaves most cores idle."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample_dir):
    def check_job(name: str) -> None:
        assert_matches_sql(getattr(jobs, name)(spark, sample_dir), sample_dir, name)

    return run_checks_concurrently(request, check_job)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    def check_job(name: str) -> DataFrame:
        result_df = getattr(jobs, name)(spark, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, name)
        return result_df

    with changed_settings(spark, ADVERSARIAL_SESSION_SETTINGS):
        return run_checks_concurrently(request, check_job)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = SourceFolder(tmp_path_factory.mktemp("empty")).data_dir

    def check_job(name: str) -> None:
        result_df = getattr(jobs, name)(spark, empty_dir)
        if name in REFERENCE_SQL_FILES:
            assert_matches_sql(result_df, empty_dir, name)
        elif name == "refresh_all_boards":
            assert [heartbeat.row_count for heartbeat in result_df.collect()] == [
                0
            ] * 11
        else:
            assert result_df.collect() == []

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", REFERENCE_SQL_FILES)
def test_job_matches_reference_sql_on_sample_data(on_the_sample, name):
    on_the_sample[name].result()


@pytest.mark.parametrize("name", REFERENCE_SQL_FILES)
def test_job_matches_reference_sql_on_edge_cases_with_scalable_plan(
    on_awkward_rows, name
):
    plan = get_query_plan(on_awkward_rows[name].result())
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "BroadcastExchange", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("name", JOBS_REQUIRING_ONLY_TABLES)
def test_job_runs_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
