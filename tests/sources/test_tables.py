from datetime import date

import pytest

from kerbside import jobs
from kerbside.sources.schemas import SchemaMismatchError
from kerbside.sources.tables import SourceTables
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_query_plan


def test_reads_partitioned_table(spark, sample_dir, tmp_path):
    unpartitioned_df = SourceTables(spark, sample_dir).read("rider_attendance")
    unpartitioned_df.write.partitionBy("attendance_date").parquet(
        str(tmp_path / "rider_attendance.parquet")
    )
    partitioned_tables = SourceTables(spark, str(tmp_path))
    partitioned_tables.check("rider_attendance")
    assert collect_sorted_rows(
        partitioned_tables.read("rider_attendance").select(*unpartitioned_df.columns)
    ) == collect_sorted_rows(unpartitioned_df)


def test_schema_check_reports_all_mismatched_columns(spark, tmp_path):
    spark.sql("SELECT 1L AS call_id, '1' AS order_id, '' AS call_to").write.parquet(
        f"{tmp_path}/order_calls.parquet"
    )
    with pytest.raises(
        SchemaMismatchError,
        match="order_id should be bigint but is string; created .* is missing",
    ):
        SourceTables(spark, str(tmp_path)).check("order_calls")


def test_report_prunes_unused_columns(spark, sample_dir):
    columns = "order_id:bigint,last_updated:timestamp_ntz,locality:string"
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(
        jobs.approx_busy_localities(spark, sample_dir)
    )


def test_daily_orders_push_order_id_range_down_to_scan(spark, sample_dir):
    day = date(2025, 3, 17)
    plan = get_query_plan(
        SourceTables(spark, sample_dir).current_orders_on("order_time", day, day)
    )
    assert "GreaterThanOrEqual(order_id," in plan and plan.index(
        "LeftSemi"
    ) > plan.index("WindowGroupLimit")
