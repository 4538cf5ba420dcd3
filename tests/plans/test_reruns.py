"""Tests that date-partitioned jobs overwrite only the partitions being reprocessed."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from kerbside import jobs
from tests.support.compare import collect_sorted_rows
from tests.support.tables import SourceFolder, at, order, ping

SUNDAY = date(2025, 3, 16)
MONDAY = date(2025, 3, 17)


def delivery(order_id: int, day: int, time_str: str, amount: int, **overrides) -> dict:
    defaults = {
        "order_status": 5,
        "delivered_time": at("09:00", day),
        "amount": Decimal(amount),
    }
    return order(order_id, at(time_str, day), **defaults | overrides)


def test_billing_rerun_overwrites_only_requested_week(source):
    source.add_one_of_each()
    source.add(
        "delivery_orders", [delivery(1, 16, "09:00", 10), delivery(2, 17, "09:00", 20)]
    )
    source.run(jobs.chain_billing_statement)
    source.add(
        "delivery_orders",
        [delivery(1, 16, "10:00", 11), delivery(2, 17, "10:00", 20, order_status=302)],
    )
    corrected_df = source.run(jobs.chain_billing_statement, week_of=date(2025, 3, 12))
    assert collect_sorted_rows(corrected_df.select("week_start", "goods_value")) == [
        (date(2025, 3, 10), 11),
        (MONDAY, 20),
    ]
    assert source.run(jobs.chain_billing_statement, week_of=MONDAY).count() == 1
    assert (
        source.spark.read.parquet(f"{source.store_dir}/chain_billing_statement").count()
        == 1
    )


def test_order_moved_to_another_day_leaves_no_stale_rows_on_disk(spark, source):
    source.add_one_of_each()
    for day in (16, 17):
        source.add("delivery_orders", [order(1, at("09:00", day))])
        export_df = source.run(jobs.order_document_export)
        history_df = source.run(jobs.rider_performance_history)
    stored_df = spark.read.parquet(f"{source.store_dir}/rider_performance_history")
    assert (
        collect_sorted_rows(stored_df.select(*history_df.columns))
        == collect_sorted_rows(history_df)
        and history_df.count() == 1
    )
    lines_df = spark.read.text(f"{source.store_dir}/order_documents")
    assert (
        collect_sorted_rows(lines_df.select("value"))
        == collect_sorted_rows(export_df.select("document"))
        and export_df.count() == 1
    )


def test_performance_history_rerun_overwrites_only_requested_days(source):
    source.add_one_of_each()
    source.add("delivery_orders", [order(1, at("09:00", 16)), order(2, at("09:00"))])
    source.run(jobs.rider_performance_history)
    source.add("delivery_orders", [order(3, at("09:00", 16)), order(4, at("09:00"))])
    history_df = source.run(jobs.rider_performance_history, first_day=MONDAY)
    assert collect_sorted_rows(history_df.select("work_date", "order_count")) == [
        (SUNDAY, 1),
        (MONDAY, 2),
    ]


def test_heatmap_rerun_overwrites_only_requested_days(source):
    source.add("rider_locations", [ping(1, at("09:00", 16)), ping(2, at("09:00"))])
    source.run(jobs.location_heatmap)
    source.add("rider_locations", [ping(3, at("09:00", 16)), ping(4, at("09:00"))])
    tiles_df = source.run(jobs.location_heatmap, last_day=SUNDAY)
    assert collect_sorted_rows(
        tiles_df.where("zoom = 7").select("map_date", "pings")
    ) == [(SUNDAY, 2), (MONDAY, 1)]
    assert Path(
        source.store_dir, "location_heatmap/map_date=2025-03-17/zoom=5"
    ).is_dir()


def test_weekly_coverage_updates_without_historical_pings(spark, source, tmp_path):
    source.add(
        "rider_locations",
        [ping(day, at("09:00", day), rider_id=day) for day in (10, 11, 16)],
    )
    source.run(jobs.approx_rider_coverage)
    today_source = SourceFolder(tmp_path / "today")
    today_source.add(
        "rider_locations",
        [ping(1, at("09:00"), rider_id=16), ping(2, at("09:00"), rider_id=17)],
    )
    coverage_df = jobs.approx_rider_coverage(
        spark, today_source.data_dir, source.store_dir, first_day=MONDAY
    )
    assert collect_sorted_rows(coverage_df)[-1] == (1250, 7750, MONDAY, 2, 2, 3)
