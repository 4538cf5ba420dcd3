"""Test that stateful jobs produce the same result regardless of how their input is split across runs."""

import shutil

import pyarrow.parquet as pq
import pytest

from kerbside import jobs
from kerbside.sources.streams import RewrittenSourceError
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, order, ping

NUM_CHUNKS = 6
GROWING_TABLES = (
    "delivery_orders order_verifications delivery_requests order_calls request_state_log rider_locations"
).split()
INCREMENTAL_JOBS = [
    "order_sla_board",
    "request_timeline_board",
    "verification_board",
    "clean_order_board",
    "rider_location_board",
    "order_daily_merge",
    "order_version_history",
]


def test_future_timestamp_does_not_block_daily_merge(source):
    source.add("delivery_orders", [order(1, at("09:00", 30))])
    source.run(jobs.order_daily_merge)
    source.add("delivery_orders", [order(1, at("09:00")), order(2, at("09:00"))])
    merge_log_df = source.run(jobs.order_daily_merge).orderBy("batch_date")
    assert merge_log_df.select("inserted", "updated", "table_rows").collect() == [
        (2, 0, 2),
        (0, 1, 2),
    ]


def test_calls_at_offset_or_with_null_timestamp_are_counted(source):
    source.add_one_of_each()
    source.add("delivery_orders", [order(1, at("09:00")), order(2, at("09:00"))])
    source.add(
        "order_calls",
        [{"call_id": 1, "order_id": 2, "call_to": "seller", "created": at("09:30")}],
    )
    source.run(jobs.order_sla_board)
    call = {"order_id": 1, "call_to": "rider"}
    source.add(
        "order_calls",
        [call | {"call_id": 2, "created": at("09:30")}, call | {"call_id": 3}],
    )
    assert collect_sorted_rows(
        source.run(jobs.order_sla_board).select("order_id", "rider_calls")
    ) == [(1, 2), (2, 0)]


def test_late_pings_with_lower_ids_update_rider_location_board(source):
    source.add("rider_locations", [ping(10, at("09:00"))])
    source.run(jobs.rider_location_board)
    source.add(
        "rider_locations", [ping(8, at("09:05")), ping(9, at("08:00"), rider_id=3)]
    )
    board_df = source.run(jobs.rider_location_board)
    assert collect_sorted_rows(board_df.select("rider_id", "update_timestamp")) == [
        (2, at("09:05")),
        (3, at("08:00")),
    ]


def test_rewritten_source_file_is_ingested_by_batch_jobs_but_fails_stream(
    spark, source, tmp_path
):
    def overwrite_orders_file(row_count: int) -> None:
        source.add(
            "delivery_orders", [order(key, at("09:00")) for key in range(row_count)]
        )
        shutil.copyfile(
            max(source.folder_of("delivery_orders").iterdir()),
            tmp_path / "delivery_orders.parquet",
        )

    def run(job):
        return job(spark, str(tmp_path), source.store_dir)

    overwrite_orders_file(1)
    for job in (
        jobs.order_version_history,
        jobs.order_daily_merge,
        jobs.stream_order_upsert,
    ):
        run(job)
    overwrite_orders_file(3)
    assert run(jobs.order_version_history).count() == 3
    assert collect_sorted_rows(
        run(jobs.order_daily_merge).select("rows_read", "table_rows")
    ) == [(3, 3)]
    with pytest.raises(RewrittenSourceError):
        run(jobs.stream_order_upsert)
