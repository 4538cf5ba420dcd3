"""Streaming tests for crashes, restarts and late data. Stream output is checked against the reference SQL."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from kerbside import jobs
from kerbside.clock import utc_now
from kerbside.files import HadoopPath
from kerbside.functions.times import EPOCH, HOUR
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.streaming import runner
from kerbside.streaming.orders import CURRENT_ORDERS
from kerbside.streaming.positions import GEOFENCE_ALERTS, LATEST_LOCATIONS
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.faults import commit_path, stopped
from tests.support.tables import at, order, ping


@pytest.mark.parametrize(
    "name, when, table",
    [
        ("stream_order_upsert", "before", "stream_order_upsert"),
        ("stream_latest_location", "after", "stream_latest_location"),
        ("stream_geofence_alerts", "after", "stream_geofence_alerts"),
        ("stream_state_timeline", "before", "stream_state_timeline"),
        ("stream_order_sla", "after", "stream_order_sla"),
        ("stream_open_verifications", "after", "stream_unconfirmed_codes"),
        ("stream_order_status_counts", "after", "stream_order_status_counts"),
        ("stream_order_status_counts", "after", "stream_counted_orders"),
        ("stream_active_riders", "after", "stream_active_riders"),
        ("stream_active_riders", "after", "stream_active_riders_pings"),
        ("stream_tracking_sessions", "before", "stream_tracking_sessions"),
        ("stream_tracking_sessions", "after", "stream_tracking_sessions"),
    ],
)
def test_stream_recovers_from_mid_batch_crash_without_loss_or_duplicates(
    source, name, when, table
):
    for source_table, rows in generate_edge_case_tables(seed=4, size=200).items():
        source.add(source_table, rows[::2])
        source.add(source_table, rows[1::2])
    with stopped(when, commit_path(table, 2)):
        source.run(getattr(jobs, name))
    assert_matches_sql(source.run(getattr(jobs, name)), source.data_dir, name)


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, sample_dir, tmp_path
):
    store = HadoopPath(spark, str(tmp_path))
    for _ in range(2):
        jobs.stream_order_upsert(spark, sample_dir, store.path)
        assert KeyedTable(store, CURRENT_ORDERS).commit_number == 3
    (heartbeat,) = HeartbeatStore(store).read().collect()
    assert (heartbeat.board, heartbeat.column_count) == (
        "stream_order_upsert",
        28,
    ) and heartbeat.row_count > 0


def test_late_ping_merges_sessions_and_duplicate_is_ignored(source):
    source.add(
        "rider_locations",
        [ping(1, at("09:00")), ping(2, at("09:30")), ping(3, at("12:00"))],
    )
    assert source.run(jobs.stream_tracking_sessions).count() == 3
    source.add("rider_locations", [ping(4, at("09:15")), ping(5, at("09:00"))])
    assert collect_sorted_rows(source.run(jobs.stream_tracking_sessions)) == [
        (2, at("09:00"), at("09:30"), 3),
        (2, at("12:00"), at("12:00"), 1),
    ]


@pytest.mark.parametrize(
    "name, counted", [("stream_tracking_sessions", 4), ("stream_active_riders", 12)]
)
def test_late_pings_are_never_dropped_and_batch_reads_only_affected_hours(
    source, written_plans, name, counted
):
    source.add_one_of_each()
    source.add(
        "rider_locations",
        [ping(1, at("09:30", 10)), ping(2, at("09:30", 14)), ping(3, at("09:30"))],
    )
    source.run(getattr(jobs, name))
    source.add("rider_locations", [ping(4, at("09:30", 10)), ping(5, at("09:31", 10))])
    assert (
        sum(row.pings for row in source.run(getattr(jobs, name)).collect()) == counted
    )
    assert (
        f"EqualTo(hour,{(at('09:00', 10) - EPOCH) // HOUR})" in written_plans[name][-1]
    )
    assert not list(Path(source.store_dir).glob("*/checkpoint/state"))


def test_future_dated_ping_is_deferred_until_its_event_time(source):
    def get_latest_location(time_of_day: str) -> list[tuple]:
        return collect_sorted_rows(
            source.run(jobs.stream_latest_location, now=at(time_of_day)).select(
                "location_id", "pings", "silent"
            )
        )

    source.add("rider_locations", [ping(1, at("09:00")), ping(2, at("10:00:05"))])
    assert get_latest_location("10:00") == [(1, 1, True)]
    assert get_latest_location("10:05") == [(2, 2, False)]
    source.add("rider_locations", [ping(3, at("09:30"))])
    assert get_latest_location("10:06") == [(2, 3, False)]
    assert KeyedTable(source.store, LATEST_LOCATIONS).read().count() == 1


def test_heartbeat_missed_in_crash_is_written_on_restart(source):
    source.run(jobs.stream_order_upsert)
    source.add("delivery_orders", [order(1, at("09:00")), order(2, at("09:00"))])
    with stopped("after", commit_path("stream_order_upsert", 2)):
        source.run(jobs.stream_order_upsert)
    source.run(jobs.stream_order_upsert)
    assert collect_sorted_rows(
        HeartbeatStore(source.store).read().select("row_count")
    ) == [(2,)]


def test_duplicate_ping_does_not_write_duplicate_alert(source):
    source.add_one_of_each()
    source.add("rider_locations", [ping(1, at("09:00"), latitude=13)])
    source.run(jobs.stream_geofence_alerts)
    source.add(
        "rider_locations",
        [ping(2, at("09:00"), latitude=13), ping(3, at("09:01"), latitude=13)],
    )
    assert source.run(jobs.stream_geofence_alerts).count() == 2
    assert KeyedTable(source.store, GEOFENCE_ALERTS).last_written == 1


def test_open_verifications_age_without_new_input_and_stay_closed(source):
    def make_verification(
        order_id: int, time_of_day: str, is_verified: int | None
    ) -> dict:
        return {
            "order_id": order_id,
            "timestamp_updated": at(time_of_day),
            "is_verified": is_verified,
        }

    def get_wait_times(now) -> list[tuple]:
        return collect_sorted_rows(
            source.run(jobs.stream_open_verifications, now=now).select(
                "order_id", "waiting_minutes"
            )
        )

    source.add("delivery_orders", [order(1, at("09:00")), order(2, at("09:00"))])
    source.add(
        "order_verifications",
        [make_verification(1, "09:00", 0), make_verification(2, "09:10", 0)],
    )
    assert get_wait_times(at("10:00")) == [(1, 60), (2, 50)]
    assert get_wait_times(at("10:05")) == [(1, 65), (2, 55)]
    source.add("order_verifications", [make_verification(2, "10:06", None)])
    source.add(
        "order_verifications",
        [make_verification(2, "09:30", 0), make_verification(1, "08:30", 1)],
    )
    assert get_wait_times(at("10:10")) == [(1, 100)]
    assert get_wait_times(at("00:01", 18)) == []


def test_live_stream_ingests_new_files_and_uses_wall_clock_time(
    spark, source, monkeypatch
):
    monkeypatch.setattr(runner, "CYCLE_INTERVAL", timedelta(seconds=0.2))
    hour = timedelta(hours=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_latest_location,
            spark,
            source.data_dir,
            source.store_dir,
            live=True,
        )
        try:
            wait_until(lambda: KeyedTable(source.store, LATEST_LOCATIONS).commit_number)
            source.add(
                "rider_locations",
                [ping(key, utc_now() + key * hour, rider_id=key) for key in (-1, 0, 1)],
            )
            wait_until(lambda: KeyedTable(source.store, LATEST_LOCATIONS).last_written)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result().select("rider_id", "silent")) == [
        (-1, True),
        (0, False),
    ]


def wait_until(condition, timeout_seconds: float = 60) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)
