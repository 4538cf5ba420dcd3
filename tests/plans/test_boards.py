"""Test board behaviour across refresh cycles. Board contents are tested separately against the reference SQL."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from kerbside import jobs
from kerbside.clock import AS_OF
from kerbside.plans.boards.refresh import BOARDS
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.schemas import SchemaMismatchError
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    REFERENCE_SQL_FILES,
    assert_matches_sql,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.support.faults import commit_path, stopped
from tests.support.plans import get_query_plan
from tests.support.tables import SourceFolder, at, order, ping

MINUTE = timedelta(minutes=1)


def stored(source, board: str) -> KeyedTable:
    return KeyedTable(source.store, BOARDS[board])


def get_feed_offset(source, board: str) -> str:
    return stored(source, board).notes["positions"]["delivery_orders"]


def make_attendance_row(attendance_id: int, day: int, status: int) -> dict:
    rider_day_key = {"rider_id": 2, "attendance_date": date(2025, 3, day)}
    return {"attendance_id": attendance_id, "attendance_status": status} | rider_day_key


@pytest.mark.parametrize(
    "name", [name for name, board in BOARDS.items() if board.feeds]
)
def test_incremental_refresh_with_out_of_order_rows_matches_reference_sql(
    source, nothing_broadcast, written_plans, name
):
    tables = generate_edge_case_tables(seed=2)
    feed_tables = {feed.table for feed in BOARDS[name].feeds}
    for table, rows in tables.items():
        source.add(table, rows[::2] if table in feed_tables else rows)
    source.run(getattr(jobs, name))
    for table in feed_tables:
        source.add(table, tables[table][1::2])
    assert_matches_sql(source.run(getattr(jobs, name)), source.data_dir, name)
    plans = "".join(written_plans[name])
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "BroadcastExchange", "Generate")
        if node in plans
    ]


def test_cycle_reads_rows_after_offset_and_empty_cycle_preserves_offset(source):
    source.add_one_of_each()
    source.add(
        "delivery_orders",
        [order(1, at("09:00")), order(2, at("09:01")), order(3, at("09:02"))],
    )
    source.run(jobs.clean_order_board, first_position=at("09:00"))
    assert collect_sorted_rows(HeartbeatStore(source.store).read()) == [
        ("clean_order_board", AS_OF, 2, 31)
    ]

    board_df = source.run(jobs.clean_order_board, now=AS_OF + MINUTE)
    assert collect_sorted_rows(board_df.select("order_id")) == [(2,), (3,)]
    assert collect_sorted_rows(HeartbeatStore(source.store).read()) == [
        ("clean_order_board", AS_OF + MINUTE, 0, 31)
    ]
    assert get_feed_offset(source, "clean_order_board") == "2025-03-17T09:02:00"


def test_slot_board_reprocesses_rows_at_offset(source):
    source.add_one_of_each(chain_id=85)
    source.add(
        "delivery_orders",
        [
            order(1, at("09:00"), awb="scheduled"),
            order(2, at("09:01"), awb="scheduled"),
        ],
    )
    source.run(jobs.slot_board)
    source.add("delivery_orders", [order(3, at("09:01"), awb="scheduled")])
    assert source.run(jobs.slot_board).count() == 3
    assert stored(source, "slot_board").last_written == 2


def test_late_rows_are_processed_and_future_timestamps_do_not_advance_offset(source):
    source.add_one_of_each()
    source.add(
        "delivery_orders",
        [order(1, at("10:00"), order_status=5), order(2, at("23:00"))],
    )
    source.run(jobs.clean_order_board)
    assert get_feed_offset(source, "clean_order_board") == "2025-03-17T10:00:00"
    source.add(
        "delivery_orders",
        [order(1, at("09:58")), order(3, at("09:58")), order(4, at("09:00", 4))],
    )
    board_df = source.run(jobs.clean_order_board)
    assert collect_sorted_rows(board_df.select("order_id", "order_status")) == [
        (1, 5),
        (2, 1),
        (3, 1),
        (4, 1),
    ]


@pytest.mark.parametrize("name", ["verification_board", "order_sla_board"])
def test_incremental_cycle_scans_orders_once_and_pushes_down_changed_id_range(
    source, written_plans, name
):
    source.add_one_of_each()
    for key in (1, 7):
        source.add("delivery_orders", [order(key, at("09:00", 16), trip={})])
        source.add(
            "order_verifications",
            [{"order_id": key, "timestamp_updated": at("09:00", 16)}],
        )
        source.run(getattr(jobs, name))
    (scan,) = re.findall(
        r"Location: .*/delivery_orders\.parquet.*\n.*", written_plans[name][-1]
    )
    assert "GreaterThanOrEqual(order_id,7)" in scan


@pytest.mark.parametrize("when", ["before", "after"])
def test_crash_around_commit_does_not_lose_or_duplicate_rows(source, when):
    source.add_one_of_each()
    source.add("delivery_orders", [order(1, at("09:00"))])
    source.add(
        "order_calls",
        [{"call_id": 1, "order_id": 1, "call_to": "rider", "created": at("09:05")}],
    )
    source.run(jobs.order_sla_board)
    source.add("delivery_orders", [order(2, at("09:01"))])
    source.add(
        "order_calls",
        [{"call_id": 2, "order_id": 1, "call_to": "rider", "created": at("09:30")}],
    )
    with stopped(when, commit_path("order_sla_board", 2)):
        source.run(jobs.order_sla_board)
    assert collect_sorted_rows(
        source.run(jobs.order_sla_board).select("order_id", "rider_calls")
    ) == [(1, 2), (2, 0)]


def test_empty_fact_board_cycle_skips_scans(source, monkeypatch):
    source.add_one_of_each()
    source.add("delivery_orders", [order(1, at("09:00"))])
    plans = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, rows, notes, deleted: plans.append(get_query_plan(rows)),
    )
    source.run(jobs.order_fact_board, first_position=at("08:59"))
    source.run(jobs.order_fact_board, first_position=at("09:00"))
    assert "GreaterThan(last_updated,2025-03-17T08:59)" in plans[0]
    assert "GreaterThanOrEqual(update_timestamp,2025-03-17T13:45)" in plans[0]
    assert "Scan parquet" not in plans[1]


def test_open_verifications_are_republished_with_updated_wait_time(source):
    source.add_one_of_each()
    source.add(
        "delivery_orders",
        [order(1, at("09:00"), trip={}), order(2, at("09:00"), trip={})],
    )
    verifications = [
        {"order_id": key, "timestamp_updated": at("09:00"), "is_verified": key - 1}
        for key in (1, 2)
    ]
    source.add("order_verifications", verifications)
    source.run(jobs.verification_board, now=at("10:00"))
    board_df = source.run(jobs.verification_board, now=at("10:30"))
    assert collect_sorted_rows(
        board_df.select("verified_str", "time_past_scheduling")
    ) == [("NO", 150), ("YES", 120)]


def test_geo_exceptions_are_written_sorted_by_cluster_and_time(spark, sample_dir):
    files = sorted(jobs.geo_exception_board(spark, sample_dir).inputFiles())
    rows = [
        (row["cluster_name"], row["scheduled_time"])
        for path in files
        for row in pq.read_table(path).to_pylist()
    ]
    assert len(rows) > 10 and rows == sorted(rows)


def test_performance_board_stores_geo_points_from_separate_location_source(
    spark, source, tmp_path
):
    locations = SourceFolder(tmp_path / "locations")
    locations.add("rider_locations", [ping(1, at("13:00"), latitude=12.6)])
    source.add_one_of_each()
    source.run(jobs.rider_performance_board, locations_dir=locations.data_dir)
    board_df = jobs.read_board(spark, source.store_dir, board="rider_performance_board")
    assert collect_sorted_rows(
        board_df.select("rider_location", "cluster_location", "board_date", "curr_time")
    ) == [((12.6, 77.5), (12.5, 77.5), AS_OF.date(), AS_OF)]


def test_rider_location_board_retains_locations_across_cycles(source):
    tables = generate_edge_case_tables(seed=2, size=60)
    for table in BOARDS["rider_location_board"].sources:
        source.add(table, tables[table][:400])
    source.run(jobs.rider_location_board)
    source.add("rider_locations", tables["rider_locations"][400:])
    for _ in range(2):
        board_df = source.run(jobs.rider_location_board)
        assert_matches_sql(board_df, source.data_dir, "rider_location_board")
        assert stored(source, "rider_location_board").last_written == board_df.count()


def test_refresh_picks_up_backdated_attendance_updates_and_inserts(source):
    boards = ["rider_attendance_board"]
    source.add_one_of_each()
    source.add("rider_attendance", [make_attendance_row(1, 14, 2)])
    source.run(jobs.refresh_all_boards, boards=boards)
    source.add(
        "rider_attendance",
        [make_attendance_row(2, 14, 0), make_attendance_row(3, 13, 5)],
    )
    source.run(jobs.refresh_all_boards, boards=boards, now=AS_OF + MINUTE)
    assert collect_sorted_rows(
        stored(source, boards[0]).read().select("attendance_date", "attendance_str")
    ) == [
        (date(2025, 3, 13), "Weekly off"),
        (date(2025, 3, 14), "Present"),
    ]


def test_single_day_attendance_refresh_leaves_other_days_unchanged(source):
    source.add_one_of_each()
    source.add(
        "rider_attendance",
        [make_attendance_row(1, 16, 0), make_attendance_row(2, 17, 0)],
    )
    source.run(jobs.rider_attendance_board)
    source.add(
        "rider_attendance",
        [make_attendance_row(3, 16, 5), make_attendance_row(4, 17, 5)],
    )
    board_df = source.run(
        jobs.rider_attendance_board, first_day=AS_OF.date(), last_day=AS_OF.date()
    )
    assert [
        status
        for _, status in collect_sorted_rows(
            board_df.select("attendance_date", "attendance_str")
        )
    ] == [
        "Present",
        "Weekly off",
    ]


def test_ticket_board_is_idempotent_and_retains_rows_outside_window(source):
    source.add(
        "tickets",
        [
            {"ticket_id": 1, "closed_date": at("12:00", 10)},
            {"ticket_id": 2, "closed_date": AS_OF},
        ],
    )
    initial_rows = collect_sorted_rows(source.run(jobs.ticket_board))
    rerun_df = source.run(
        jobs.ticket_board, now=at("12:00", 18), cycles=2, interval=timedelta(0)
    )
    assert len(initial_rows) == 2 and collect_sorted_rows(rerun_df) == initial_rows
    assert (
        stored(source, "ticket_board").commit_number,
        stored(source, "ticket_board").last_written,
    ) == (3, 1)


def test_single_refresh_publishes_every_board_in_full(spark, sample_dir):
    heartbeats = jobs.refresh_all_boards(spark, sample_dir).collect()
    assert sorted(heartbeat.board for heartbeat in heartbeats) == sorted(BOARDS)
    for heartbeat in heartbeats:
        row_count, column_count = run_duckdb_query(
            sample_dir, REFERENCE_SQL_FILES[heartbeat.board].read_text()
        ).shape
        assert (heartbeat.cycle_time, heartbeat.row_count) == (
            AS_OF,
            row_count,
        ) and heartbeat.column_count >= column_count


def test_board_failure_is_isolated_and_only_failed_board_is_retried(source):
    boards = ["ticket_board", "slot_board"]
    source.add("tickets", [{"ticket_id": 1, "closed_date": AS_OF}])
    with stopped("before", commit_path("ticket_board", 1)):
        source.run(jobs.refresh_all_boards, boards=boards)
    assert [stored(source, board).commit_number for board in boards] == [0, 1]
    heartbeats_df = source.run(jobs.refresh_all_boards, boards=boards)
    assert [stored(source, board).commit_number for board in boards] == [1, 1]
    assert collect_sorted_rows(heartbeats_df.select("board", "row_count")) == [
        ("slot_board", 0),
        ("ticket_board", 1),
    ]


def test_missing_heartbeat_is_recovered_without_rerunning_cycle(source):
    source.add_one_of_each()
    source.add("delivery_orders", [order(1, at("09:00"))])
    with stopped("after", commit_path("clean_order_board", 1)):
        source.run(jobs.refresh_all_boards, boards=["clean_order_board"])
    heartbeats_df = source.run(jobs.refresh_all_boards, boards=["clean_order_board"])
    assert collect_sorted_rows(heartbeats_df) == [("clean_order_board", AS_OF, 1, 31)]


def test_missing_source_columns_fail_dependent_boards_before_write(spark, source):
    spark.sql("SELECT 1L AS ticket_id").write.mode("overwrite").parquet(
        str(source.folder_of("tickets"))
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        source.run(
            jobs.refresh_all_boards,
            boards=["ticket_board", "slot_board"],
            cycles=2,
            interval=MINUTE / 600,
        )
    assert [type(error) for error in exc_info.value.exceptions] == [SchemaMismatchError]
    assert [
        stored(source, board).commit_number for board in ("ticket_board", "slot_board")
    ] == [0, 2]


def test_rider_deactivated_overnight_is_removed_from_performance_board(source):
    source.add_one_of_each()
    assert source.run(jobs.rider_performance_board, now=at("14:00", 16)).count() == 1
    source.add(
        "riders",
        [{"rider_id": 2, "cluster_id": 2, "rider_status": 0}],
        subfolder="snapshot-0000000001",
    )
    assert source.run(jobs.rider_performance_board).isEmpty()


def test_slot_bounds_are_inclusive_and_exclude_gap_between_slots(source):
    source.add_one_of_each(chain_id=85)
    utc_times = ["03:59", "03:59:30", "04:00"]
    source.add_orders(
        *[{"scheduled_time": at(utc_time)} for utc_time in utc_times], awb="SCHEDULED-1"
    )
    slots = [
        row.slot for row in source.run(jobs.slot_board).orderBy("order_id").collect()
    ]
    assert slots == ["S1 (07:00am-09:30am)", "other", "S2 (09:30am-12:00pm)"]


def test_sla_is_breached_at_exact_threshold(source):
    source.add_one_of_each()
    times = [
        ("08:14:59.999999", "08:45"),
        ("08:15", "08:44:59.999999"),
        ("07:00", "07:30"),
    ]
    source.add_orders(
        *[
            {"pickup_time": at(pickup), "delivered_time": at(delivery)}
            for pickup, delivery in times
        ]
    )
    board_df = source.run(jobs.order_sla_board).select(
        "order_id", "met_pickup_sla", "met_delivery_sla", "met_sla"
    )
    assert collect_sorted_rows(board_df) == [(1, 1, 0, 0), (2, 0, 1, 0), (3, 1, 1, 1)]


def test_shift_start_is_flagged_early_or_late_at_exactly_fifteen_minutes(source):
    source.add_one_of_each()
    start_times = {14: "08:45", 15: "08:45:01", 16: "09:14:59", 17: "09:15"}
    source.add(
        "rider_attendance",
        [
            make_attendance_row(day, day, 0) | {"expected_intime": at("09:00", day)}
            for day in start_times
        ],
    )
    source.add_numbered(
        "rider_sessions",
        [{"in_time": at(start_time, day)} for day, start_time in start_times.items()],
        rider_id=2,
    )
    board_df = source.run(jobs.rider_attendance_board).orderBy("attendance_date")
    assert [row.intime_adherence for row in board_df.collect()] == [
        "Early Intime",
        "",
        "",
        "Late Intime",
    ]
