"""Tests that boards refreshed together share scans and produce the same results as standalone refreshes."""

from datetime import datetime
from math import nan
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbside import jobs
from kerbside.plans.boards.refresh import BOARD_JOBS, BOARDS, BoardRefresher
from kerbside.sinks.keyed_table import KeyedTable
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, order, ping

BOARDS_USING_PINGS = [
    "rider_location_board",
    "order_fact_board",
    "rider_performance_board",
]


@pytest.fixture
def files_read(monkeypatch) -> list[str]:
    """Record the input files of every DataFrame write, listing a file once per write that reads it."""
    input_files = []
    original_init = DataFrameWriter.__init__

    def capture_inputs_and_init(writer, df):
        input_files.extend(df.inputFiles())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_inputs_and_init)
    return input_files


def refresh_and_assert_success(
    refresher: BoardRefresher, boards: list[str], now: datetime
) -> None:
    assert [refresher.attempt(BOARDS[name], now) for name in boards] == [None] * len(
        boards
    )


def get_feed_offsets(source, boards: list[str]) -> list[str | None]:
    return [
        KeyedTable(source.store, BOARDS[name]).notes["positions"]["delivery_orders"]
        for name in boards
    ]


def test_pings_are_scanned_once_across_boards_and_cycles_and_only_latest_checkpoint_is_kept(
    spark, source, files_read
):
    def list_checkpoints() -> set[Path]:
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("kerbside-pings-*/*")
        )

    source.add_one_of_each()
    refresher = BoardRefresher(source.store, source.data_dir)
    existing_checkpoints = list_checkpoints()
    for cycle in (1, 2, 3):
        now = at(f"09:0{cycle}")
        source.add(
            "rider_locations", [ping(cycle, now)], subfolder=f"changes-{cycle:010d}"
        )
        source.add("delivery_orders", [order(1, now)])
        refresh_and_assert_success(refresher, BOARDS_USING_PINGS, now)
    assert (
        sum("rider_locations.parquet/changes-0000000001" in path for path in files_read)
        == 1
    )
    assert len(list_checkpoints() - existing_checkpoints) == 1


def test_shared_refresh_skips_ping_scan_for_empty_fact_board_cycle(source, files_read):
    source.add_one_of_each()
    source.add("rider_locations", [ping(1, at("13:59"))])
    source.run(jobs.refresh_all_boards, boards=["order_fact_board"])
    assert not [path for path in files_read if "rider_locations" in path]


def test_shared_scan_matches_standalone_with_invalid_late_and_deleted_pings_across_midnight(
    spark, source, tmp_path
):
    def simulate_cycles():
        edge_cases = [
            ping(7, None),
            ping(8, at("23:40"), None),
            ping(None, at("23:40"), 3),
            ping(1, at("09:00", 2), 4),
        ]
        source.add(
            "rider_locations",
            [ping(5, at("23:45"), latitude=nan), ping(6, at("23:10"), latitude=13)] * 2
            + edge_cases,
        )
        yield at("23:50")
        late_and_future_pings = [
            ping(9, at("08:00"), latitude=14),
            ping(2, at("00:01", 18), latitude=15),
        ]
        source.add(
            "rider_locations",
            [*late_and_future_pings, ping(3, at("00:00", 18), latitude=16)],
            subfolder="more",
        )
        yield at("23:55")
        yield at("00:02", 18)
        next((source.folder_of("rider_locations") / "more").glob("part-*")).unlink()
        yield at("00:03", 18)

    source.add_one_of_each()
    source.add(
        "riders",
        [
            {
                "rider_id": 3,
                "cluster_id": 2,
                "rider_status": 1,
                "profile": {"first_name": "Bo"},
            }
        ],
    )
    refresher = BoardRefresher(source.store, source.data_dir)
    standalone_dir = str(tmp_path / "alone")
    for now in simulate_cycles():
        source.add("delivery_orders", [order(1, now)])
        refresh_and_assert_success(refresher, BOARDS_USING_PINGS[::-1], now)
        for name in BOARDS_USING_PINGS:
            BOARD_JOBS[name](spark, source.data_dir, standalone_dir, now=now)
            expected = collect_sorted_rows(
                jobs.read_board(spark, standalone_dir, board=name)
            )
            assert (
                expected
                and collect_sorted_rows(
                    jobs.read_board(spark, source.store_dir, board=name)
                )
                == expected
            ), (name, now)


def test_boards_on_same_feed_compute_next_offset_in_one_scan(
    spark, source, monkeypatch
):
    dataframe_cls, scans = type(spark.range(0)), []
    original_first = dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: scans.append(df.inputFiles()) or original_first(df),
    )
    boards = ["slot_board", "clean_order_board", "geo_exception_board"]
    source.add("delivery_orders", [order(1, at("09:00"))])
    source.run(jobs.refresh_all_boards, boards=boards)
    assert len(scans) == 1
    assert get_feed_offsets(source, boards) == ["2025-03-17T09:00:00"] * 3


def test_board_reading_different_rows_or_newer_files_computes_own_offset(source):
    boards = ["clean_order_board", "slot_board", "geo_exception_board"]
    source.add_one_of_each(chain_id=85)
    slot_order = order(1, at("09:00"), awb="scheduled")
    null_timestamp_order = order(2, at("09:00")) | {"last_updated": None}
    source.add("delivery_orders", [slot_order, slot_order, null_timestamp_order])
    refresher = BoardRefresher(
        source.store, source.data_dir, first_position=at("09:00")
    )
    refresh_and_assert_success(refresher, boards[:2], at("10:00"))
    source.add("delivery_orders", [order(3, at("09:30")), order(4, at("23:00"))])
    refresh_and_assert_success(refresher, boards[2:], at("10:00"))
    assert KeyedTable(source.store, BOARDS["slot_board"]).last_written == 1
    assert get_feed_offsets(source, boards) == [
        "2025-03-17T09:00:00",
        "2025-03-17T09:00:00",
        "2025-03-17T09:30:00",
    ]


def test_performance_board_aggregates_by_rider_and_cluster_without_rescanning_feed(
    source, written_plans
):
    source.add_one_of_each()
    moved_to_tomorrow = [
        order(3, at("09:00")),
        order(3, at("09:05"), scheduled_time=at("08:00", 18)),
    ]
    source.add(
        "delivery_orders",
        [
            order(1, at("09:00")),
            order(2, at("09:00"), rider_id=None),
            *moved_to_tomorrow,
        ]
        * 2,
    )
    board_df = source.run(jobs.rider_performance_board)
    assert collect_sorted_rows(
        board_df.select("order_count", "cluster_orders", "cluster_riders")
    ) == [(1, 2, 1)]
    assert "delivery_orders.parquet" not in written_plans["rider_performance_board"][0]
