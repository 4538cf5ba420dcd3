"""Tests for timestamp-based polling, extract archiving, and the refresh loop from sources to the search index."""

import json
import re
from dataclasses import dataclass, field
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

import tests
from kerbside import jobs
from kerbside.plans.feeds import archive
from kerbside.plans.feeds.replay import build_replay_table_spec
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan
from tests.support.tables import at, order

cloudpickle.register_pickle_by_value(tests)


@dataclass(frozen=True)
class FakeSearchService:
    """Fake search service that stores each document as a file and can reject requests for one index."""

    folder: Path
    refused: str | None = None

    def __call__(self, method: str, path: str, body: str) -> tuple[int, str]:
        index = path.partition("/")[0]
        lines = iter(body.splitlines())
        items = []
        if index == self.refused:
            return 403, "refused"
        for line in lines if method == "POST" else []:
            ((action, metadata),) = json.loads(line).items()
            (self.folder / f"{index}.{metadata['_id']}").write_text(
                next(lines) if action == "index" else "null"
            )
            items.append({action: {"status": 200}})
        return 200, json.dumps({"items": items})

    def values(self, index: str, field_name: str) -> dict:
        documents = {
            path.suffix[1:]: json.loads(path.read_text())
            for path in self.folder.glob(f"{index}.*")
        }
        return {
            doc_id: document[field_name]
            for doc_id, document in documents.items()
            if document
        }


@dataclass(frozen=True)
class FakePollingSource:
    """Fake source that reads only new files for tables with an offset column, and all rows for other tables."""

    data_dir: str
    listings: dict = field(default_factory=dict)

    def read(self, spark, table, offset_column, after, now):
        arrivals = SourceTables(spark, self.data_dir).arrivals(
            table, self.listings.get(table) if offset_column else None
        )
        self.listings[table] = arrivals.listing
        return arrivals.new(), None


def test_timestamp_offset_misses_late_arriving_versions(source):
    versions = [
        (1, "09:00", "09:00:10"),
        (1, "09:01", "09:05:01"),
        (2, "09:02", "09:05"),
        (3, "09:02", "09:06"),
    ]
    source.add(
        "delivery_orders",
        [order(key, at(updated)) for key, updated, _ in versions]
        + [order(4, at("10:00"))] * 2,
    )
    arrivals = [
        {"order_id": key, "stamp": at(updated), "arrived_at": at(arrived)}
        for key, updated, arrived in versions
    ]
    source.add(
        "feed_arrivals", [arrival | {"feed": "delivery_orders"} for arrival in arrivals]
    )
    result_df = source.run(jobs.board_after_cycles)
    assert collect_sorted_rows(
        result_df.select("record_id", "stored_at", "missed_versions", "verdict")
    ) == [
        (1, at("09:01"), 1, "stale"),
        (2, at("09:05"), 0, "current"),
        (3, None, 1, "absent"),
        (4, at("10:00"), 0, "current"),
    ]
    assert KeyedTable(source.store, build_replay_table_spec(ORDER_FEED)).notes == {
        "position": "2025-03-17T10:00:00"
    }
    slow_poll_df = source.run(
        jobs.board_after_cycles,
        interval=timedelta(minutes=10),
        first_position=at("09:01"),
    )
    assert [row.verdict for row in slow_poll_df.orderBy("record_id").collect()] == [
        "absent",
        "current",
        "current",
        "current",
    ]


def test_replay_shuffles_full_rows_once_without_joining_arrivals(
    source, nothing_broadcast, written_plans
):
    source.add("delivery_orders", [order(1, at("09:00")), order(1, at("09:05"))])
    result_df = source.run(jobs.board_after_cycles)
    (plan,) = written_plans["replayed_delivery_orders"]
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert sum("locality" in columns for columns in shuffle_inputs) == 1
    assert "feed_arrivals" not in plan + get_query_plan(result_df)


@pytest.mark.parametrize("first_position", [None, at("08:00")])
def test_replay_deduplicates_and_keeps_versions_with_null_key_or_timestamp(
    source, first_position
):
    without_timestamp = [
        order(key, at("09:00"), order_status=4) | {"last_updated": None}
        for key in (1, 2)
    ]
    with_timestamp = [
        order(1, at("09:00"), locality="Quay"),
        order(None, at("09:01")),
        order(None, at("09:02:30")),
    ]
    source.add("delivery_orders", (without_timestamp + with_timestamp) * 2)
    result_df = source.run(jobs.board_after_cycles, first_position=first_position)
    assert set(collect_sorted_rows(result_df.drop("feed"))) == {
        (None, None, None, None, at("09:02:30"), 1, 0, "absent"),
        (1, at("09:00"), 1, at("09:00"), at("09:00"), 1, 0, "current"),
        (2, None, None if first_position else 4, None, None, None, 0, "absent"),
    }
    board_df = KeyedTable(source.store, build_replay_table_spec(ORDER_FEED)).read()
    expected = [
        (None, at("09:02:30"), None, at("09:03")),
        (1, at("09:00"), "Quay", at("09:00")),
    ]
    expected += [] if first_position else [(2, None, None, None)]
    assert_same_rows(
        collect_sorted_rows(
            board_df.select("order_id", "last_updated", "locality", "stored_at")
        ),
        expected,
    )


def test_archive_deduplicates_rewrites_only_affected_partitions_and_recovers_from_failure(
    source, monkeypatch
):
    def list_partition_files(day: int) -> list[Path]:
        partition_dir = Path(
            source.store_dir,
            "feed_archive/delivery_orders.parquet",
            f"stamp_date=2025-03-{day}",
        )
        return sorted(partition_dir.glob("part-*"))

    source.add(
        "delivery_orders", [order(1, at("09:00", 15)), order(2, at("09:00", 16))] * 2
    )
    source.run(jobs.archive_feeds)
    unaffected_files = list_partition_files(16)
    source.add(
        "delivery_orders", [order(1, at("09:00", 15)), order(1, at("10:00", 15))]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "write_partitions", lambda *_: 1 / 0)
        source.run(jobs.archive_feeds)
    for _ in range(2):
        assert collect_sorted_rows(source.run(jobs.archive_feeds).drop("feed")) == [
            (date(2025, 3, 15), 2, 1, at("09:00", 15), at("10:00", 15)),
            (date(2025, 3, 16), 1, 1, at("09:00", 16), at("09:00", 16)),
        ]
    assert (
        list_partition_files(16) == unaffected_files
        and len(list_partition_files(15)) == 1
    )


def test_archive_shuffles_and_sorts_once_and_splits_large_partitions(
    source, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan_and_init(writer, df):
        plans.append(get_query_plan(df))
        original_init(writer, df)

    source.add("delivery_orders", [order(key, at("09:00")) for key in range(30)] * 2)
    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan_and_init)
    monkeypatch.setattr(archive, "ROWS_PER_TASK", 20)
    assert collect_sorted_rows(
        source.run(jobs.archive_feeds).select("versions", "records")
    ) == [(30, 30)]
    order_plans = "".join(plan for plan in plans if "order_status" in plan)
    assert re.findall(r"^\(\d+\) (Exchange|Sort)$", order_plans, re.MULTILINE) == [
        "Exchange",
        "Sort",
    ]
    assert (
        len(
            list(
                Path(source.store_dir).glob(
                    "feed_archive/delivery_orders.parquet/*/part-*"
                )
            )
        )
        == 3
    )


def test_archive_restores_partially_written_partition(source, monkeypatch):
    original_write = archive.write_partitions

    def write_one_row_and_fail(df, *args):
        original_write(df.limit(1), *args)
        raise OSError("stopped by the test")

    source.add("delivery_orders", [order(key, at("09:00")) for key in (1, 2, 3)])
    source.run(jobs.archive_feeds)
    source.add("delivery_orders", [order(4, at("09:00"))])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(archive, "write_partitions", write_one_row_and_fail)
        source.run(jobs.archive_feeds)
    assert collect_sorted_rows(
        source.run(jobs.archive_feeds).select("versions", "records")
    ) == [(4, 4)]


def test_refresh_reads_archive_instead_of_already_archived_extracts(
    spark, source, written_plans
):
    source.add_one_of_each()
    source.add(
        "delivery_orders", [order(1, at("10:00"))], subfolder="changes-0000000001"
    )
    source.run(jobs.order_sla_board)
    jobs.archive_feeds(spark, source.data_dir, source.data_dir)
    source.add(
        "delivery_orders",
        [order(1, at("09:00")), order(2, at("09:00"))],
        subfolder="changes-0000000002",
    )
    board_df = source.run(jobs.order_sla_board)
    assert collect_sorted_rows(board_df.select("order_id", "last_updated")) == [
        (1, at("10:00")),
        (2, at("09:00")),
    ]
    assert (
        f"{source.data_dir}/delivery_orders.parquet]"
        not in written_plans["order_sla_board"][-1]
    )


def test_board_failures_are_isolated_and_each_board_uses_own_initial_offset(
    source, tmp_path
):
    options = {"boards": ["clean_order_board", "order_fact_board"], "look_back": True}
    source.add_one_of_each()
    source.add(
        "delivery_orders",
        [order(1, at("09:00", 16)), order(2, at("09:00")), order(3, at("13:56"))],
    )
    search_service = FakeSearchService(tmp_path)
    with pytest.raises(ExceptionGroup):
        source.run(
            jobs.refresh_all_boards,
            index=FakeSearchService(tmp_path, refused="order_fact_board"),
            **options,
        )
    assert search_service.values("heartbeats", "row_count") == {"clean_order_board": 2}
    source.run(jobs.refresh_all_boards, index=search_service, **options)
    assert search_service.values("order_fact_board", "order_id") == {"3": 3}
