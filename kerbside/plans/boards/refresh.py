"""Refresh all boards from a single Spark application."""

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from threading import Event
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.clock import AS_OF, schedule_cycles, parse_time
from kerbside.files import HadoopPath
from kerbside.plans.boards import (
    attendance,
    clean_orders,
    geo_exceptions,
    order_facts,
    request_timeline,
    rider_locations,
    rider_performance,
    service_levels,
    slots,
    tickets,
    verifications,
)
from kerbside.plans.boards.cycle import Board
from kerbside.plans.boards.shared_scans import SharedScans
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.publishing import publish_changes, publish_heartbeat
from kerbside.sinks.search_index import SearchIndex, Transport
from kerbside.sources.tables import SourceTables
from kerbside.threads import side_by_side
from kerbside.workspace import open_store, scratch_scope

log = logging.getLogger(__name__)

_BOARDS_AND_JOBS = (
    (slots.BOARD, slots.slot_board),
    (clean_orders.BOARD, clean_orders.clean_order_board),
    (service_levels.BOARD, service_levels.order_sla_board),
    (geo_exceptions.BOARD, geo_exceptions.geo_exception_board),
    (request_timeline.BOARD, request_timeline.request_timeline_board),
    (order_facts.BOARD, order_facts.order_fact_board),
    (rider_performance.BOARD, rider_performance.rider_performance_board),
    (verifications.BOARD, verifications.verification_board),
    (attendance.BOARD, attendance.rider_attendance_board),
    (rider_locations.BOARD, rider_locations.rider_location_board),
    (tickets.BOARD, tickets.ticket_board),
)
BOARDS = {board.name: board for board, _ in _BOARDS_AND_JOBS}
BOARD_JOBS = {board.name: job for board, job in _BOARDS_AND_JOBS}


def refresh_all_boards(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    locations_dir: str | None = None,
    now: datetime = AS_OF,
    boards: Sequence[str] = tuple(BOARDS),
    cycles: int | None = 1,
    interval: timedelta | None = None,
    first_position: datetime | None = None,
    look_back: bool = False,
    index: Transport | None = None,
) -> DataFrame:
    """Refresh the boards concurrently and return their heartbeats.

    With multiple cycles (`None` runs indefinitely), each board refreshes at its own interval unless `interval`
    is given. A failure is logged and does not block other boards; the next cycle retries from the same
    checkpoint. Errors from each board's final cycle are raised at the end as an `ExceptionGroup`. Rerunning
    with the same `now` recomputes only the failed boards.

    A new board starts from `first_position`, or does a full load if it is None. With `look_back` it instead starts
    from midnight (slots and clean orders), one day ago (parcels) or five minutes ago. If `index` is given, each cycle
    also publishes the board's changes to the search index of the same name, and its heartbeat to `heartbeats`.
    """
    selected_boards = [BOARDS[name] for name in dict.fromkeys(boards)]
    store = open_store(spark, store_dir)
    stop_event = Event()

    def run_board_cycles(board: Board) -> Exception | None:
        for cycle_time in schedule_cycles(
            now, interval or board.interval, cycles, stop_event
        ):
            error = refresher.attempt(board, cycle_time)
        return error

    wrap_thread_target = inheritable_thread_target(spark)
    with scratch_scope(), ThreadPoolExecutor(len(BOARDS)) as pool:
        refresher = BoardRefresher(
            store,
            data_dir,
            locations_dir,
            first_position,
            now if look_back else None,
            index,
        )
        refresher.check_sources(selected_boards)
        try:
            futures = [
                pool.submit(wrap_thread_target(run_board_cycles), board)
                for board in selected_boards
            ]
            errors = [error for future in futures if (error := future.result())]
        finally:
            stop_event.set()
    if errors:
        raise ExceptionGroup("Some boards are not up to date", errors)
    return HeartbeatStore(store).read().where(col("board").isin(*boards))


def read_board(spark: SparkSession, store_dir: str, *, board: str) -> DataFrame:
    """Read a stored board as of its last committed cycle."""
    return KeyedTable(HadoopPath(spark, store_dir), BOARDS[board]).read()


@dataclass
class BoardRefresher:
    """Runs individual refresh cycles for the boards in one store. See `refresh_all_boards` for the options."""

    store: HadoopPath
    data_dir: str
    locations_dir: str | None = None
    first_position: datetime | None = None
    look_back_from: datetime | None = None
    index: Transport | None = None
    _sound_sources: set[str] = field(default_factory=set, init=False)
    _shared: SharedScans = field(init=False)

    def __post_init__(self) -> None:
        self._shared = SharedScans(self.store.spark)

    def check_sources(self, boards: Iterable[Board]) -> None:
        """Validate each distinct source's schema up front. A mismatch only fails the refreshes that use that source."""

        def try_validate(source: str) -> None:
            with suppress(Exception):
                self._check(source)

        side_by_side(
            self.store.spark,
            try_validate,
            {source for board in boards for source in board.sources},
        )

    def attempt(self, board: Board, cycle_time: datetime) -> Exception | None:
        """Run one board cycle and return its error, if any. A committed cycle is republished but not recomputed."""
        try:
            with scratch_scope(), self._shared.used_by(board.name):
                self._refresh(board, cycle_time)
                if self.index:
                    table = KeyedTable(self.store, board)
                    publish_changes(table, SearchIndex(board.name, self.index))
                    publish_heartbeat(table, cycle_time, self.index)
        except Exception as error:
            log.exception("%s failed in its cycle of %s", board.name, cycle_time)
            error.add_note(f"in {board.name}")
            return error
        return None

    def _check(self, source: str) -> None:
        """Raise if a source does not match its declared schema. Successful validations are cached."""
        if source not in self._sound_sources:
            SourceTables(
                self.store.spark, self.data_dir, rider_locations=self.locations_dir
            ).check(source)
            self._sound_sources.add(source)

    def _refresh(self, board: Board, cycle_time: datetime) -> None:
        for source in board.sources:
            self._check(source)
        table = KeyedTable(self.store, board)
        if parse_time(table.notes.get("cycle_time")) == cycle_time:
            HeartbeatStore(self.store).beat(table, cycle_time)
        else:
            options = self._options(board)
            BOARD_JOBS[board.name](
                self.store.spark,
                self.data_dir,
                self.store.path,
                now=cycle_time,
                **options,
            )

    def _options(self, board: Board) -> dict[str, Any]:
        initial_watermark = (
            board.look_back(self.look_back_from)
            if self.look_back_from
            else self.first_position
        )
        options: dict[str, Any] = (
            {"first_position": initial_watermark} if board.feeds else {}
        )
        if "rider_locations" in board.lookups:
            options["locations_dir"] = self.locations_dir
        return options
