"""End-to-end reporting job: poll the sources, refresh the boards and publish them."""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.clock import AS_OF, CYCLE_INTERVAL, schedule_cycles
from kerbside.files import HadoopPath
from kerbside.plans.boards.refresh import BOARDS, BoardRefresher
from kerbside.plans.feeds.extract import extract_once, live_databases
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.search_index import Transport
from kerbside.sources.databases import Source
from kerbside.threads import side_by_side

log = logging.getLogger(__name__)


def run_reporting_loop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    orders_url: str,
    locations_url: str,
    parcels_url: str,
    index: Transport,
    jdbc_options: Mapping[str, str] | None = None,
    lateness: timedelta = timedelta(0),
    now: datetime = AS_OF,
    cycles: int | None = 1,
    look_back: bool = False,
) -> DataFrame:
    """Extract from the live databases, then refresh and publish the boards, every minute. Return the heartbeats.

    `cycles=None` runs indefinitely. See `extract_sources` and `refresh_all_boards` for the other options.
    """
    store = HadoopPath(spark, store_dir)
    refresher = BoardRefresher(
        store, data_dir, look_back_from=now if look_back else None, index=index
    )
    sources = live_databases(orders_url, locations_url, parcels_url, jdbc_options)
    return run_refresh_cycles(
        schedule_cycles(now, CYCLE_INTERVAL, cycles), sources, refresher, lateness
    )


def run_refresh_cycles(
    cycle_times: Iterable[datetime],
    sources: Mapping[str, Source],
    refresher: BoardRefresher,
    lateness: timedelta = timedelta(0),
) -> DataFrame:
    """Run a cycle at each of `cycle_times`, refreshing the boards that are due or previously failed.

    A failed extract, refresh or publish does not block other work and is retried in the next cycle.
    Failures in the final cycle are raised as an `ExceptionGroup`.
    """
    spark = refresher.store.spark
    next_due = dict.fromkeys(BOARDS, datetime.min)
    errors: list[Exception] = []
    for now in cycle_times:
        errors = []
        try:
            extract_once(
                HadoopPath(spark, refresher.data_dir), sources, now, lateness=lateness
            )
        except Exception as error:
            log.exception("The extract of %s failed", now)
            errors.append(error)
        due_boards = [board for name, board in BOARDS.items() if next_due[name] <= now]
        refresher.check_sources(due_boards)
        for board, error in zip(
            due_boards,
            side_by_side(
                spark, lambda board: refresher.attempt(board, now), due_boards
            ),
        ):
            if error:
                errors.append(error)
            else:
                next_due[board.name] = now + board.interval
    if errors:
        raise ExceptionGroup("The last cycle left something out", errors)
    return HeartbeatStore(refresher.store).read()
