"""Scans shared by the boards of one run. The first board to request a scan computes it while the others block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date, datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, max_by, struct, when

from kerbside.clock import midnight
from kerbside.files import ManagedDirectory
from kerbside.functions.riders import has_rider_and_timestamp
from kerbside.functions.times import changed_since, is_on_day
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.tables import SourceTables
from kerbside.workspace import create_scratch_folder

_active_shared_scans: ContextVar[SharedScans | None] = ContextVar(
    "shared_scans", default=None
)


class _CachedSummary(NamedTuple):
    listing: FileListing
    query: DataFrame
    row: Row


class _CachedLastPings(NamedTuple):
    """Cached result of `_get_last_pings` for a `day` and file `listing`, optionally limited to pings from `since`."""

    rows: DataFrame
    folder: ManagedDirectory
    listing: FileListing
    day: date
    since: datetime | None

    def holds_for(
        self, listing: FileListing, day: date, since: datetime | None
    ) -> bool:
        """Return whether the cache covers the request, except for new files, with no source rewritten or deleted."""
        covers_range = self.since is None or (since is not None and self.since <= since)
        is_append_only = (
            listing.extends(self.listing)
            and self.listing.files.keys() <= listing.files.keys()
        )
        return self.day == day and covers_range and is_append_only


class SharedScans:
    """Cache of scan results for boards that read the same sources. A failed scan is retried on the next request."""

    def __init__(self, spark: SparkSession):
        self._folder = create_scratch_folder(spark, "pings")
        self._pings_lock = Lock()
        self._pings: _CachedLastPings | None = None
        self._read_by: dict[str, ManagedDirectory] = {}
        self._summary_locks = {table: Lock() for table in SCHEMAS}
        self._summaries: dict[str, dict[str, _CachedSummary]] = {
            table: {} for table in SCHEMAS
        }

    @staticmethod
    def current() -> SharedScans | None:
        return _active_shared_scans.get()

    @contextmanager
    def used_by(self, board: str) -> Iterator[None]:
        """Activate these shared scans for the board cycle that the current thread runs inside the `with` block."""
        token = _active_shared_scans.set(self)
        try:
            yield
        finally:
            _active_shared_scans.reset(token)
            if board in self._read_by:
                with self._pings_lock:
                    self._remove_if_unused(self._read_by.pop(board))

    def summary(
        self, board: str, table: str, listing: FileListing, query: DataFrame
    ) -> Row:
        """Return a query's single row, reusing any board's latest result for the same query on the same files."""
        with self._summary_locks[table]:
            cache = self._summaries[table]
            hits = (
                entry.row
                for entry in cache.values()
                if entry.listing == listing and entry.query.sameSemantics(query)
            )
            cache[board] = _CachedSummary(
                listing, query, next(hits, None) or query.first()
            )
            return cache[board].row

    def last_pings(
        self, board: str, tables: SourceTables, day: date, since: datetime | None
    ) -> DataFrame:
        """Return at most two pings per rider (see `RefreshCycle.pings`), readable until the board's cycle ends."""
        with self._pings_lock:
            previous, self._pings = self._pings, self._up_to_date(
                tables, day, since and min(since, midnight(day))
            )
            self._read_by[board] = self._pings.folder
            if previous:
                self._remove_if_unused(previous.folder)
            return self._pings.rows

    def _remove_if_unused(self, folder: ManagedDirectory) -> None:
        if folder not in (self._pings.folder, *self._read_by.values()):
            folder.remove()

    def _up_to_date(
        self, tables: SourceTables, day: date, since: datetime | None
    ) -> _CachedLastPings:
        cached = self._pings
        listing = tables.listing("rider_locations")
        if not (cached and cached.holds_for(listing, day, since)):
            pings = tables.timed_pings()
        elif listing == cached.listing:
            return cached
        else:
            increment = tables.arrivals("rider_locations", cached.listing, listing)
            pings = (
                increment.new()
                .where(has_rider_and_timestamp())
                .unionByName(cached.rows)
            )
            since = cached.since
        rows = _get_last_pings(
            pings.where(changed_since("update_timestamp", since, inclusive=True)), day
        )
        folder = self._folder.new_folder("last")
        try:
            rows.write.mode("append").parquet(folder.path)
        except Exception:
            folder.remove()
            raise
        return _CachedLastPings(
            tables.spark.read.schema(rows.schema).parquet(folder.path),
            folder,
            listing,
            day,
            since,
        )


def _get_last_pings(pings: DataFrame, day: date) -> DataFrame:
    """Return each rider's latest ping by event time and last received ping for `day`. They may be the same ping."""
    ping = struct(*pings.columns)
    latest = max_by(ping, struct("update_timestamp", "location_id"))
    last_received = max_by(
        ping, when(is_on_day("update_timestamp", day), struct("location_id"))
    )
    pings_by_rider = pings.groupBy("rider_id").agg(
        array(latest, last_received).alias("pings")
    )
    return pings_by_rider.select(inline("pings")).where(has_rider_and_timestamp())
