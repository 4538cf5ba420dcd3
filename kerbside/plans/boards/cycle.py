"""Refresh cycle shared by all boards: read new data, upsert it with the checkpoint, and write a heartbeat."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from kerbside.clock import CYCLE_INTERVAL, parse_time
from kerbside.functions.times import changed_since, to_time_column
from kerbside.operators.joins import KeySet
from kerbside.plans.boards.shared_scans import SharedScans
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import Feed
from kerbside.sources.tables import IncrementalFiles, SourceTables
from kerbside.workspace import open_store


@dataclass(frozen=True, kw_only=True)
class Board(TableSpec):
    """Specification of a board's output table and its sources.

    A watermark is tracked for each of the `feeds`; a board with no feeds publishes a full snapshot every cycle.
    `lookups` are the other tables it reads. An `inclusive` board reprocesses rows at the watermark.
    `look_back` maps a start time to the initial watermark, for boards that do not need a full backfill.
    """

    feeds: Sequence[Feed] = ()
    lookups: Sequence[str]
    inclusive: bool = False
    interval: timedelta = CYCLE_INTERVAL
    look_back: Callable[[datetime], datetime] = lambda start: start - timedelta(
        minutes=5
    )

    @property
    def sources(self) -> list[str]:
        return [*(feed.table for feed in self.feeds), *self.lookups]


class RefreshCycle:
    """A single refresh of a stored board as of `now`.

    The first cycle reads rows timestamped after `first_position`, or all rows if it is None. Later cycles read
    all newly arrived files, including late-arriving rows. A feed's checkpoint therefore consists of the
    processed files and a watermark, the latest timestamp in them.
    """

    def __init__(
        self,
        board: Board,
        tables: SourceTables,
        store_dir: str | None,
        now: datetime,
        first_position: datetime | None = None,
    ):
        self._board = board
        self._tables = tables
        self._now = now
        self._store = open_store(tables.spark, store_dir)
        self._table = KeyedTable(self._store, board)
        metadata = self._table.notes
        self._first_position = (
            parse_time(metadata.get("first_position")) if metadata else first_position
        )
        self._positions = {
            table: parse_time(watermark)
            for table, watermark in metadata.get("positions", {}).items()
        }
        self._read = {
            table: FileListing.from_json(listing)
            for table, listing in metadata.get("read", {}).items()
        }
        self.takes_everything = not metadata and first_position is None
        self._shared = SharedScans.current()
        self._is_empty = bool(board.feeds)
        self._changes = {feed: self._pull(feed) for feed in board.feeds}

    def stored(self, ids: KeySet | None = None) -> DataFrame:
        """Read the board as of the last committed cycle."""
        return self._table.read(ids)

    def take(self, table: str) -> IncrementalFiles:
        """Return a table's files that are new since the last cycle. Publishing this cycle marks them as processed."""
        source_files = self._tables.arrivals(table, self._read.get(table))
        self._read[table] = source_files.listing
        return source_files

    def changes(self, feed: Feed) -> DataFrame:
        """Return a feed's rows since its checkpoint. If there are none, downstream plans scan no data."""
        return self._changes[feed]

    def changed_ids(self, *extra_dfs: DataFrame) -> KeySet | None:
        """Return the keys that changed in any feed or appear in `extra_dfs`, or None for a full load."""
        if self.takes_everything:
            return None
        (key,) = self._board.key
        return KeySet(
            reduce(
                DataFrame.union,
                [df.select(key) for df in (*self._changes.values(), *extra_dfs)],
            ),
            key,
        )

    def pings(
        self, since: datetime | None = None, day: date | None = None
    ) -> DataFrame:
        """Return timestamped pings, including each rider's latest from `since` on and last received on `day`.

        `day` defaults to the date of `now`. A standalone board gets all pings, as does an empty cycle, whose plan
        scans no data. Boards refreshed together get only that subset, from a shared scan that reads each file once.
        """
        if self._shared is None or self._is_empty:
            return self._tables.timed_pings()
        return self._shared.last_pings(
            self._board.name, self._tables, day or self._now.date(), since
        )

    def publish(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Upsert `df` and the checkpoint in one commit, write a heartbeat and return the full board.

        Keys that are in `replacing` but not in `df` are deleted from the board.
        """
        checkpoint = {
            "first_position": self._first_position,
            "positions": self._positions,
            "read": self._read,
        }
        self._table.upsert(
            df, {"cycle_time": self._now, **checkpoint}, deleted=replacing
        )
        HeartbeatStore(self._store).beat(self._table, self._now)
        return self._table.read()

    def _pull(self, feed: Feed) -> DataFrame:
        """Read a feed's new rows and advance its watermark. Future timestamps from clock skew do not advance it."""
        source_files = self.take(feed.table)
        timestamp_col = col(feed.stamp)
        df = source_files.new()
        watermark = self._positions.get(feed.table) or self._first_position
        if source_files.from_start:
            df = df.where(
                changed_since(
                    timestamp_col, self._first_position, self._board.inclusive
                )
            )
        elif self._board.inclusive and watermark:
            df = df.unionByName(
                source_files.earlier().where(timestamp_col >= to_time_column(watermark))
            )
        summary = df.agg(
            count("*"),
            F.max(when(timestamp_col <= to_time_column(self._now), timestamp_col)),
        )
        if self._shared:
            row_count, max_timestamp = self._shared.summary(
                self._board.name, feed.table, source_files.listing, summary
            )
        else:
            row_count, max_timestamp = summary.first()
        self._positions[feed.table] = max(
            filter(None, [watermark, max_timestamp]), default=None
        )
        self._is_empty &= not row_count
        return df if row_count else df.where(lit(False))
