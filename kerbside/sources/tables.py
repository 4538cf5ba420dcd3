"""Readers for the source tables, and the cleaned views shared across jobs."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from kerbside.files import HadoopPath
from kerbside.functions.geo import Point
from kerbside.functions.parcels import is_complete_scan
from kerbside.functions.riders import has_rider_and_timestamp, is_valid_ping
from kerbside.functions.text import concat_or_null
from kerbside.functions.times import (
    DAY,
    date_of,
    floor_time,
    to_time_column,
    is_in_date_range,
)
from kerbside.operators.joins import KeySet, lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.sources.archives import PARTITION_COLUMN, FeedArchive
from kerbside.sources.arrivals import EMPTY_LISTING, FileListing
from kerbside.sources.schemas import (
    ORDER_FEED,
    REQUEST_FEED,
    SCHEMAS,
    VERIFICATION_FEED,
    Feed,
    validate_schema,
    parsed,
)

# Full-snapshot tables are stored in numbered subdirectories with this prefix; only the latest is read.
SNAPSHOT_PREFIX = "snapshot"


@dataclass(frozen=True)
class IncrementalFiles:
    """A table's file listing, split into already processed files (`since`) and new files.

    All files are treated as new if none has been processed yet or a processed file has been rewritten.
    """

    read: Callable[[Sequence[str]], DataFrame]
    listing: FileListing
    since: FileListing | None

    @property
    def from_start(self) -> bool:
        return self.since is None

    def new(self) -> DataFrame:
        return self.read(self.listing.beyond(self.since or EMPTY_LISTING))

    def earlier(self) -> DataFrame:
        return self.read(
            sorted(
                set(self.listing.beyond(EMPTY_LISTING))
                - set(self.listing.beyond(self.since or EMPTY_LISTING))
            )
        )


class SourceTables:
    """Reads `<data_dir>/<table>.parquet` (a file or a directory) with the table's declared schema.

    A keyword argument such as `rider_locations="..."` overrides the directory for that table. Each instance
    caches a table's file listing, so all DataFrames derived from it see a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **dir_overrides: str | None):
        self.spark = spark
        self._data_dir = data_dir
        self._other_dirs = dir_overrides
        self._located: dict[str, HadoopPath] = {}
        self._listed: dict[str, DataFrame] = {}

    def locate(self, name: str) -> HadoopPath:
        """Return the path of a table's data file or directory."""
        if name not in self._located:
            location = (
                HadoopPath(self.spark, self._other_dirs.get(name) or self._data_dir)
                / f"{name}.parquet"
            )
            snapshots = location.glob(f"{SNAPSHOT_PREFIX}-*")
            self._located[name] = location / snapshots[-1] if snapshots else location
        return self._located[name]

    def read_options(self, name: str) -> dict[str, bool]:
        """Return reader options that enable recursive file lookup unless the table is partitioned by a declared column."""
        columns = ",".join(parsed(SCHEMAS[name]).names)
        return {"recursiveFileLookup": not self.locate(name).glob(f"{{{columns}}}=*")}

    def read(self, name: str) -> DataFrame:
        """Read a raw table, including all versions and duplicates."""
        if name not in self._listed:
            reader = self.spark.read.schema(SCHEMAS[name]).options(
                **self.read_options(name)
            )
            self._listed[name] = reader.parquet(self.locate(name).path)
        return self._listed[name]

    def check(self, name: str) -> None:
        """Raise if the stored table is missing a declared column, which a plain read would fill with nulls."""
        stored_df = self.spark.read.options(**self.read_options(name)).parquet(
            self.locate(name).path
        )
        validate_schema(name, stored_df.schema, parsed(SCHEMAS[name]))

    def feed(self, feed: Feed, ids: KeySet | None = None) -> DataFrame:
        """Read a change feed, optionally filtered to `ids`. Filtered reads may omit exact duplicates."""
        return (
            self.read(feed.table) if ids is None else ids.restrict(self._history(feed))
        )

    def versions(self, feed: Feed) -> DataFrame:
        """Return a change feed deduplicated by key and version timestamp."""
        return latest_per_key(self.feed(feed), [feed.key, feed.stamp], [feed.stamp])

    def listing(self, name: str) -> FileListing:
        return FileListing.of(self.locate(name))

    def arrivals(
        self, name: str, since: FileListing | None, until: FileListing | None = None
    ) -> IncrementalFiles:
        """Return the files added to a table between two listings. `until` defaults to the current listing.

        Call this before reading the full table, so that the full read includes at least these rows.
        """
        listing = until or self.listing(name)
        return IncrementalFiles(
            partial(self._read_parts, name),
            listing,
            since if listing.extends(since) else None,
        )

    def first_receipts(self, feed: Feed) -> DataFrame:
        """Return the earliest recorded `arrived_at` for each key and version timestamp of a feed."""
        arrivals_df = (
            self.read("feed_arrivals")
            .where(col("feed") == feed.table)
            .withColumnRenamed("stamp", feed.stamp)
        )
        return arrivals_df.groupBy(feed.key, feed.stamp).agg(
            F.min("arrived_at").alias("arrived_at")
        )

    def with_arrival(self, feed: Feed, versions: DataFrame) -> DataFrame:
        """Add `arrived_at`, the time each version was first received, falling back to its version timestamp."""
        joined_df = lookup(
            versions, self.first_receipts(feed), [feed.key, feed.stamp], "left"
        )
        return joined_df.withColumn("arrived_at", coalesce("arrived_at", feed.stamp))

    def current_orders(self, ids: KeySet | None = None) -> DataFrame:
        """Return the latest version of each order, optionally filtered to `ids`."""
        return self._current(ORDER_FEED, ids)

    def current_orders_where(self, condition: Column) -> DataFrame:
        """Return the current orders that match a selective predicate, such as a date filter.

        Only orders with at least one matching version are shuffled, rather than the full history.
        """
        candidate_ids = KeySet(self.feed(ORDER_FEED).where(condition), ORDER_FEED.key)
        return self.current_orders(candidate_ids).where(condition)

    def current_orders_on(
        self,
        time_column: str,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Return the current orders whose `time_column` is non-null and within a date range. Both bounds are optional."""
        in_range = is_in_date_range(time_column, first_day, last_day)
        return (
            self.current_orders_where(in_range)
            if first_day or last_day
            else self.current_orders().where(in_range)
        )

    def current_verifications(self, ids: KeySet | None = None) -> DataFrame:
        """Return the latest state of each order's one-time code, optionally filtered to `ids`."""
        return self._current(VERIFICATION_FEED, ids)

    def current_requests(self) -> DataFrame:
        """Return the latest version of each parcel request."""
        return self._current(REQUEST_FEED, None)

    def riders(self) -> DataFrame:
        """Return riders with the `profile` struct flattened, plus `rider_name` and `has_profile`."""
        rider_name = concat_or_null(
            "profile.first_name", " ", "profile.last_name"
        ).alias("rider_name")
        has_profile = col("profile").isNotNull().alias("has_profile")
        return (
            self.read("riders")
            .select("*", "profile.*", rider_name, has_profile)
            .drop("profile")
        )

    def sellers(self) -> DataFrame:
        return self.read("sellers")

    def outlet_addresses(self) -> DataFrame:
        """Return the `latitude` and `longitude` of each seller whose address has valid coordinates."""
        return (
            self.sellers().select("seller_id", "address.*").where(Point.of().usable())
        )

    def clusters(self) -> DataFrame:
        return self.read("service_clusters")

    def timed_pings(self) -> DataFrame:
        """Return pings that have a rider ID and timestamp, without validating their coordinates."""
        return self.read("rider_locations").where(has_rider_and_timestamp())

    def usable_pings(self) -> DataFrame:
        return self.read("rider_locations").where(is_valid_ping())

    def rider_days(self) -> DataFrame:
        """Return the latest attendance record per rider and date, so corrections supersede earlier records."""
        attendance_df = self.read("rider_attendance").where(
            "rider_id IS NOT NULL AND attendance_date IS NOT NULL"
        )
        return latest_per_key(
            attendance_df, ["rider_id", "attendance_date"], ["attendance_id"]
        )

    def sessions(self) -> DataFrame:
        """Return duty sessions that have a rider ID and start time, with the start date as `attendance_date`."""
        sessions_df = self.read("rider_sessions").where(
            "rider_id IS NOT NULL AND in_time IS NOT NULL"
        )
        return sessions_df.withColumn("attendance_date", date_of("in_time"))

    def duty_periods(self, now: datetime) -> DataFrame:
        """Return sessions as non-empty `start`/`end` intervals per rider. Open ones end at the earlier of midnight and `now`."""
        cutoff = least(floor_time("in_time", DAY) + DAY, to_time_column(now))
        bounds = col("in_time").alias("start"), coalesce("out_time", cutoff).alias(
            "end"
        )
        return (
            self.sessions().select("rider_id", *bounds).where(col("start") < col("end"))
        )

    def scans(self) -> DataFrame:
        """Return the parcel state log, excluding incomplete rows."""
        return self.read("request_state_log").where(is_complete_scan())

    def _history(self, feed: Feed) -> DataFrame:
        """Union a feed's archive with newer extracts. Read all extracts if the archive is missing or being updated."""
        archive = FeedArchive(HadoopPath(self.spark, self._data_dir), feed)
        state = archive.state()
        if state.get("archived") and "draft" not in state:
            archived_df = archive.read().drop(PARTITION_COLUMN)
            if archive.state() == state:
                return archived_df.unionByName(
                    self.arrivals(
                        feed.table, FileListing.from_json(state["archived"])
                    ).new()
                )
        return self.read(feed.table)

    def _read_parts(self, name: str, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given files or subdirectories of a table. An empty path refers to a single-file table."""
        location = self.locate(name)
        options = self.read_options(name)
        if not options["recursiveFileLookup"]:
            options |= {"basePath": location.path}
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", (location / path).path.rstrip("/"))
            for path in relative_paths
        ]
        df = (
            self.spark.read.schema(SCHEMAS[name])
            .options(**options)
            .parquet(*escaped_paths)
        )
        return df if relative_paths else df.where(lit(False))

    def _current(self, feed: Feed, ids: KeySet | None) -> DataFrame:
        return latest_per_key(self.feed(feed, ids), [feed.key], [feed.stamp])


def latest_order_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order in `versions`."""
    return latest_per_key(versions, [ORDER_FEED.key], [ORDER_FEED.stamp])
