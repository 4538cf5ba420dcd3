"""Compaction of the small extract files produced by polling into one archive per feed."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from kerbside.functions.times import date_of
from kerbside.operators.ranking import latest_per_key
from kerbside.sinks.period_folders import write_partitions
from kerbside.sources.archives import PARTITION_COLUMN, FeedArchive
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import CHANGE_FEEDS
from kerbside.sources.tables import SourceTables
from kerbside.threads import side_by_side
from kerbside.workspace import open_store

# Approximate number of rows sorted per task. Each task writes one file per date partition in its range.
ROWS_PER_TASK = 500_000


def archive_feeds(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compact new extracts into each feed's archive, and return archive statistics per feed and day.

    An archive stores each version once, partitioned by the date of its change timestamp, even if it arrived late.
    A run rewrites only the affected partitions. If `store_dir` is `data_dir`, boards look up the history of their
    changed records in the archives instead of scanning all extracts.
    """
    tables = SourceTables(spark, data_dir)
    store = open_store(spark, store_dir)
    archives = [FeedArchive(store, feed) for feed in CHANGE_FEEDS]
    side_by_side(spark, lambda archive: _archive_extracts(tables, archive), archives)
    return reduce(DataFrame.union, map(_compute_archive_stats, archives))


def _archive_extracts(tables: SourceTables, archive: FeedArchive) -> None:
    """Archive new extracts. Affected partitions are staged and recorded first, so an interrupted run loses no data."""
    feed = archive.feed
    archived_files = _recover_archive(archive)
    increment = tables.arrivals(feed.table, archived_files)
    if increment.listing == archived_files:
        return
    new_rows = increment.new().withColumn(PARTITION_COLUMN, date_of(feed.stamp))
    counts_by_date = dict(new_rows.groupBy(PARTITION_COLUMN).count().collect())
    staging_dir = archive.root.new_folder("days")
    archive.read().where(col(PARTITION_COLUMN).isin(list(counts_by_date))).write.mode(
        "append"
    ).parquet(staging_dir.path)
    archive.note({"archived": archived_files, "draft": staging_dir.name})
    staged_rows = _read_staged(archive, staging_dir.name)
    _overwrite_date_partitions(
        archive,
        new_rows.unionByName(staged_rows),
        sum(counts_by_date.values()) + staged_rows.count(),
    )
    archive.note({"archived": increment.listing})
    staging_dir.remove()


def _recover_archive(archive: FeedArchive) -> FileListing | None:
    """Restore any partitions an interrupted run was overwriting, and return the listing of archived extracts."""
    state = archive.state()
    if "draft" in state:
        staged_rows = _read_staged(archive, state["draft"])
        _overwrite_date_partitions(archive, staged_rows, staged_rows.count())
        archive.note({"archived": state["archived"]})
    return FileListing.from_json(state.get("archived"))


def _read_staged(archive: FeedArchive, name: str) -> DataFrame:
    return archive.root.spark.read.schema(archive.schema).parquet(
        (archive.root / name).path
    )


def _overwrite_date_partitions(
    archive: FeedArchive, rows: DataFrame, row_count: int
) -> None:
    """Overwrite date partitions, using one shuffle and one sort to deduplicate, cluster by date and order by key."""
    version_key = [PARTITION_COLUMN, archive.feed.key, archive.feed.stamp]
    repartitioned = rows.repartitionByRange(
        max(math.ceil(row_count / ROWS_PER_TASK), 1), *version_key
    )
    write_partitions(
        latest_per_key(repartitioned, version_key, [archive.feed.stamp]),
        archive.folder,
        [PARTITION_COLUMN],
    )


def _compute_archive_stats(archive: FeedArchive) -> DataFrame:
    table, key, timestamp_col = archive.feed
    by_date = archive.read().groupBy(lit(table).alias("feed"), PARTITION_COLUMN)
    return by_date.agg(
        count("*").alias("versions"),
        count_distinct(key).alias("records"),
        F.min(timestamp_col).alias("first_stamp"),
        F.max(timestamp_col).alias("last_stamp"),
    )
