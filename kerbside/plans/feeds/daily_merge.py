"""Nightly merge of the order feed into a table of current orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    row_number,
)

from kerbside.functions.orders import is_delivered
from kerbside.functions.times import date_of
from kerbside.functions.values import to_flag
from kerbside.operators.joins import KeySet
from kerbside.operators.ranking import latest_per_key
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import ORDER_FEED, SCHEMAS
from kerbside.sources.tables import IncrementalFiles, SourceTables
from kerbside.workspace import open_store

MERGED_ORDERS = TableSpec(
    name="merged_orders",
    key=["order_id"],
    version="last_updated",
    schema=SCHEMAS[ORDER_FEED.table],
)

# Each commit records the deltas to its day's row in the merge log. `log_start` is the log's first commit number.
_LOG_ENTRY_SCHEMA = """
    log_start bigint, batch_date date, rows_read bigint, inserted bigint, updated bigint, newly_delivered bigint,
    high_water_mark timestamp_ntz
"""
_COUNT_COLUMNS = ("rows_read", "inserted", "updated", "newly_delivered")


def order_daily_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the files that have arrived since the last run, day by day, and return the full merge log.

    Each day's rows, log entry and checkpoint form one commit, and a restart resumes after the last commit.
    Rows for all pending days are written in one pass. Late-arriving rows are merged under their own date and
    correct the log, so it matches what in-order arrival would have produced.
    """
    table = KeyedTable(open_store(spark, store_dir), MERGED_ORDERS)
    tables = SourceTables(spark, data_dir)
    processed_files, target_files = (
        FileListing.from_json(table.notes.get(name)) for name in ("read", "reading")
    )
    if processed_files != target_files and tables.listing(ORDER_FEED.table).extends(
        target_files
    ):
        merged_through = date.fromisoformat(table.notes["batch_date"])
        _merge_new_files(
            table,
            tables.arrivals(ORDER_FEED.table, processed_files, until=target_files),
            table.notes["log_start"],
            merged_through,
        )
    increment = tables.arrivals(ORDER_FEED.table, target_files)
    log_start = (
        table.commit_number + 1 if increment.from_start else table.notes["log_start"]
    )
    _merge_new_files(table, increment, log_start)
    return _build_merge_log(
        table.history(_LOG_ENTRY_SCHEMA).where(col("log_start") == log_start)
    )


def _merge_new_files(
    table: KeyedTable,
    increment: IncrementalFiles,
    log_start: int,
    merged_through: date | None = None,
) -> None:
    """Upsert new files with one commit per affected day. Only the last commit marks the files as processed."""
    is_pending = col("batch_date") > merged_through if merged_through else lit(True)
    daily_deltas = sorted(_compute_daily_deltas(increment).where(is_pending).collect())
    if not daily_deltas:
        return
    checkpoint = {
        "log_start": log_start,
        "read": increment.since,
        "reading": increment.listing,
    }
    steps = [(delta.new_rows, delta.asDict() | checkpoint) for delta in daily_deltas]
    steps[-1][1]["read"] = increment.listing
    pending_rows = (
        increment.new()
        .withColumn("batch_date", date_of("last_updated"))
        .where(is_pending)
    )
    step_index = (
        array_position(
            lit([delta.batch_date for delta in daily_deltas]), col("batch_date")
        )
        - 1
    )
    table.upsert_in_steps(
        latest_per_key(pending_rows, ["order_id", "batch_date"], ["last_updated"]),
        step_index,
        steps,
    )


def _compute_daily_deltas(increment: IncrementalFiles) -> DataFrame:
    """Return per-day count deltas: the counts for orders with new rows, minus those orders' previous contribution."""
    versions = increment.new().withColumns({"is_new": lit(True), "sign": lit(1)})
    if not increment.from_start:
        prior_versions = (
            KeySet(versions, "order_id")
            .restrict(increment.earlier())
            .withColumn("is_new", lit(False))
        )
        versions = versions.unionByName(
            prior_versions.withColumn("sign", explode(lit([1, -1])))
        )
    order_window = Window.partitionBy("order_id", "sign").orderBy("batch_date")
    is_first = row_number().over(order_window) == 1
    newly_delivered = col("delivered") - lag("delivered", 1, 0).over(order_window)
    return (
        versions.groupBy(
            "order_id", "sign", date_of("last_updated").alias("batch_date")
        )
        .agg(
            count("*").alias("rows_read"),
            bool_or("is_new").alias("is_new"),
            F.max("last_updated").alias("last_updated"),
            max_by(to_flag(is_delivered()), "last_updated").alias("delivered"),
        )
        .withColumns(
            {
                "inserted": to_flag(is_first),
                "updated": to_flag(~is_first),
                "newly_delivered": newly_delivered,
            }
        )
        .groupBy("batch_date")
        .agg(
            count_if("is_new").alias("new_rows"),
            *[F.sum(col("sign") * col(name)).alias(name) for name in _COUNT_COLUMNS],
            F.max("last_updated").alias("high_water_mark"),
        )
    )


def _build_merge_log(entries: DataFrame) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    daily_totals = entries.groupBy("log_start", "batch_date").agg(
        *totals, F.max("high_water_mark").alias("high_water_mark")
    )
    cumulative_window = Window.partitionBy("log_start").orderBy("batch_date")
    table_rows = F.sum("inserted").over(cumulative_window).alias("table_rows")
    delivered_rows = (
        F.sum("newly_delivered").over(cumulative_window).alias("delivered_rows")
    )
    return daily_totals.select(
        "batch_date",
        "rows_read",
        "inserted",
        "updated",
        table_rows,
        delivered_rows,
        "high_water_mark",
    )
