"""Measure the changes a consumer misses when it polls a feed by change timestamp."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, max_by, when

from kerbside.clock import CYCLE_INTERVAL
from kerbside.files import HadoopPath
from kerbside.functions.times import MICROSECOND, changed_since, floor_time
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.schemas import (
    ORDER_FEED,
    REQUEST_FEED,
    SCHEMAS,
    VERIFICATION_FEED,
    Feed,
)
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize, open_store

STATUS_COLUMN_BY_FEED = {
    ORDER_FEED: "order_status",
    VERIFICATION_FEED: "is_verified",
    REQUEST_FEED: "request_status",
}


def board_after_cycles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: timedelta = CYCLE_INTERVAL,
    first_position: datetime | None = None,
) -> DataFrame:
    """Replay watermark-based polling of the three feeds and classify each record as current, stale or absent.

    Each cycle ingests the versions that have arrived with a change timestamp after the watermark (`position`),
    then advances the watermark to the latest timestamp ingested. The watermark is therefore a running maximum,
    so all cycles can be replayed in one pass. Each feed's final state is stored with its watermark.
    """
    tables = SourceTables(spark, data_dir)
    store = open_store(spark, store_dir)
    return reduce(
        DataFrame.union,
        [
            _replay_feed(tables, feed, store, interval, first_position)
            for feed in STATUS_COLUMN_BY_FEED
        ],
    )


def build_replay_table_spec(feed: Feed) -> TableSpec:
    schema = f"{SCHEMAS[feed.table]}, stored_at timestamp_ntz"
    return TableSpec(name=f"replayed_{feed.table}", key=[feed.key], schema=schema)


def _replay_feed(
    tables: SourceTables,
    feed: Feed,
    store: HadoopPath,
    interval: timedelta,
    first_position: datetime | None,
) -> DataFrame:
    change_time = col(feed.stamp)
    status = col(STATUS_COLUMN_BY_FEED[feed])
    next_cycle = floor_time(col("arrived_at") - MICROSECOND, interval) + interval
    versions = tables.with_arrival(feed, tables.versions(feed)).withColumn(
        "stored_at", next_cycle
    )
    is_after_start = changed_since(change_time, first_position)

    # Replay the cycles on a four-column projection. The other columns are only needed for the final table.
    observation = Observation()
    is_incomplete = col(feed.key).isNull() | change_time.isNull()
    projected = versions.select(feed.key, change_time, status, "stored_at")
    projected = materialize(
        projected.observe(observation, count_if(is_incomplete).alias("incomplete")),
        "versions",
    )

    prior_cycles_window = Window.orderBy("stored_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cycles = (
        projected.where(is_after_start)
        .groupBy("stored_at")
        .agg(F.max(change_time).alias("newest"))
    )
    cycles = materialize(
        cycles.withColumn("position", F.max("newest").over(prior_cycles_window)),
        "cycles",
    )
    is_ingested = is_after_start & coalesce(change_time > col("position"), lit(True))
    flagged = lookup(projected, cycles.drop("newest"), "stored_at", "left")
    flagged = materialize(
        flagged.select(*projected.columns, is_ingested.alias("is_taken")), "judged"
    )

    target_table = KeyedTable(store, build_replay_table_spec(feed))
    watermark = cycles.agg(F.max("newest")).first()[0] or first_position
    latest_ingested = latest_per_key(
        flagged.where("is_taken"), [feed.key], [feed.stamp]
    )
    full_rows = _join_full_rows(
        latest_ingested,
        tables.versions(feed),
        feed,
        null_safe=observation.get["incomplete"] > 0,
    )
    target_table.replace(full_rows, {"position": watermark})

    stored = target_table.read().select(
        feed.key,
        change_time.alias("board_stamp"),
        status.alias("board_status"),
        "stored_at",
    )
    current = flagged.groupBy(feed.key).agg(
        F.max(change_time).alias("current_stamp"),
        max_by(status, change_time).alias("current_status"),
        count_if(~col("is_taken")).alias("missed_versions"),
    )
    stored_change_time = col("board_stamp")
    freshness = (
        when(stored_change_time.isNull(), "absent")
        .when(stored_change_time < col("current_stamp"), "stale")
        .otherwise("current")
    )
    records = stored.join(current, feed.key, "right").withColumnRenamed(
        feed.key, "record_id"
    )
    return records.select(
        lit(feed.table).alias("feed"), "*", freshness.alias("verdict")
    )


def _join_full_rows(
    ingested: DataFrame, versions: DataFrame, feed: Feed, null_safe: bool
) -> DataFrame:
    """Return all columns of the ingested versions, plus their `stored_at`.

    Both sides are unique on key and change timestamp, so the join is not skewed. It reuses the shuffle that
    deduplicates the versions, unless it has to be `null_safe`.
    """
    equality_op = "<=>" if null_safe else "="
    join_conditions = [
        expr(f"whole.{name} {equality_op} taken.{name}")
        for name in (feed.key, feed.stamp)
    ]
    return (
        versions.alias("whole")
        .join(ingested.alias("taken"), join_conditions)
        .select("whole.*", "stored_at")
    )
