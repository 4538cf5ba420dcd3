"""Streaming rider activity metrics based on ping timestamps. Coordinates are ignored.

These streams do not use Spark's state store. To deduplicate resent pings however late they arrive, they persist
the distinct ping timestamps in a narrow table, from which each micro-batch reads only the affected hours.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count_if, explode, sequence

from kerbside.functions.riders import MAX_PING_AGE, has_rider_and_timestamp
from kerbside.functions.times import (
    EPOCH,
    HOUR,
    floor_time,
    to_time_column,
    elapsed_whole_units,
)
from kerbside.functions.values import null_to_zero
from kerbside.operators.intervals import merge_intervals
from kerbside.operators.joins import lookup
from kerbside.sinks.keyed_table import KeyedTable, TableSpec, CommitMetadata
from kerbside.streaming.runner import StreamJob, is_batch_applied
from kerbside.workspace import staged

ACTIVE_RIDERS = TableSpec(
    name="stream_active_riders",
    key=["window_start", "cluster_id"],
    schema="cluster_id bigint, window_start timestamp_ntz, active_riders bigint, pings bigint",
)
TRACKING_SESSIONS = TableSpec(
    name="stream_tracking_sessions",
    key=["first_ping", "rider_id"],
    schema="rider_id bigint, first_ping timestamp_ntz, last_ping timestamp_ntz, pings bigint",
)


@dataclass(frozen=True)
class _PingBatch:
    """A micro-batch's new pings (`fresh`) and the stored pings (`known`) in its affected range, `earliest` to `latest`."""

    fresh: DataFrame
    known: DataFrame
    earliest: datetime
    latest: datetime


def stream_active_riders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
    slide: timedelta = timedelta(minutes=5),
    slides_per_window: int = 3,
) -> DataFrame:
    """Maintain exact counts of active riders and pings per home cluster and sliding window.

    Structured Streaming has no exact distinct count. Instead, stored counts are incremented on the first
    occurrence of each ping and of each rider in a window, so late pings need no special handling.
    """
    job = StreamJob(
        spark, data_dir, store_dir, _build_ping_times_spec(ACTIVE_RIDERS), live
    )
    counts_table = KeyedTable(job.store, ACTIVE_RIDERS)
    window_starts = array(
        *[col("slide_start") - slide * index for index in range(slides_per_window)]
    )
    aggregates = F.sum("new_pings").alias("new_pings"), bool_and("all_new").alias(
        "all_new"
    )

    def update_counts(pings: _PingBatch, metadata: CommitMetadata) -> None:
        home_clusters_df = (
            job.tables().riders().select("rider_id", "cluster_id").dropna()
        )
        stored_df = counts_table.read(
            where=col("window_start").between(
                to_time_column(pings.earliest), to_time_column(pings.latest)
            )
        )
        updates_df = (
            pings.fresh.selectExpr(
                "rider_id", "time", "1L AS new_pings", "true AS all_new"
            )
            .union(pings.known.selectExpr("rider_id", "time", "0L", "false"))
            .groupBy("rider_id", floor_time("time", slide).alias("slide_start"))
            .agg(*aggregates)
            .withColumn("window_start", explode(window_starts))
            .groupBy("rider_id", "window_start")
            .agg(*aggregates)
            .where("new_pings > 0")
            .transform(lookup, home_clusters_df, "rider_id", "inner")
            .groupBy(*ACTIVE_RIDERS.key)
            .agg(
                count_if("all_new").alias("new_active_riders"),
                F.sum("new_pings").alias("new_pings"),
            )
            .join(stored_df, ACTIVE_RIDERS.key, "left")
            .withColumns(
                {
                    name: null_to_zero(name) + col(f"new_{name}")
                    for name in ("active_riders", "pings")
                }
            )
        )
        counts_table.upsert(updates_df, metadata)

    return _run_ping_stream(job, counts_table, slide * slides_per_window, update_counts)


def stream_tracking_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
    max_silence: timedelta = MAX_PING_AGE,
) -> DataFrame:
    """Sessionize each rider's pings into periods of continuous tracking. Gaps between sessions are blackouts.

    Spark's session windows are only emitted once the watermark has closed them to late data. Instead, each
    micro-batch is merged with nearby stored sessions, so a late ping can still bridge two sessions.
    """
    job = StreamJob(
        spark, data_dir, store_dir, _build_ping_times_spec(TRACKING_SESSIONS), live
    )
    sessions_table = KeyedTable(job.store, TRACKING_SESSIONS)

    def merge_sessions(pings: _PingBatch, metadata: CommitMetadata) -> None:
        overlaps_batch = (col("last_ping") >= to_time_column(pings.earliest)) & (
            col("first_ping") <= to_time_column(pings.latest)
        )
        affected_df = _filter_nearby_periods(
            sessions_table.read(where=overlaps_batch), pings.fresh, max_silence
        )
        new_intervals_df = pings.fresh.selectExpr(
            "rider_id", "time AS start", "time AS end", "1L AS pings"
        )
        merged_df = merge_intervals(
            new_intervals_df.union(affected_df),
            ["rider_id"],
            max_silence,
            sums=["pings"],
        )
        sessions_table.upsert(
            merged_df.toDF(*affected_df.columns), metadata, deleted=affected_df
        )

    return _run_ping_stream(job, sessions_table, max_silence, merge_sessions)


def _build_ping_times_spec(result_spec: TableSpec) -> TableSpec:
    schema = "hour bigint, rider_id bigint, time timestamp_ntz"
    return TableSpec(
        name=f"{result_spec.name}_pings",
        key=["hour", "rider_id", "time"],
        schema=schema,
        insert_only=True,
    )


def _run_ping_stream(
    job: StreamJob,
    result_table: KeyedTable,
    time_margin: timedelta,
    update_result: Callable[[_PingBatch, CommitMetadata], None],
) -> DataFrame:
    """Commit each micro-batch with `update_result`, then record its new pings in the deduplication table.

    With this ordering, a batch that fails between the two commits sees the same new pings on retry and runs only the second.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with staged(job.store.spark, batch_df.distinct()) as staged_df:
            start = col("time") - time_margin
            end = col("time") + time_margin
            affected_hours = sequence(
                elapsed_whole_units(HOUR, EPOCH, F.min(start)),
                elapsed_whole_units(HOUR, EPOCH, F.max(end)),
            )
            hourly_bounds = (
                staged_df.groupBy("hour")
                .agg(affected_hours, F.min(start), F.max(end))
                .collect()
            )
            if not hourly_bounds:
                return
            _, hours, starts, ends = zip(*hourly_bounds)
            stored_df = job.table.read(
                where=col("hour").isin(sorted(set().union(*hours)))
            )
            new_df = staged_df.join(stored_df, ["rider_id", "time"], "left_anti")
            if not is_batch_applied(result_table, metadata["batch"]):
                update_result(
                    _PingBatch(new_df, stored_df, min(starts), max(ends)), metadata
                )
            job.table.upsert(new_df.sortWithinPartitions("hour"), metadata)

    pings_df = (
        job.source("rider_locations")
        .where(has_rider_and_timestamp())
        .selectExpr("rider_id", "update_timestamp AS time")
    )
    job.run(
        pings_df.withColumn("hour", elapsed_whole_units(HOUR, EPOCH, "time")),
        process_batch,
    )
    return result_table.read()


def _filter_nearby_periods(
    sessions_df: DataFrame, pings_df: DataFrame, max_silence: timedelta
) -> DataFrame:
    """Return the stored sessions within `max_silence` of the time range spanned by their rider's new pings."""
    bounds_df = pings_df.groupBy("rider_id").agg(
        (F.min("time") - max_silence).alias("earliest"),
        (F.max("time") + max_silence).alias("latest"),
    )
    nearby_df = sessions_df.join(bounds_df, "rider_id").where(
        "last_ping >= earliest AND first_ping <= latest"
    )
    return nearby_df.select(*sessions_df.columns)
