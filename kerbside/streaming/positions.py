"""Streaming jobs that derive rider locations and geofence alerts from pings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from kerbside.clock import AS_OF, utc_now
from kerbside.functions.codes import ACTIVE
from kerbside.functions.geo import COORDINATE_COLUMNS, Point, distance_m
from kerbside.functions.riders import MAX_PING_AGE, is_valid_ping
from kerbside.functions.times import to_time_column
from kerbside.operators.joins import lookup
from kerbside.sinks.keyed_table import TableSpec, CommitMetadata
from kerbside.sources.schemas import parsed
from kerbside.sources.tables import SourceTables
from kerbside.streaming.runner import StreamJob
from kerbside.workspace import staged

# `held_until` is null for a rider's current location. Future-dated pings are buffered in rows where it is set.
LATEST_LOCATIONS = TableSpec(
    name="stream_latest_location",
    key=["rider_id", "held_until"],
    schema="""
        rider_id bigint, location_id bigint, update_timestamp timestamp_ntz, latitude double, longitude double,
        pings bigint, held_until timestamp_ntz
    """,
)
GEOFENCE_ALERTS = TableSpec(
    name="stream_geofence_alerts",
    key=["rider_id", "update_timestamp", "latitude", "longitude"],
    schema="""
        rider_id bigint, update_timestamp timestamp_ntz, latitude double, longitude double,
        cluster_id bigint, cluster_name string, area_lead string, distance_m double
    """,
)


def stream_latest_location(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
    now: datetime = AS_OF,
    freshness: timedelta = MAX_PING_AGE,
) -> DataFrame:
    """Maintain each rider's latest valid location, flagged as `silent` if it is older than `freshness`.

    With clock skew, a future-dated ping would mask the valid pings that follow it, so pings later than `now` (or the
    wall clock, if `live`) are buffered until they are due. Pings can become due and riders can go silent without
    any new input, so both conditions are also evaluated at read time.
    """
    job = StreamJob(spark, data_dir, store_dir, LATEST_LOCATIONS, live)
    clock = utc_now if live else lambda: now

    def merge_locations(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        current_time = clock()
        pings_df = batch_df.withColumns(
            {"pings": lit(1), "held_until": col("update_timestamp")}
        )
        with staged(spark, _merge_due_pings(pings_df, current_time)) as staged_df:
            stored_df = job.table.read()
            due_df = stored_df.where(col("held_until") <= to_time_column(current_time))
            affected_df = lookup(
                stored_df,
                staged_df.unionByName(due_df).select("rider_id"),
                "rider_id",
                "left_semi",
            )
            job.table.upsert(
                _merge_due_pings(staged_df.unionByName(affected_df), current_time),
                metadata,
                deleted=due_df,
            )

    stored_df = job.run(
        job.source("rider_locations").where(is_valid_ping()), merge_locations
    )
    locations_df = (
        _merge_due_pings(stored_df, clock())
        .where(col("held_until").isNull())
        .drop("held_until")
    )
    return locations_df.withColumn(
        "silent", col("update_timestamp") < to_time_column(clock() - freshness)
    )


def stream_geofence_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
    radius_m: float = 5000,
) -> DataFrame:
    """Record an alert for each ping from an active rider more than `radius_m` from their home cluster's centre.

    Riders and clusters are reloaded for each micro-batch, so transfers take effect immediately. Resent pings
    are deduplicated against the stored alerts, which avoids keeping state for the much larger set of pings.
    """
    job = StreamJob(spark, data_dir, store_dir, GEOFENCE_ALERTS, live)

    def write_new_alerts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        violations_df = _find_geofence_violations(
            batch_df, job.tables(), radius_m
        ).select(*job.table.schema.names)
        with staged(spark, violations_df.distinct()) as alerts_df:
            (min_timestamp,) = alerts_df.agg(F.min("update_timestamp")).first()
            if min_timestamp:
                stored_df = job.table.read().where(
                    col("update_timestamp") >= to_time_column(min_timestamp)
                )
                job.table.upsert(
                    alerts_df.join(stored_df, GEOFENCE_ALERTS.key, "left_anti"),
                    metadata,
                )

    return job.run(
        job.source("rider_locations").where(is_valid_ping()), write_new_alerts
    )


def _merge_due_pings(df: DataFrame, current_time: datetime) -> DataFrame:
    """Aggregate due pings into one row per rider, and future-dated pings into one row per rider and timestamp."""
    held_until = when(
        col("held_until") > to_time_column(current_time), col("held_until")
    ).alias("held_until")
    latest_ping = F.max(struct("update_timestamp", "location_id", *COORDINATE_COLUMNS))
    aggregated_df = df.groupBy("rider_id", held_until).agg(
        latest_ping.alias("latest"), F.sum("pings").alias("pings")
    )
    return aggregated_df.select("rider_id", "latest.*", "pings", "held_until").select(
        *parsed(LATEST_LOCATIONS.schema).names
    )


def _find_geofence_violations(
    pings_df: DataFrame, tables: SourceTables, radius_m: float
) -> DataFrame:
    active_riders_df = (
        tables.riders()
        .where(col("rider_status") == ACTIVE)
        .select("rider_id", "cluster_id")
    )
    centre = Point.of().struct().alias("centre")
    clusters_df = (
        tables.clusters()
        .where(Point.of().usable())
        .select("cluster_id", "cluster_name", "area_lead", centre)
    )
    return (
        lookup(pings_df, active_riders_df, "rider_id", "inner")
        .transform(lookup, clusters_df, "cluster_id", "inner")
        .withColumn("distance_m", distance_m(Point.of(), Point.of("centre")))
        .where(col("distance_m") > radius_m)
    )
