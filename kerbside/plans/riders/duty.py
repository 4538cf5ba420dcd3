"""Duty time and utilization, derived from rider app sessions.

Sessions may overlap, be duplicated or be left open. An open session ends at midnight or `now`, whichever is earlier.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from kerbside.clock import AS_OF
from kerbside.functions.riders import MAX_PING_AGE
from kerbside.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    date_of,
    floor_time,
    elapsed_whole_units,
)
from kerbside.functions.values import nan_to_null
from kerbside.operators.intervals import (
    compute_interval_coverage,
    merge_intervals,
    split_intervals,
)
from kerbside.sources.tables import SourceTables


def rider_duty_hours(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute each rider's daily duty hours, merging overlapping sessions, alongside the manually recorded hours."""
    tables = SourceTables(spark, data_dir)
    keys = ["rider_id", "duty_date"]
    recorded_hours = tables.rider_days().select(
        "rider_id",
        col("attendance_date").alias("duty_date"),
        nan_to_null("total_working_hours").alias("noted_hours"),
    )
    return (
        split_intervals(tables.duty_periods(now), DAY)
        .withColumn("duty_date", date_of("unit_start"))
        .transform(merge_intervals, keys)
        .groupBy(*keys)
        .agg(
            (
                F.sum(elapsed_whole_units(MICROSECOND, "start", "end"))
                / (HOUR // MICROSECOND)
            ).alias("duty_hours"),
            count("*").alias("stretches"),
            F.min("start").alias("first_on"),
            F.max("end").alias("last_off"),
        )
        .join(recorded_hours, keys, "left")
    )


def rider_utilization(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute each rider's duty time, busy time (from order acceptance to delivery) and the overlap of the two."""
    tables = SourceTables(spark, data_dir)
    busy_intervals = (
        tables.current_orders()
        .selectExpr("rider_id", "accept_time AS start", "delivered_time AS end")
        .where(col("rider_id").isNotNull() & (col("start") < col("end")))
    )
    return (
        compute_interval_coverage(
            tables.duty_periods(now), busy_intervals, "rider_id", SECOND
        )
        .withColumnsRenamed(
            {
                "first": "duty_seconds",
                "second": "busy_seconds",
                "both": "busy_on_duty_seconds",
            }
        )
        .withColumn("utilization", try_divide("busy_on_duty_seconds", "duty_seconds"))
    )


def duty_tracking_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    freshness: timedelta = MAX_PING_AGE
) -> DataFrame:
    """Compute the fraction of each rider's duty time during which the latest valid ping was within `freshness`.

    While the ping is stale, the rider is not visible to dispatchers and is not suggested for orders.
    """
    tables = SourceTables(spark, data_dir)
    ping_time = col("update_timestamp")
    tracked_intervals = tables.usable_pings().select(
        "rider_id", ping_time.alias("start"), (ping_time + freshness).alias("end")
    )
    return (
        compute_interval_coverage(
            tables.duty_periods(now), tracked_intervals, "rider_id", HOUR
        )
        .select(
            "rider_id",
            col("first").alias("duty_hours"),
            col("both").alias("tracked_hours"),
        )
        .where(col("duty_hours") > 0)
        .withColumn("coverage", col("tracked_hours") / col("duty_hours"))
    )


def cluster_supply_demand(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compare scheduled orders with riders on duty per cluster and hour, to show understaffed and idle hours."""
    tables = SourceTables(spark, data_dir)
    rider_clusters = tables.riders().select("rider_id", "cluster_id").dropna()
    supply = (
        split_intervals(tables.duty_periods(now), HOUR)
        .select("rider_id", col("unit_start").alias("hour_start"))
        .distinct()
        .join(rider_clusters, "rider_id")
        .groupBy("cluster_id", "hour_start")
        .agg(count("*").alias("riders_on_duty"))
    )
    demand = (
        tables.current_orders()
        .dropna(subset=["cluster_id", "scheduled_time"])
        .groupBy("cluster_id", floor_time("scheduled_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("order_count"))
    )
    return (
        demand.join(supply, ["cluster_id", "hour_start"], "full")
        .fillna(0, ["order_count", "riders_on_duty"])
        .withColumn("orders_per_rider", try_divide("order_count", "riders_on_duty"))
    )
