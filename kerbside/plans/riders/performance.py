"""Riders' daily order counts compared with the target for their role, over time.

Orders and attendance are aggregated to one row per rider and day before they are joined, so every join
and window here processes at most one row per day for each rider.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lead

from kerbside.functions.riders import (
    PERFORMANCE_BANDS,
    ORDER_TARGETS,
    RIDER_DAY_KEYS,
    OrderTargets,
    is_present,
    order_target,
    performance_band,
    workload_aggregates,
)
from kerbside.functions.times import date_of, is_in_date_range
from kerbside.operators.joins import lookup
from kerbside.sinks.period_folders import overwrite_period_partitions
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store


def rider_performance_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    targets: OrderTargets = ORDER_TARGETS,
) -> DataFrame:
    """Write each rider's performance band for every day with orders or attendance.

    The live dashboard only keeps today's bands. Rerunning a date range overwrites only that range's partitions.
    """
    tables = SourceTables(spark, data_dir)
    history = (
        tables.rider_days()
        .where(is_in_date_range("attendance_date", first_day, last_day))
        .join(
            _compute_daily_workload(tables, first_day, last_day), RIDER_DAY_KEYS, "full"
        )
        .fillna(0, ["order_count", "cancelled_orders"])
        .join(tables.riders(), "rider_id")
        .withColumns(
            {
                "work_date": col("attendance_date"),
                "performance": performance_band(targets),
            }
        )
        .select(
            "rider_id",
            "work_date",
            "cluster_id",
            "order_count",
            "cancelled_orders",
            "performance",
            "attendance_status",
        )
    )
    output_dir = open_store(spark, store_dir) / "rider_performance_history"
    return overwrite_period_partitions(
        history, output_dir, ["work_date"], first_day, last_day
    )


def area_lead_scorecard(
    spark: SparkSession, data_dir: str, *, targets: OrderTargets = ORDER_TARGETS
) -> DataFrame:
    """Count the present riders in each of the three performance bands, per area lead and day."""
    tables = SourceTables(spark, data_dir)
    area_leads = tables.clusters().select("cluster_id", "area_lead").dropna()
    return (
        _get_working_days(tables)
        .transform(lookup, area_leads, "cluster_id", "inner")
        .withColumn("band", performance_band(targets))
        .groupBy("area_lead", "attendance_date")
        .agg(
            count("*").alias("present_riders"),
            F.sum("order_count").alias("order_count"),
            *[count_if(col("band") == band).alias(band) for band in PERFORMANCE_BANDS],
        )
    )


def low_performer_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 3,
    targets: OrderTargets = ORDER_TARGETS,
) -> DataFrame:
    """Find streaks of consecutive working days on which a rider was below target.

    Days off neither end nor extend a streak. An `ongoing` streak includes the rider's latest working day
    and is the one to act on.
    """
    rider_window = Window.partitionBy("rider_id").orderBy("attendance_date")
    is_below_target = col("order_count") < col("target")
    return (
        _get_working_days(SourceTables(spark, data_dir))
        .withColumn("target", order_target(targets))
        .withColumn("good_days_before", count_if(~is_below_target).over(rider_window))
        .withColumn("is_last", lead("attendance_date").over(rider_window).isNull())
        .where(is_below_target)
        .groupBy("rider_id", "good_days_before")
        .agg(
            F.min("attendance_date").alias("first_date"),
            F.max("attendance_date").alias("last_date"),
            count("*").alias("short_days"),
            F.sum("order_count").alias("order_count"),
            bool_or("is_last").alias("ongoing"),
        )
        .where(col("short_days") >= min_days)
        .drop("good_days_before")
    )


def _compute_daily_workload(
    tables: SourceTables, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    orders = tables.current_orders_on("scheduled_time", first_day, last_day)
    return orders.groupBy(
        "rider_id", date_of("scheduled_time").alias("attendance_date")
    ).agg(*workload_aggregates())


def _get_working_days(tables: SourceTables) -> DataFrame:
    """Return the days on which known riders were present, with rider attributes and the day's `order_count`."""
    return (
        tables.rider_days()
        .where(is_present())
        .join(_compute_daily_workload(tables), RIDER_DAY_KEYS, "left")
        .fillna(0, ["order_count"])
        .join(tables.riders(), "rider_id")
    )
