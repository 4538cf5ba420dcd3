"""Forecast hourly order volume per cluster."""

from collections import Counter
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, sequence, sqrt, weekday

from kerbside.clock import HOLDOUT_START, PERIOD_START
from kerbside.functions.times import HOUR, floor_time, to_time_column
from kerbside.functions.values import null_to_zero
from kerbside.plans.models.shelf import ModelRegistry
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize, open_store

MODEL_NAME = "cluster_demand_forecast"

# The order count at which a cluster's own hourly profile has the same weight as the global profile.
SHRINKAGE_PRIOR_WEIGHT = 150


def cluster_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    start: datetime = PERIOD_START,
    holdout_start: datetime = HOLDOUT_START,
    hours_ahead: int = 72,
) -> DataFrame:
    """Forecast each cluster's hourly orders from `holdout_start` and save them alongside the actual counts.

    A forecast is the product of the cluster's mean daily orders, a weekday weight and the hour's share of
    daily orders. The saved report compares its RMSE with a baseline that predicts each cluster's hourly mean.
    `start` and `holdout_start` must fall on the hour.
    """
    tables = SourceTables(spark, data_dir)
    end = holdout_start + hours_ahead * HOUR
    training_hours = (holdout_start - start) // HOUR
    scheduled_time = col("scheduled_time")
    hour_of_day = F.hour("hour_start").alias("hour")
    hourly_orders = materialize(
        tables.current_orders()
        .where(
            (scheduled_time >= to_time_column(start))
            & (scheduled_time < to_time_column(end))
        )
        .groupBy("cluster_id", floor_time(scheduled_time, HOUR).alias("hour_start"))
        .agg(count("*").alias("actual_orders"))
        .join(tables.clusters().select("cluster_id"), "cluster_id"),
        "hourly-orders",
    )
    train_df = hourly_orders.where(col("hour_start") < to_time_column(holdout_start))
    hourly_totals = dict.fromkeys(
        (start + index * HOUR for index in range(training_hours)), 0
    )
    hourly_totals.update(train_df.groupBy("hour_start").sum("actual_orders").collect())
    forecast_hours = sequence(
        to_time_column(holdout_start), to_time_column(end - HOUR), lit(HOUR)
    )
    hourly_profiles = train_df.groupBy("cluster_id", hour_of_day).agg(
        F.sum("actual_orders").alias("at_this_hour")
    )
    forecasts = (
        train_df.groupBy("cluster_id")
        .agg(F.sum("actual_orders").alias("in_all"))
        .withColumn("hour_start", explode(forecast_hours))
        .select("*", hour_of_day)
        .join(hourly_profiles, ["cluster_id", "hour"], "left")
        .join(hourly_orders, ["cluster_id", "hour_start"], "left")
        .select(
            "cluster_id",
            "hour_start",
            null_to_zero("actual_orders").alias("actual_orders"),
            _forecast_orders(hourly_totals).alias("forecast_orders"),
            (col("in_all") / training_hours).alias("flat_mean"),
        )
    )

    registry = ModelRegistry(open_store(spark, store_dir), MODEL_NAME)
    version = registry.new_version()
    forecasts.write.mode("append").parquet(version.path)
    stored = spark.read.schema(forecasts.schema).parquet(version.path)
    metrics = stored.agg(
        _rmse("forecast_orders").alias("rms_error"),
        _rmse("flat_mean").alias("baseline_error"),
    )
    registry.release(version, metrics.first().asDict())
    return stored.drop("flat_mean")


def _forecast_orders(hourly_totals: Mapping[datetime, int]) -> Column:
    """Return the expected orders for a cluster and hour, given the total across clusters for each training hour."""
    total = sum(hourly_totals.values()) or 1
    by_hour = Counter()
    by_weekday = Counter()
    expected_by_weekday = Counter()
    days_with_hour = Counter(hour_start.hour for hour_start in hourly_totals)
    for hour_start, order_count in hourly_totals.items():
        by_hour[hour_start.hour] += order_count
        by_weekday[hour_start.weekday()] += order_count
    for hour_start in hourly_totals:
        expected_by_weekday[hour_start.weekday()] += (
            by_hour[hour_start.hour] / days_with_hour[hour_start.hour]
        )

    hour = col("hour")
    cluster_total = col("in_all")
    global_share = lit([by_hour[index] / total for index in range(24)])[hour]
    smoothed_share = (
        null_to_zero("at_this_hour") + global_share * SHRINKAGE_PRIOR_WEIGHT
    ) / (cluster_total + SHRINKAGE_PRIOR_WEIGHT)
    day_count = lit([days_with_hour[index] or 1 for index in range(24)])[hour]
    weekday_weights = lit(
        [(by_weekday[day] + 1) / (expected_by_weekday[day] + 1) for day in range(7)]
    )
    return (
        cluster_total
        * smoothed_share
        / day_count
        * weekday_weights[weekday("hour_start")]
    )


def _rmse(forecast_column: str) -> Column:
    return sqrt(avg(F.pow(col("actual_orders") - col(forecast_column), 2)))
