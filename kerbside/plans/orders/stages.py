"""Order funnel and stage duration reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from kerbside.functions.codes import code_to_label
from kerbside.functions.orders import (
    PLAUSIBLE_MINUTE_RANGES,
    STAGES,
    StageRanges,
    has_plausible_durations,
    is_regular_order,
    stage_minutes,
)
from kerbside.functions.times import date_of, trailing_week_window
from kerbside.operators.percentiles import discrete_percentiles
from kerbside.sources.tables import SourceTables


def clean_order_trend(
    spark: SparkSession, data_dir: str, *, bands: StageRanges = PLAUSIBLE_MINUTE_RANGES
) -> DataFrame:
    """Compute each cluster's daily and trailing-week share of regular orders with plausible stage durations.

    The weekly rate is weighted by order count, so low-volume days contribute less than high-volume days.
    """
    week_window = trailing_week_window(["cluster_id"], "order_date")
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .where(is_regular_order())
        .dropna(subset=["cluster_id", "scheduled_time"])
        .groupBy("cluster_id", date_of("scheduled_time").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_if(has_plausible_durations(bands, *STAGES)).alias("clean_orders"),
        )
        .withColumn("clean_rate", col("clean_orders") / col("order_count"))
        .withColumn(
            "week_rate",
            F.sum("clean_orders").over(week_window)
            / F.sum("order_count").over(week_window),
        )
    )


def stage_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the whole minutes from the scheduled time to each stage, per cluster.

    Use them to check whether the plausible duration ranges and SLAs suit a cluster.
    """
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .dropna(subset=["cluster_id"])
        .unpivot(
            "cluster_id",
            [stage_minutes(stage).alias(stage) for stage in STAGES],
            "stage",
            "minutes",
        )
        .transform(
            discrete_percentiles, ["cluster_id", "stage"], "minutes", [50, 90, 99]
        )
        .selectExpr(
            "cluster_id",
            "stage",
            "total AS order_count",
            "p50",
            "p90",
            "p99",
            "mean AS mean_minutes",
        )
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed, allotted, accepted, picked up and delivered, per order date and source.

    A timestamp for a later stage implies the earlier stages were reached, as their timestamps are often missing.
    """
    time_columns = [f"{stage}_time" for stage in STAGES]
    stage_labels = ["allotted", "accepted", "picked_up", "delivered"]
    stage_counts = [
        count(coalesce(*time_columns[index:])).alias(label)
        for index, label in enumerate(stage_labels)
    ]
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .dropna(subset=["order_time"])
        .groupBy(
            date_of("order_time").alias("order_date"),
            code_to_label("order_source", "unknown").alias("order_source_str"),
        )
        .agg(count("*").alias("placed"), *stage_counts)
        .withColumn("delivery_rate", col("delivered") / col("placed"))
    )
