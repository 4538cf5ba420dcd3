"""Per-rider scorecard for performance reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, try_divide, when

from kerbside.functions.codes import ACTIVE, COMPLAINT_ISSUES
from kerbside.functions.orders import is_delivered
from kerbside.functions.riders import is_present
from kerbside.operators.ranking import with_rank
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize


def rider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each active rider's orders, complaints, parcels, open tickets and days present.

    Riders are ranked within their cluster by deliveries per day present. Every source is aggregated to
    one row per rider before joining, to avoid join fan-out.
    """
    tables = SourceTables(spark, data_dir)
    count_sources = {
        "parcels": tables.current_requests(),
        "open_tickets": tables.read("tickets").where(col("closed_date").isNull()),
        "present_days": tables.rider_days().where(is_present()),
    }
    riders = (
        tables.riders()
        .where(col("rider_status") == ACTIVE)
        .select("rider_id", "cluster_id")
    )
    scorecards = riders.join(
        _aggregate_order_stats(tables.current_orders()), "rider_id", "left"
    )
    for name, df in count_sources.items():
        scorecards = scorecards.join(
            df.groupBy("rider_id").agg(count("*").alias(name)), "rider_id", "left"
        )
    scorecards = scorecards.fillna(
        0, ["order_count", "deliveries", "complaints", *count_sources]
    )
    scorecards = materialize(
        scorecards.withColumn(
            "deliveries_per_day", try_divide("deliveries", "present_days")
        ),
        "cards",
    )
    return with_rank(scorecards, "cluster_id", "deliveries_per_day", "cluster_rank")


def _aggregate_order_stats(orders: DataFrame) -> DataFrame:
    """Count orders, deliveries and complaints per rider, with the most frequent issue and latest complaint time."""
    complaint = when(col("issue").isin(*COMPLAINT_ISSUES), col("issue"))
    has_complaint = col("complaint").isNotNull()
    frequency_sort_key = when(has_complaint, struct("orders", -col("complaint")))
    return (
        orders.groupBy("rider_id", complaint.alias("complaint"))
        .agg(
            count("*").alias("orders"),
            count_if(is_delivered()).alias("deliveries"),
            F.max("scheduled_time").alias("last_time"),
        )
        .groupBy("rider_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("deliveries").alias("deliveries"),
            F.sum(when(has_complaint, col("orders"))).alias("complaints"),
            max_by("complaint", frequency_sort_key).alias("top_issue"),
            F.max(when(has_complaint, col("last_time"))).alias("last_complaint"),
        )
    )
