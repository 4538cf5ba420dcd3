"""Breakdown of order cancellations by reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kerbside.functions.codes import code_to_label
from kerbside.functions.orders import is_cancelled
from kerbside.functions.values import money_sum
from kerbside.sources.tables import SourceTables


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by cluster and reason, with the goods value lost and their share of the cluster's orders.

    `after_accept` counts the orders cancelled after a rider had accepted them.
    """
    reason = when(is_cancelled(), code_to_label("cancel_reason", "unknown"))
    order_count = col("orders")
    cluster_window = Window.partitionBy("cluster_id")
    cancelled_count = when(col("reason").isNotNull(), order_count)
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .dropna(subset=["cluster_id"])
        .groupBy("cluster_id", reason.alias("reason"))
        .agg(
            count("*").alias("orders"),
            count("accept_time").alias("after_accept"),
            money_sum("amount").alias("lost_amount"),
        )
        .select(
            "cluster_id",
            "reason",
            cancelled_count.alias("cancelled"),
            "after_accept",
            "lost_amount",
            (cancelled_count / F.sum(cancelled_count).over(cluster_window)).alias(
                "share_of_cancelled"
            ),
            (cancelled_count / F.sum(order_count).over(cluster_window)).alias(
                "share_of_orders"
            ),
        )
        .dropna(subset=["reason"])
    )
