"""Rider productivity, measured as orders per working rider."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from kerbside.functions.codes import ECOM_SOURCE, GROCERY_CHAIN_ID, OrderStatus
from kerbside.functions.riders import NON_SERVICE_CLUSTER_PATTERNS
from kerbside.functions.text import matches_none
from kerbside.functions.times import date_of
from kerbside.functions.values import rounded_ratio
from kerbside.operators.joins import lookup
from kerbside.sources.tables import SourceTables

# Name patterns for outlets that represent returns rather than sales.
RETURN_OUTLET_PATTERNS = ("%reverse%",)


def compute_productivity(
    orders: DataFrame, sellers: DataFrame, keys: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Compute the order count, distinct rider count and orders per rider, grouped by `keys`.

    E-commerce parcels, returns and the grocery chain's orders are excluded because they have dedicated
    riders. Orders with a non-productive status are also excluded.
    """
    outlets = sellers.where(
        (col("chain_id") != GROCERY_CHAIN_ID)
        & matches_none("outlet_name", RETURN_OUTLET_PATTERNS)
    )
    return (
        orders.where(
            col("order_status").isin(*OrderStatus.PRODUCTIVE)
            & (col("order_source") != ECOM_SOURCE)
        )
        .transform(lookup, outlets.select("seller_id"), "seller_id", "inner")
        .groupBy(*keys)
        .agg(
            count("*").alias("cluster_orders"),
            count_distinct("rider_id").alias("cluster_riders"),
        )
        .withColumn("cluster_avg", rounded_ratio("cluster_orders", "cluster_riders"))
    )


def cluster_productivity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the performance dashboard's orders-per-rider metric for every service cluster and day."""
    tables = SourceTables(spark, data_dir)
    orders = tables.current_orders_on("scheduled_time").withColumn(
        "order_date", date_of("scheduled_time")
    )
    return (
        compute_productivity(orders, tables.sellers(), ["cluster_id", "order_date"])
        .join(
            tables.clusters().where(
                matches_none("cluster_name", NON_SERVICE_CLUSTER_PATTERNS)
            ),
            "cluster_id",
        )
        .select(
            "cluster_id",
            "order_date",
            "cluster_name",
            "city",
            "cluster_orders",
            "cluster_riders",
            "cluster_avg",
        )
    )
