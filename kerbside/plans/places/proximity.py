"""Nearest-neighbour reports: the nearest cluster to each customer and the nearest riders to each pending order."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kerbside.clock import AS_OF
from kerbside.functions.codes import ACTIVE, RIDER_FREE, OrderStatus
from kerbside.functions.geo import COORDINATE_COLUMNS, Point, distance_m
from kerbside.functions.riders import NON_SERVICE_CLUSTER_PATTERNS, MAX_PING_AGE
from kerbside.functions.text import matches_none
from kerbside.functions.times import to_time_column, is_on_day
from kerbside.operators.joins import lookup
from kerbside.operators.nearest import nearest_neighbour_join
from kerbside.operators.ranking import latest_per_key
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize


def nearest_cluster_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    margin_m: float = 1000,
    excluded_clusters: Sequence[str] = (*NON_SERVICE_CLUSTER_PATTERNS, "%dispatch%"),
) -> DataFrame:
    """Compare the assigned cluster with the nearest service cluster for every order with valid coordinates.

    An order is `misplaced` if its assigned cluster's centre is more than `margin_m` further away than the nearest.
    """
    tables = SourceTables(spark, data_dir)
    geocoded_clusters = tables.clusters().where(Point.of().usable())
    candidates = geocoded_clusters.where(
        matches_none("cluster_name", excluded_clusters)
    )
    centres = geocoded_clusters.select(
        "cluster_id", Point.of().struct().alias("centre")
    )
    orders = (
        tables.current_orders()
        .where(Point.of().usable())
        .select("order_id", "cluster_id", *COORDINATE_COLUMNS)
    )
    return (
        nearest_neighbour_join(
            orders,
            "order_id",
            candidates.withColumnRenamed("cluster_id", "candidate_id"),
            "candidate_id",
            count=1,
        )
        .transform(lookup, centres, "cluster_id", "left")
        .select(
            "order_id",
            "cluster_id",
            col("candidate_id").alias("nearest_cluster_id"),
            col("distance_m").alias("nearest_m"),
            distance_m(Point.of(), Point.of("centre")).alias("own_m"),
        )
        .withColumn(
            "misplaced",
            coalesce(col("own_m") - col("nearest_m") > margin_m, lit(False)),
        )
    )


def nearest_free_riders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    places: int = 3,
    within_m: float = 3000,
    freshness: timedelta = MAX_PING_AGE,
) -> DataFrame:
    """Suggest the available riders nearest to the outlet for each of today's orders that needs a rider.

    The search runs once per outlet, regardless of its number of pending orders. Riders are not assigned,
    so the same rider may be suggested for several orders.
    """
    tables = SourceTables(spark, data_dir)
    needs_rider = col("order_status").isin(*OrderStatus.NEEDS_RIDER) & is_on_day(
        "scheduled_time", now.date()
    )
    pending_orders = materialize(
        tables.current_orders_where(needs_rider).select("order_id", "seller_id"),
        "waiting-orders",
    )
    outlets = tables.outlet_addresses().join(
        pending_orders.select("seller_id").distinct(), "seller_id"
    )
    riders = materialize(
        _get_available_riders(tables, now - freshness, now), "free-riders"
    )
    ping_times = riders.selectExpr("rider_id", "update_timestamp AS ping_time")
    nearest_riders = nearest_neighbour_join(
        outlets, "seller_id", riders, "rider_id", places, within_m
    )
    suggestions = lookup(nearest_riders, ping_times, "rider_id", "inner")
    return lookup(pending_orders, suggestions, "seller_id", "inner").select(
        "order_id", "place", "rider_id", "ping_time", "distance_m"
    )


def _get_available_riders(
    tables: SourceTables, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the latest valid ping in the time range for each active rider with no order in progress."""
    recent_pings = tables.usable_pings().where(
        col("update_timestamp").between(
            to_time_column(start_time), to_time_column(end_time)
        )
    )
    available_riders = tables.riders().where(
        (col("rider_status") == ACTIVE) & (col("rider_state") == RIDER_FREE)
    )
    return latest_per_key(
        recent_pings, ["rider_id"], ["update_timestamp", "location_id"]
    ).join(available_riders, "rider_id", "left_semi")
