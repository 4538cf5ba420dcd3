"""Geo-exception board: orders marked as picked up or delivered too far from the expected location."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.clock import AS_OF
from kerbside.functions.codes import ACTIVE, SELLER_SOURCE
from kerbside.functions.geo import Point, audit_distance_m
from kerbside.functions.text import matches_any, matches_none
from kerbside.functions.times import to_time_column
from kerbside.operators.joins import lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions

# Name patterns for the clusters whose riders are monitored.
MONITORED_CLUSTERS = ("%alvora%", "%brenik%", "%corvath%", "%delmira%", "%eskarn%")

BOARD = Board(
    name="geo_exception_board",
    key=["order_id"],
    version="last_updated",
    feeds=[ORDER_FEED],
    lookups=["sellers", "riders", "service_clusters"],
    schema="""
        order_id bigint NOT NULL, seller_id bigint, outlet_name string, order_source int, amount decimal(12,2),
        cluster_name string, operational_city string, rider_id bigint, rider_name string, allotted_phone string,
        locality string, curr_time timestamp_ntz, last_updated timestamp_ntz, scheduled_time timestamp_ntz,
        allot_time timestamp_ntz, pickup_time timestamp_ntz, delivered_time timestamp_ntz,
        pickup_distance_m double, delivered_distance_m double
    """,
)


def geo_exception_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
    watched_clusters: Sequence[str] = MONITORED_CLUSTERS,
    excluded_clusters: Sequence[str] = ("%hub%",),
    van_outlets: Sequence[str] = ("%crate%",),
    express_waybills: Sequence[str] = ("%express%",),
    max_pickup_m: float = 200,
    max_delivery_m: float = 1000,
) -> DataFrame:
    """Refresh the board of orders whose rider was far from the outlet at pickup or from the customer at delivery.

    Covers orders placed directly by active sellers in `watched_clusters`. For `van_outlets`,
    which load orders in bulk, only express orders are checked.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    clusters = (
        tables.clusters()
        .where(
            matches_any("cluster_name", watched_clusters)
            & matches_none("cluster_name", excluded_clusters)
        )
        .select("cluster_id", "cluster_name", "operational_city")
    )
    outlets = (
        tables.sellers()
        .where((col("seller_status") == ACTIVE) & col("address").isNotNull())
        .select("seller_id", "outlet_name", "address")
    )
    riders = (
        tables.riders()
        .where("has_profile")
        .select("rider_id", "rider_name", "allotted_phone")
    )
    pickup_point = Point.of_trip("pickup")
    delivery_point = Point.of_trip("delivered")
    distance_columns = {
        "pickup_distance_m": audit_distance_m(Point.of("address"), Point.of("pickup")),
        "delivered_distance_m": audit_distance_m(Point.of(), Point.of("drop")),
    }
    return cycle.publish(
        cycle.changes(ORDER_FEED)
        .where(
            (col("order_source") == SELLER_SOURCE)
            & pickup_point.usable()
            & delivery_point.usable()
        )
        .withColumns({"pickup": pickup_point.struct(), "drop": delivery_point.struct()})
        .transform(lookup, clusters, "cluster_id", "inner")
        .transform(lookup, outlets, "seller_id", "inner")
        .where(
            matches_none("outlet_name", van_outlets)
            | matches_any("awb", express_waybills)
        )
        .withColumns(distance_columns)
        .where(
            (col("pickup_distance_m") > max_pickup_m)
            | (col("delivered_distance_m") > max_delivery_m)
        )
        .transform(lookup, riders, "rider_id", "inner")
        .transform(latest_order_versions)
        .withColumn("curr_time", to_time_column(now))
        .orderBy("cluster_name", "scheduled_time", "order_id")
    )
