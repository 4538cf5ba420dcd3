"""Validation of reported deliveries against rider GPS pings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbside.functions.geo import Point, distance_m
from kerbside.functions.orders import is_delivered
from kerbside.functions.riders import MAX_PING_AGE
from kerbside.operators.timelines import previous
from kerbside.plans.tracking.tracks import (
    TIME_COLUMN,
    gps_fix_struct,
    build_rider_tracks,
)
from kerbside.sources.tables import SourceTables


def delivery_location_check(
    spark: SparkSession,
    data_dir: str,
    *,
    freshness: timedelta = MAX_PING_AGE,
    max_distance_m: float = 1000
) -> DataFrame:
    """Check whether the rider's last ping before each delivery was near the customer's address.

    Pings are used because, unlike the trip points that the app sends with the order, riders cannot control them.
    """
    tables = SourceTables(spark, data_dir)
    address = when(Point.of().usable(), Point.of().struct()).alias("address")
    deliveries = (
        tables.current_orders()
        .where(is_delivered())
        .dropna(subset=["rider_id", "delivered_time"])
        .select(
            "order_id", "rider_id", col("delivered_time").alias(TIME_COLUMN), address
        )
    )
    ping = col("ping")
    verdict = (
        when(col("location_id").isNull(), "no_ping")
        .when(col("distance_m").isNull(), "no_address")
        .when(col("distance_m") > max_distance_m, "far")
        .otherwise("near")
    )
    return (
        build_rider_tracks(tables, deliveries, ["order_id"])
        .with_columns(ping=previous(gps_fix_struct(TIME_COLUMN, "location_id")))
        .rows()
        .dropna(subset=["order_id"])
        .withColumn(
            "ping", when(col(TIME_COLUMN) - ping[TIME_COLUMN] <= freshness, ping)
        )
        .select(
            "order_id",
            "rider_id",
            "ping.location_id",
            ping[TIME_COLUMN].alias("ping_time"),
            distance_m(Point.of(ping), Point.of("address")).alias("distance_m"),
        )
        .withColumn("verdict", verdict)
    )
