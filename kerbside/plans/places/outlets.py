"""Outlet location estimates and rider waiting points, derived from order pickups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kerbside.functions.geo import COORDINATE_COLUMNS, Point, distance_m
from kerbside.functions.values import weighted_mean
from kerbside.operators.geometric_median import geometric_medians
from kerbside.operators.joins import lookup
from kerbside.operators.k_means import k_means
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize


def outlet_location_estimate(
    spark: SparkSession, data_dir: str, *, min_pickups: int = 5
) -> DataFrame:
    """Estimate each outlet's location from the coordinates where riders marked its orders as picked up.

    The estimate is the geometric median, which is robust to outliers. A large `offset_m` from the stored
    address combined with a small `mean_distance_m` indicates that the address is wrong.
    """
    tables = SourceTables(spark, data_dir)
    pickup_points = materialize(
        tables.current_orders()
        .select("seller_id", *Point.of_trip("pickup").columns())
        .where(Point.of().usable())
        .groupBy("seller_id", *COORDINATE_COLUMNS)
        .agg(count("*").alias("weight"))
        .transform(lookup, tables.sellers().select("seller_id"), "seller_id", "inner"),
        "pickups",
    )
    centre = Point.of("centre")
    address = Point.of("address")
    return (
        lookup(
            pickup_points,
            geometric_medians(pickup_points, "seller_id"),
            "seller_id",
            "inner",
        )
        .withColumn("distance_m", distance_m(centre, Point.of()))
        .groupBy("seller_id", *centre.columns())
        .agg(
            F.sum("weight").alias("pickups"),
            weighted_mean("distance_m", "weight").alias("mean_distance_m"),
        )
        .where(col("pickups") >= min_pickups)
        .join(tables.sellers(), "seller_id")
        .withColumn("offset_m", when(address.usable(), distance_m(Point.of(), address)))
        .select(
            "seller_id", "pickups", *COORDINATE_COLUMNS, "mean_distance_m", "offset_m"
        )
    )


def rider_waiting_points(
    spark: SparkSession,
    data_dir: str,
    *,
    per_cluster: int = 4,
    tolerance_degrees: float = 0.00005
) -> DataFrame:
    """Find the points in each cluster where idle riders are closest to the next pickup, with their order counts.

    The points are the k-means centroids of the outlet addresses, weighted by order count.
    """
    tables = SourceTables(spark, data_dir)
    pickup_points = materialize(
        tables.current_orders()
        .dropna(subset=["cluster_id"])
        .groupBy("cluster_id", "seller_id")
        .count()
        .join(tables.outlet_addresses(), "seller_id")
        .groupBy("cluster_id", *COORDINATE_COLUMNS)
        .agg(F.sum("count").alias("weight")),
        "pickups",
    )
    centroids = k_means(pickup_points, "cluster_id", per_cluster, tolerance_degrees)
    return centroids.withColumnsRenamed({"place": "point_no", "weight": "order_count"})
