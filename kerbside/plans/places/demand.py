"""Geographic distribution of order demand."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    inline,
    lit,
    lower,
    struct,
    trim,
)

from kerbside.functions.geo import COORDINATE_COLUMNS, Point, grid_cell
from kerbside.operators.components import label_connected_cells
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize


def delivery_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 500,
    busy_factor: float = 2,
) -> DataFrame:
    """Find connected components of grid cells with at least `busy_factor` times the mean orders per non-empty cell.

    A hotspot is identified by the westernmost of its southernmost cells. A hotspot served by several clusters
    suggests that a cluster boundary runs through it.
    """
    cell_keys = ["cell_y", "cell_x"]
    sum_cols = ["orders", *COORDINATE_COLUMNS]
    cell_cluster_totals = materialize(
        SourceTables(spark, data_dir)
        .current_orders()
        .where(Point.of().usable())
        .withColumn("orders", lit(1))
        .groupBy(*grid_cell(Point.of(), cells_per_degree), "cluster_id")
        .agg(*[F.sum(name).alias(name) for name in sum_cols]),
        "cells",
    )
    cell_totals = cell_cluster_totals.groupBy(*cell_keys).agg(
        F.sum("orders").alias("orders")
    )
    busy_cells = cell_totals.where(
        col("orders") >= cell_totals.agg(avg("orders") * busy_factor).scalar()
    )
    return (
        cell_cluster_totals.join(label_connected_cells(busy_cells), cell_keys)
        .groupBy("area")
        .agg(
            F.min(struct(*cell_keys)).alias("name"),
            count_distinct(*cell_keys).alias("cells"),
            F.sum("orders").alias("order_count"),
            count_distinct("cluster_id").alias("cluster_count"),
            *[
                (F.sum(name) / F.sum("orders")).alias(name)
                for name in COORDINATE_COLUMNS
            ],
        )
        .select("name.*", "cells", "order_count", "cluster_count", *COORDINATE_COLUMNS)
    )


def approx_busy_localities(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    error_share: float = 0.001,
) -> DataFrame:
    """Find the free-text localities with at least `min_share` of all orders, after trimming and lowercasing.

    A fixed-size frequent-items sketch avoids shuffling all the values, most of which occur only once.
    The error in both the counts and the threshold is less than `error_share` of all orders.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of all rows. Lowering the threshold by half of
    # error_share allows for that error in both directions.
    max_items_tracked = ceil(10 / error_share)
    threshold = min_share - error_share / 2
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .select(lower(trim("locality")).alias("locality_key"))
        .where(col("locality_key") != "")
        .selectExpr(
            f"approx_top_k(locality_key, {ceil(2 / threshold)}, {max_items_tracked}) AS top",
            "count(*) AS orders",
        )
        .select(inline("top"), "orders")
        .where(col("count") >= col("orders") * threshold)
        .selectExpr("item AS locality_key", "count AS order_count")
    )
