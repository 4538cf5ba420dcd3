"""Rider locations aggregated by grid cell and day."""

import operator
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    lit,
    struct,
)

from kerbside.functions.geo import (
    COORDINATE_COLUMNS,
    Point,
    geohash_bits,
    geohash_cell,
    encode_geohash_cell,
    grid_cell,
)
from kerbside.functions.times import date_of, trailing_week_window, is_in_date_range
from kerbside.sinks.period_folders import overwrite_period_partitions
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store

COVERAGE_CELLS_PER_DEGREE = 100

# Each HLL sketch has at most 2^14 registers: 16 KB, with a standard error of 0.8%.
# Sketches with few distinct riders are much smaller.
SKETCH_BITS = 14


def location_heatmap(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    zooms: Sequence[int] = (5, 6, 7),
) -> DataFrame:
    """Write daily map tiles with ping count, distinct rider count and mean position. Each zoom is a geohash length.

    Pings are aggregated once per rider at the highest zoom level, then rolled up into the coarser tiles.
    """
    max_zoom, axes = max(zooms), ["north", "east"]

    def get_tile_origin(zoom: int) -> Column:
        """Return a struct of `zoom` and the `max_zoom` cell at the south-west corner of the enclosing tile."""
        unused_bits = map(operator.sub, geohash_bits(max_zoom), geohash_bits(zoom))
        cell_cols = [
            col(axis).bitwiseAND(-1 << bits).alias(axis)
            for axis, bits in zip(axes, unused_bits)
        ]
        return struct(lit(zoom).alias("zoom"), *cell_cols)

    tiles = (
        _get_pings_with_date(SourceTables(spark, data_dir), first_day, last_day)
        .withColumns(dict(zip(axes, geohash_cell(Point.of(), max_zoom))))
        .groupBy("map_date", "rider_id", *axes)
        .agg(
            count("*").alias("pings"),
            *[F.sum(name).alias(name) for name in COORDINATE_COLUMNS],
        )
        .select(
            "map_date",
            "rider_id",
            "pings",
            *COORDINATE_COLUMNS,
            inline(array(*map(get_tile_origin, zooms))),
        )
        .groupBy("map_date", "zoom", *axes)
        .agg(
            F.sum("pings").alias("pings"),
            count_distinct("rider_id").alias("rider_count"),
            *[
                (F.sum(name) / F.sum("pings")).alias(name)
                for name in COORDINATE_COLUMNS
            ],
        )
        .withColumn(
            "geohash", left(encode_geohash_cell(*map(col, axes), max_zoom), "zoom")
        )
        .select(
            "map_date", "geohash", "zoom", "pings", "rider_count", *COORDINATE_COLUMNS
        )
    )
    output_dir = open_store(spark, store_dir) / "location_heatmap"
    return overwrite_period_partitions(
        tiles, output_dir, ["map_date", "zoom"], first_day, last_day
    )


def approx_rider_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate the distinct riders in each grid cell of about 1 km, per day and over the trailing week.

    Pings in the date range are stored as one HyperLogLog sketch per cell and day. All metrics come from
    the stored sketches, so a nightly incremental run reads one day of pings and still reports full weeks.
    """
    sketches = (
        _get_pings_with_date(SourceTables(spark, data_dir), first_day, last_day)
        .groupBy(*grid_cell(Point.of(), COVERAGE_CELLS_PER_DEGREE), "map_date")
        .agg(
            count("*").alias("pings"),
            hll_sketch_agg("rider_id", SKETCH_BITS).alias("riders"),
        )
    )
    output_dir = open_store(spark, store_dir) / "rider_coverage_sketches"
    week_window = trailing_week_window(["cell_y", "cell_x"], "map_date")
    return (
        overwrite_period_partitions(
            sketches, output_dir, ["map_date"], first_day, last_day
        )
        .withColumn("day_riders", hll_sketch_estimate("riders"))
        .withColumn(
            "week_riders",
            hll_sketch_estimate(hll_union_agg("riders").over(week_window)),
        )
        .drop("riders")
    )


def _get_pings_with_date(
    tables: SourceTables, first_day: date | None, last_day: date | None
) -> DataFrame:
    pings = tables.usable_pings().where(
        is_in_date_range("update_timestamp", first_day, last_day)
    )
    return pings.withColumn("map_date", date_of("update_timestamp"))
