"""Bounded-size summaries of each key's points, for algorithms that estimate their centres."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import floor, log1p, percentile_approx

from kerbside.functions.geo import COORDINATE_COLUMNS, Point, bearing, distance_m
from kerbside.operators.joins import lookup

# Cell width as a fraction of its distance from the centre. This covers the globe with under 120,000 cells.
CELL_WIDTH = 0.03


def approximate_centres(points: DataFrame, key: str) -> DataFrame:
    """Estimate an outlier-resistant `centre` for each key, using the approximate median of each coordinate."""
    medians = Point(*[percentile_approx(name, 0.5, 100) for name in COORDINATE_COLUMNS])
    return points.groupBy(key).agg(medians.struct().alias("centre"))


def group_by_polar_cell(points: DataFrame, key: str, centres: DataFrame) -> GroupedData:
    """Group the points by key and by log-polar cell (ring and sector) around the key's `centre`.

    Cells are fine near the centre, where precision matters, and coarse far from it. A key's per-cell
    aggregates fit in a single task regardless of how many points it has.
    """
    centre = Point.of("centre")
    ring = floor(log1p(distance_m(centre, Point.of())) / CELL_WIDTH).alias("ring")
    sector = floor(bearing(centre, Point.of()) / CELL_WIDTH).alias("sector")
    with_centres = lookup(points, centres.select(key, "centre"), key, "inner")
    return with_centres.groupBy(key, ring, sector)
