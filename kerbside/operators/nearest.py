"""Exact k-nearest-neighbour join between two sets of points, without a cross join."""

import operator
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from kerbside.functions.geo import (
    AXES,
    COORDINATE_COLUMNS,
    MAX_GEOHASH_LENGTH,
    Point,
    distance_m,
    geohash,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import top_per_key
from kerbside.workspace import materialize

# Up to this many targets are embedded in the UDF closure, which avoids shuffling the origins.
MAX_INLINE_TARGETS = 4096
_ORIGINS_PER_BATCH = 512

# Number of subcells per geohash cell. Subdivision stops once no cell holds more than this many targets.
_FAN_OUT = 32

# Tolerances that prevent floating-point error from excluding tied candidates.
_DISTANCE_EPSILON_M = 0.001
_COSINE_EPSILON = 1e-14


def nearest_neighbour_join(
    origins: DataFrame,
    origin_id: str,
    targets: DataFrame,
    target_id: str,
    count: int,
    within_m: float = float("inf"),
) -> DataFrame:
    """Join each origin to its `count` nearest targets, adding the rank (`place`), `target_id` and `distance_m`.

    Both sides need a valid `latitude` and `longitude` and a unique bigint id. Ties are broken by lowest id.
    An origin with no target within `within_m` keeps one row, with nulls in the added columns.
    """
    targets = targets.select(target_id, *COORDINATE_COLUMNS)
    target_rows = targets.take(MAX_INLINE_TARGETS + 1)
    if len(target_rows) <= MAX_INLINE_TARGETS:
        return _nearest_inline(origins, target_rows, target_id, count, within_m)
    query_points = origins.select(origin_id, Point.of().struct().alias("origin"))
    pairs = (
        _find_candidate_pairs(
            query_points,
            origin_id,
            top_per_key(targets, COORDINATE_COLUMNS, [target_id], count),
            count,
            within_m,
        )
        .select(
            origin_id,
            target_id,
            distance_m(Point.of("origin"), Point.of()).alias("distance_m"),
        )
        .where(col("distance_m") <= within_m)
    )
    ranked_df = top_per_key(pairs, [origin_id], ["distance_m", target_id], count)
    return origins.join(ranked_df, origin_id, "left").select(
        *origins.columns, "place", target_id, "distance_m"
    )


def _nearest_inline(
    origins: DataFrame, targets: list[Row], target_id: str, count: int, within_m: float
) -> DataFrame:
    """Find each origin's candidate targets with a map-side UDF, then rank them by exact distance."""
    targets_by_location = defaultdict(list)
    for target in sorted(map(tuple, targets)):
        targets_by_location[target[1:]].append(target)
    target_type = pa.struct(
        {target_id: pa.int64(), "latitude": pa.float64(), "longitude": pa.float64()}
    )
    target_array = pa.array(
        [
            target
            for colocated in targets_by_location.values()
            for target in colocated[:count]
        ],
        target_type,
    )
    target_vectors = _to_unit_vectors(*map(target_array.field, COORDINATE_COLUMNS))

    @arrow_udf(
        f"array<struct<{target_id}: bigint, latitude: double, longitude: double>>"
    )
    def find_candidates(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        candidate_counts, indices = _find_nearest_indices(
            _to_unit_vectors(latitudes, longitudes), target_vectors, count
        )
        return pa.ListArray.from_arrays(
            np.r_[0, candidate_counts.cumsum()], target_array.take(indices)
        )

    def with_distance(target: Column) -> Column:
        return struct(
            distance_m(Point.of(), Point.of(target)).alias("distance_m"),
            target[target_id],
        )

    nearest = F.slice(sort_array(transform("shortlist", with_distance)), 1, count)
    nearest_in_radius = F.filter(
        nearest, lambda target: target["distance_m"] <= within_m
    )
    return (
        origins.withColumn("shortlist", find_candidates(*Point.of()))
        .select(
            *origins.columns,
            posexplode_outer(nearest_in_radius).alias("index", "target"),
        )
        .select(
            *origins.columns,
            (col("index") + 1).alias("place"),
            f"target.{target_id}",
            "target.distance_m",
        )
    )


def _to_unit_vectors(latitudes: pa.Array, longitudes: pa.Array) -> np.ndarray:
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _find_nearest_indices(
    origins: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each origin's `count` nearest targets, including ties within floating-point tolerance.

    Return the number of candidates per origin and their flattened target indices.
    """
    candidate_counts, indices = [], []
    for batch in np.array_split(origins, len(origins) // _ORIGINS_PER_BATCH + 1):
        cosines = batch @ targets.T
        threshold = (
            np.partition(cosines, -count)[:, [-count]] if len(targets) > count else -1
        )
        is_candidate = cosines >= threshold - _COSINE_EPSILON
        candidate_counts.append(is_candidate.sum(axis=1))
        indices.append(is_candidate.nonzero()[1])
    return np.concatenate(candidate_counts), np.concatenate(indices)


def _find_candidate_pairs(
    query_points: DataFrame,
    origin_id: str,
    targets: DataFrame,
    count: int,
    within_m: float,
) -> DataFrame:
    """Pair each origin with a small superset of its nearest targets by searching progressively finer geohash cells.

    Dense areas are subdivided further, so the number of pairs per origin stays small at any target density. Each
    level is materialized; otherwise a single task would hold the sorts of all levels at once.
    """
    geohashed_df = targets.withColumns(
        {"code": geohash(Point.of(), MAX_GEOHASH_LENGTH), **Point.of().in_space()}
    )
    targets = materialize(geohashed_df.drop("place"), "targets")
    min_length, max_length = _choose_geohash_lengths(targets)
    boxes_agg = collect_list("box").alias("boxes")
    query_points = query_points.withColumns(
        {**Point.of("origin").in_space(), "reach": lit(float(within_m))}
    )
    top_level_df = query_points.withColumn(
        "boxes", _compute_bounding_boxes(targets, min_length).agg(boxes_agg).scalar()
    )
    cells = materialize(
        _explode_candidate_cells(top_level_df, origin_id, count), "cells"
    )
    for length in range(min_length, max_length):
        subcells = (
            _compute_bounding_boxes(targets, length + 1)
            .groupBy(substring("box.cell", 1, length).alias("cell"))
            .agg(boxes_agg)
        )
        candidate_subcells = _explode_candidate_cells(
            lookup(cells, subcells, "cell", "inner"), origin_id, count
        )
        cells = materialize(
            _prune_candidate_cells(candidate_subcells, origin_id, count), "cells"
        )
    targets_with_cell = targets.withColumn("cell", substring("code", 1, max_length))
    pairs = lookup(
        cells,
        targets_with_cell.withColumnsRenamed({axis: f"target_{axis}" for axis in AXES}),
        "cell",
        "inner",
    )
    return pairs.where(
        _is_within_search_radius(
            _euclidean_norm([col(f"target_{axis}") - col(axis) for axis in AXES])
        )
    )


def _choose_geohash_lengths(targets: DataFrame) -> tuple[int, int]:
    """Return the geohash lengths at which the search starts and ends.

    It starts at the finest level with at most `_FAN_OUT` cells and ends at the coarsest level with at most
    `_FAN_OUT` targets per cell.
    """
    level_stats = (
        targets.withColumn("length", explode(sequence(lit(1), lit(MAX_GEOHASH_LENGTH))))
        .groupBy("length", left("code", "length"))
        .count()
        .groupBy("length")
        .agg(F.count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    max_length = min(
        (level.length for level in level_stats if level.fullest <= _FAN_OUT),
        default=MAX_GEOHASH_LENGTH,
    )
    return (
        min(
            max_length,
            max(level.length for level in level_stats if level.cells <= _FAN_OUT),
        ),
        max_length,
    )


def _compute_bounding_boxes(targets: DataFrame, length: int) -> DataFrame:
    """Return a `box` struct per cell with its geohash, target count and the 3D bounds of its targets."""
    lower_bounds = [F.min(axis).alias(f"min_{axis}") for axis in AXES]
    upper_bounds = [F.max(axis).alias(f"max_{axis}") for axis in AXES]
    cell = substring("code", 1, length).alias("cell")
    return (
        targets.groupBy(cell)
        .agg(F.count("*").alias("targets"), *lower_bounds, *upper_bounds)
        .select(struct("*").alias("box"))
    )


def _explode_candidate_cells(
    query_points: DataFrame, origin_id: str, count: int
) -> DataFrame:
    """Explode `boxes` into one row per cell that may contain a nearest target, filtering out the rest beforehand.

    The search radius (`reach`) is tightened to a distance guaranteed to contain `count` targets.
    """

    def with_distance_bounds(box: Column) -> Column:
        axis_offsets = [
            (box[f"min_{axis}"] - col(axis), col(axis) - box[f"max_{axis}"])
            for axis in AXES
        ]
        min_distance = _euclidean_norm(
            [greatest(*offsets, lit(0.0)) for offsets in axis_offsets]
        ).alias("near")
        max_distance = _euclidean_norm(
            [least(*offsets) for offsets in axis_offsets]
        ).alias("far")
        return struct(
            max_distance,
            min_distance,
            box["targets"].alias("targets"),
            box["cell"].alias("cell"),
        )

    def repeat_max_distance(box: Column) -> Column:
        return array_repeat(box["far"], least(box["targets"], lit(count)).cast("int"))

    radius_upper_bound = get(
        flatten(transform(F.slice("boxes", 1, count), repeat_max_distance)), count - 1
    )
    candidate_boxes = F.filter(
        "boxes", lambda box: _is_within_search_radius(box["near"])
    )
    return (
        query_points.withColumn(
            "boxes", sort_array(transform("boxes", with_distance_bounds))
        )
        .withColumn("reach", least("reach", radius_upper_bound))
        .select(origin_id, "origin", *AXES, "reach", inline(candidate_boxes))
    )


def _prune_candidate_cells(cells: DataFrame, origin_id: str, count: int) -> DataFrame:
    """Tighten each origin's `reach` using the cumulative target count of its cells, and drop cells outside it."""
    origin_window = Window.partitionBy(origin_id)
    return (
        cells.withColumn(
            "enough", F.sum("targets").over(origin_window.orderBy("far")) >= count
        )
        .withColumn(
            "reach",
            F.min(least("reach", when(col("enough"), col("far")))).over(origin_window),
        )
        .where(_is_within_search_radius(col("near")))
        .select(origin_id, "origin", *AXES, "reach", "cell")
    )


def _is_within_search_radius(metres: Column) -> Column:
    return metres <= col("reach") + _DISTANCE_EPSILON_M


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(
        reduce(operator.add, [component * component for component in components])
    )
