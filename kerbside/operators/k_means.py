"""Weighted k-means for many keys in parallel, whereas MLlib would fit one model per key sequentially."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    bool_and,
    col,
    collect_list,
    count,
    element_at,
    flatten,
    inline,
    pandas_udf,
    sort_array,
    struct,
    transform,
    when,
)

from kerbside.functions.geo import COORDINATE_COLUMNS, Point
from kerbside.functions.values import weighted_mean
from kerbside.operators.centres import group_by_polar_cell, approximate_centres
from kerbside.operators.joins import lookup
from kerbside.workspace import materialize

_MAX_STEPS = 1000


def k_means(points: DataFrame, key: str, k: int, tolerance: float) -> DataFrame:
    """Return up to `k` centroids per key from distinct `latitude`, `longitude` and `weight` rows.

    Distances are Euclidean, in degrees. Centroids are numbered from south to north in `place`, and `weight` is
    the total weight of their assigned points. They are initialized in memory from a bounded number of
    pre-aggregated cells. Spark then runs Lloyd iterations on the full data, usually just one, until every
    centroid is within `tolerance` of its cluster's mean.
    """

    @pandas_udf("array<struct<latitude: double, longitude: double>>")
    def init_centroids(cells_by_key: pd.Series) -> pd.Series:
        return cells_by_key.map(
            lambda cells: _cluster_cells(np.reshape(cells, (-1, 3)), k)
        )

    cell_summary = array(
        *[weighted_mean(name, "weight") for name in COORDINATE_COLUMNS], F.sum("weight")
    )
    pending_df = (
        group_by_polar_cell(points, key, approximate_centres(points, key))
        .agg(cell_summary.alias("cell"))
        .groupBy(key)
        .agg(
            sort_array(init_centroids(flatten(sort_array(collect_list("cell"))))).alias(
                "centres"
            )
        )
    )
    converged_dfs = []
    for _ in range(_MAX_STEPS):
        iteration_df = materialize(
            _lloyd_step(points, pending_df.select(key, "centres"), key, k, tolerance),
            "centres",
        )
        converged_dfs.append(iteration_df.where("settled"))
        pending_df = iteration_df.where("NOT settled")
        if pending_df.isEmpty():
            clusters = reduce(DataFrame.union, converged_dfs).select(
                key, inline("groups")
            )
            return clusters.select(key, "place", "centre.*", "weight")
    raise RuntimeError(f"The centres did not settle within {tolerance} degrees")


def _lloyd_step(
    points: DataFrame, centroids: DataFrame, key: str, k: int, tolerance: float
) -> DataFrame:
    """Run one Lloyd iteration per key, returning clusters (`groups`), convergence (`settled`) and updated `centres`.

    A missing or empty cluster is reseeded with the point farthest from its assigned centroid.
    """
    centroid_distances = transform(
        "centres",
        lambda centroid, index: struct(
            _squared_distance(Point.of(centroid), Point.of()).alias("gap"),
            (index + 1).alias("place"),
        ),
    )
    mean = Point(*[weighted_mean(name, "weight") for name in COORDINATE_COLUMNS])
    farthest_point = F.max(struct("choice.gap", Point.of().struct().alias("point")))
    reseed_point = when(count("*") < k, F.max("worst")["point"])
    within_tolerance = bool_and(
        _squared_distance(Point.of("centre"), Point.of("mean")) <= tolerance**2
    )
    return (
        lookup(points, centroids, key, "inner")
        .withColumn("choice", array_min(centroid_distances))
        .groupBy(
            key,
            "choice.place",
            element_at("centres", col("choice.place")).alias("centre"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            mean.struct().alias("mean"),
            when(count("*") > 1, farthest_point).alias("worst"),
        )
        .groupBy(key)
        .agg(
            collect_list(struct("place", "centre", "weight")).alias("groups"),
            (
                within_tolerance
                & reseed_point.isNull()
                & (F.max("place") == count("*"))
            ).alias("settled"),
            sort_array(
                array_compact(array_append(collect_list("mean"), reseed_point))
            ).alias("centres"),
        )
    )


def _squared_distance(a: Point, b: Point) -> Column:
    delta_lat = a.latitude - b.latitude
    delta_lon = a.longitude - b.longitude
    return delta_lat * delta_lat + delta_lon * delta_lon


def _cluster_cells(cells: np.ndarray, k: int) -> list[dict[str, float]]:
    """Greedily bisect the cells into up to `k` clusters, then run Lloyd iterations until assignments converge."""
    coords, weights = cells[:, :2], cells[:, 2]
    labels = np.zeros(len(cells), dtype=int)
    for new_label in range(1, min(k, len(cells))):
        clusters = [np.flatnonzero(labels == label) for label in range(new_label)]
        splits = [
            _best_split(coords, weights, member_indices)
            for member_indices in clusters
            if len(member_indices) > 1
        ]
        labels[max(splits, key=lambda split: split[0])[1]] = new_label
    for _ in range(_MAX_STEPS):
        membership = (labels == np.unique(labels)[:, None]) * weights
        centroids = membership @ coords / membership.sum(axis=1, keepdims=True)
        previous_labels, labels = labels, ((coords[:, None] - centroids) ** 2).sum(
            axis=2
        ).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return [
        {"latitude": latitude, "longitude": longitude}
        for latitude, longitude in centroids
    ]


def _best_split(
    coords: np.ndarray, weights: np.ndarray, member_indices: np.ndarray
) -> tuple[float, np.ndarray]:
    """Find the split along a cluster's principal axis that most reduces its weighted sum of squared errors.

    Return the reduction and the indices on one side of the split.
    """
    weights = weights[member_indices]
    offsets = coords[member_indices] - np.average(
        coords[member_indices], axis=0, weights=weights
    )
    weighted_offsets = offsets * weights[:, None]
    order = np.argsort(
        offsets @ np.linalg.eigh(weighted_offsets.T @ offsets).eigenvectors[:, -1]
    )
    left_weights = weights[order].cumsum()[:-1]
    gains = (weighted_offsets[order].cumsum(axis=0)[:-1] ** 2).sum(axis=1) * (
        1 / left_weights + 1 / (weights.sum() - left_weights)
    )
    return gains.max(), member_indices[order[: gains.argmax() + 1]]
