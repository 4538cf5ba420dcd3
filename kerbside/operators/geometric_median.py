"""Geometric median per key: the position that minimizes the mean distance to the key's points."""

from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, flatten, pandas_udf, sqrt

from kerbside.functions.geo import AXES, TRACKING_EARTH_RADIUS_M, Point
from kerbside.functions.values import weighted_mean
from kerbside.operators.centres import group_by_polar_cell, approximate_centres
from kerbside.workspace import materialize

# The mean distance may exceed the optimum by the absolute (metres) or relative tolerance, whichever is larger.
TOLERANCE_M = 1.0
RELATIVE_TOLERANCE = 0.001

_VALUES_PER_CELL = 2 + len(AXES)
_MAX_PASSES = 8
_MAX_STEPS = 100_000

# Smooths distances near zero to avoid division by zero when the estimate coincides with a point.
_SMOOTHING_M = TOLERANCE_M / 10

# Above this mean distance, points on a sphere can have several local minima, so multiple starts are tried.
_WIDE_SPREAD_M = 1_000_000
_NUM_RESTARTS = 32


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Compute the geometric median `centre` of each key's `latitude`, `longitude` and `weight` rows, within tolerance.

    Spark aggregates the points into cells around an initial estimate, and the median of the cells is solved
    in memory. The cell sizes bound the approximation error. For the rare key whose bound is too large, the
    grid is recentred on the new estimate, so the points are scanned once or twice rather than once per iteration.
    Raises RuntimeError if a median cannot be shown to be within the tolerance.
    """
    solve_udf = pandas_udf(
        _solve_medians, "latitude double, longitude double, settled boolean"
    )
    points = points.withColumns(Point.of().in_space())
    cell_size = sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in AXES))
    cell_stats = array(
        F.sum("weight"), cell_size, *[weighted_mean(axis, "weight") for axis in AXES]
    )
    pending = approximate_centres(points, key)
    converged = []
    for _ in range(_MAX_PASSES):
        solved = materialize(
            group_by_polar_cell(points, key, pending)
            .agg(cell_stats.alias("cell"))
            .groupBy(key)
            .agg(solve_udf(flatten(collect_list("cell"))).alias("median"))
            .select(key, Point.of("median").struct().alias("centre"), "median.settled"),
            "medians",
        )
        converged.append(solved.where("settled"))
        pending = solved.where("NOT settled")
        if pending.isEmpty():
            return reduce(DataFrame.union, converged).drop("settled")
    raise RuntimeError(
        f"{pending.count()} medians did not settle within {_MAX_PASSES} passes"
    )


class _CellBatch(NamedTuple):
    """Cells stored contiguously by key: unit vectors, weights normalised per key, and the cell count of each key."""

    places: np.ndarray
    shares: np.ndarray
    counts: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Return each key's weighted mean of per-cell scalars or vectors."""
        return np.add.reduceat(
            (values.T * self.shares).T, self.counts.cumsum() - self.counts
        )

    def of_keys(self, key_mask: np.ndarray) -> Self:
        cell_mask = key_mask.repeat(self.counts)
        return _CellBatch(
            self.places[cell_mask], self.shares[cell_mask], self.counts[key_mask]
        )

    def ways_from(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return great-circle distances in metres and unit tangent vectors from each key's position to its cells."""
        origins = positions.repeat(self.counts, axis=0)
        chords = self.places - origins
        distances = (
            2
            * TRACKING_EARTH_RADIUS_M
            * np.arcsin(np.minimum(np.linalg.norm(chords, axis=1) / 2, 1))
        )
        return distances, _normalise_vectors(
            chords - (chords * origins).sum(axis=1, keepdims=True) * origins
        )

    def mean_distance(self, positions: np.ndarray) -> np.ndarray:
        return self.mean(self.ways_from(positions)[0])


def _solve_medians(cells_by_key: pd.Series) -> pd.DataFrame:
    """Solve the cell medians for a batch of keys, and flag those within tolerance for the underlying points."""
    weights, sizes, *axes = (
        np.concatenate(cells_by_key.to_numpy()).reshape(-1, _VALUES_PER_CELL).T
    )
    counts = cells_by_key.map(len).to_numpy() // _VALUES_PER_CELL
    offsets = counts.cumsum() - counts
    cells = _CellBatch(
        _normalise_vectors(np.column_stack(axes)),
        weights / np.add.reduceat(weights, offsets).repeat(counts),
        counts,
    )

    # The small perturbation gives a valid starting point when the mean vector is zero.
    medians = _weiszfeld(
        cells,
        _normalise_vectors(cells.mean(cells.places) + 1e-9 * cells.places[offsets]),
    )
    for key in np.flatnonzero(cells.mean_distance(medians) > _WIDE_SPREAD_M):
        medians[key] = _best_of_restarts(
            cells.of_keys(np.arange(len(counts)) == key), medians[key]
        )

    # The mean distance to a cell's points is bounded below by the distance to its centroid, and above using its size.
    distances, _ = cells.ways_from(medians)
    lower_bound = cells.mean(distances)
    upper_bound = cells.mean(np.hypot(distances, sizes / 2))
    x, y, z = medians.T
    return pd.DataFrame(
        {
            "latitude": np.degrees(np.arctan2(z, np.hypot(x, y))),
            "longitude": np.degrees(np.arctan2(y, x)),
            "settled": upper_bound - lower_bound <= _tolerance(lower_bound) / 2,
        }
    )


def _weiszfeld(cells: _CellBatch, initial_positions: np.ndarray) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere. A key stops once its gradient allows only negligible improvement."""
    medians = initial_positions.copy()
    active_keys = np.arange(len(initial_positions))
    for _ in range(_MAX_STEPS):
        distances, directions = cells.ways_from(medians[active_keys])
        inverse_distances = 1 / np.hypot(distances, _SMOOTHING_M)
        mean_distance = cells.mean(distances)
        neg_gradient = cells.mean(directions * (distances * inverse_distances)[:, None])
        # The optimum is at most twice the mean distance away.
        unconverged = (
            np.linalg.norm(neg_gradient, axis=1) * 2 * mean_distance
            > _tolerance(mean_distance) / 4
        )
        if not unconverged.any():
            return medians
        steps = (
            neg_gradient
            / cells.mean(inverse_distances)[:, None]
            / TRACKING_EARTH_RADIUS_M
        )
        cells = cells.of_keys(unconverged)
        active_keys = active_keys[unconverged]
        medians[active_keys] = _normalise_vectors(
            medians[active_keys] + steps[unconverged]
        )
    raise RuntimeError(
        f"{len(active_keys)} medians did not settle within {_MAX_STEPS} steps"
    )


def _best_of_restarts(cells: _CellBatch, median: np.ndarray) -> np.ndarray:
    """Return one key's best median after restarting from `median` and from cells sampled evenly by weight."""
    sample_indices = np.unique(
        cells.shares.cumsum().searchsorted(np.arange(_NUM_RESTARTS) / _NUM_RESTARTS)
    )
    initial_positions = np.vstack([median, cells.places[sample_indices]])
    replicated_cells = _CellBatch(
        *[np.concatenate([values] * len(initial_positions)) for values in cells]
    )
    medians = _weiszfeld(replicated_cells, initial_positions)
    return medians[replicated_cells.mean_distance(medians).argmin()]


def _tolerance(mean_distance: np.ndarray) -> np.ndarray:
    return np.maximum(TOLERANCE_M, RELATIVE_TOLERANCE * mean_distance)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
