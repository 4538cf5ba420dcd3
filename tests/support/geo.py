"""Brute-force reference implementations for geospatial tests."""

import numpy as np


def haversine_metres(lat1, lon1, lat2, lon2):
    """Return the haversine distance in metres between coordinates in degrees, given as scalars or arrays."""
    lat_term = np.sin(np.radians(np.subtract(lat2, lat1)) / 2) ** 2
    lon_term = np.sin(np.radians(np.subtract(lon2, lon1)) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    return 2 * 6_367_000 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


def mean_distance(points: np.ndarray, latitude, longitude):
    """Return the mean distance in metres from each given position to `points`, an array of (lat, lon) rows."""
    return haversine_metres(
        np.asarray(latitude)[..., None], np.asarray(longitude)[..., None], *points.T
    ).mean(axis=-1)


def grid_search_min_mean_distance(points: np.ndarray) -> float:
    """Find the minimum mean distance to `points` by coarse-to-fine grid search, starting from the medoid."""
    best = points[mean_distance(points, *points.T).argmin()]
    offsets = np.mgrid[-5:6, -5:6].reshape(2, -1).T
    for step in np.ptp(points, axis=0).max() * 0.7 ** np.arange(60):
        grid = best + step * offsets
        best = grid[mean_distance(points, *grid.T).argmin()]
    return float(mean_distance(points, *best))


def assert_valid_clustering(points: np.ndarray, centroids: list[tuple]) -> None:
    """Assert that the (number, latitude, longitude, weight) rows form a converged k-means solution with k <= 4.

    With multiple clusters, the within-cluster sum of squares must be at most 60% of the total sum of squares.
    """
    coordinates = np.array([centroid[1:3] for centroid in centroids])
    assert [centroid[0] for centroid in centroids] == list(
        range(1, min(4, len(np.unique(points, axis=0))) + 1)
    )
    assert coordinates.tolist() == sorted(coordinates.tolist())
    squared_distances = ((points[:, None] - coordinates) ** 2).sum(axis=2)
    for index, centroid in enumerate(centroids):
        members = points[squared_distances.argmin(axis=1) == index]
        assert len(members) == centroid[3] > 0
        assert np.linalg.norm(members.mean(axis=0) - coordinates[index]) <= 1e-4
    if len(centroids) > 1:
        assert (
            squared_distances.min(axis=1).sum()
            <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
        )
