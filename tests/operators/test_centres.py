import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import geometric_median
from kerbside.operators.centres import group_by_polar_cell, approximate_centres
from kerbside.operators.geometric_median import geometric_medians
from kerbside.operators.k_means import k_means
from tests.support.geo import (
    assert_valid_clustering,
    grid_search_min_mean_distance,
    mean_distance,
)

TOWN_COORDINATES = np.array([12.9, 77.6])


def make_point_clouds() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)

    def make_cluster(
        count: int, stddev: float, lat_offset: float = 0, lon_offset: float = 0
    ) -> np.ndarray:
        return (
            TOWN_COORDINATES
            + (lat_offset, lon_offset)
            + rng.normal(size=(count, 2)) * stddev
        )

    return {
        "one point": make_cluster(1, 0),
        "all the same": make_cluster(9, 0),
        "two places": np.vstack([make_cluster(5, 0), make_cluster(5, 0, 0.1)]),
        "nearly even camps": np.vstack(
            [make_cluster(100, 1e-4), make_cluster(101, 1e-4, 0.5, 0.5)]
        ),
        "three camps": np.vstack(
            [
                make_cluster(40, 1e-3, 1),
                make_cluster(40, 1e-3, 0, 1),
                make_cluster(79, 2e-3, -1, -1),
            ]
        ),
        "a line": TOWN_COORDINATES + np.outer(np.arange(11), [1e-3, 2e-3]),
        "strays": np.vstack([make_cluster(30, 2e-4), make_cluster(3, 8)]),
        "twins": TOWN_COORDINATES
        + [(0, 0), (0, 1e-9), (1, 1), (1, 1 + 1e-9), (1, 1 + 2e-9)],
        "wide": make_cluster(1500, 0.05),
        "continents": np.array(
            [(0.5, 0.0)] * 5
            + [(0.5, 100.0)] * 2
            + [(0.5, 170.0)] * 4
            + [(0.5, -100.0)] * 3
        ),
        "date line": np.array(
            [
                (-16.8, 179.999),
                (-16.801, -179.999),
                (-16.799, -179.998),
                (-16.8, 179.997),
            ]
        ),
    }


@pytest.fixture
def points(spark):
    rows = [
        (name, *point)
        for name, coordinates in make_point_clouds().items()
        for point in coordinates.tolist()
    ]
    points_df = spark.createDataFrame(
        rows, "shape string, latitude double, longitude double"
    )
    return points_df.groupBy(*points_df.columns).agg(F.count("*").alias("weight"))


def test_geometric_medians_are_within_tolerance(points):
    centres = dict(geometric_medians(points, "shape").collect())
    assert centres.keys() == make_point_clouds().keys()
    for name, coordinates in make_point_clouds().items():
        min_distance = grid_search_min_mean_distance(coordinates)
        assert mean_distance(coordinates, *centres[name]) <= min_distance + max(
            1, min_distance / 1000
        ), name


def test_k_means_converges_to_cluster_means(points):
    centres = k_means(points, "shape", 4, 5e-5).orderBy("place").collect()
    for name, coordinates in make_point_clouds().items():
        assert_valid_clustering(
            coordinates, [centre[1:] for centre in centres if centre.shape == name]
        )


def test_polar_cell_count_per_key_is_bounded(spark):
    points_df = spark.range(1_000_000).selectExpr(
        "1 AS outlet",
        "12.9 + randn(1) / 1000 AS latitude",
        "77.6 + randn(2) / 1000 AS longitude",
    )
    assert (
        group_by_polar_cell(
            points_df, "outlet", approximate_centres(points_df, "outlet")
        )
        .count()
        .count()
        < 50_000
    )


@pytest.mark.parametrize("limit", ["_MAX_PASSES", "_MAX_STEPS"])
def test_geometric_median_raises_when_not_converged(spark, monkeypatch, limit):
    monkeypatch.setattr(geometric_median, limit, 0)
    points_df = spark.sql(
        "VALUES (1, 12.9D, 77.6D, 1L), (1, 13.0D, 77.6D, 1L) AS p(key, latitude, longitude, weight)"
    )
    with pytest.raises(Exception, match="did not settle"):
        geometric_medians(points_df, "key")
