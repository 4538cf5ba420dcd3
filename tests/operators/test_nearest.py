import numpy as np
import pytest

from kerbside.operators import nearest as module
from kerbside.operators.nearest import nearest_neighbour_join
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.geo import haversine_metres
from tests.support.plans import get_query_plan

# Widely separated towns, including one on the antimeridian and one at the pole.
TOWN_COORDINATES = np.array(
    [(12.9, 77.6), (12.92, 77.63), (-33.9, 18.4), (-16.8, 180.0), (89.99, 0.0)]
)


def generate_points(seed: int, count: int) -> list[tuple]:
    """Generate random points around the towns, ranging from coincident to several kilometres apart."""
    rng = np.random.default_rng(seed)
    spread = rng.choice([0, 1e-6, 1e-3, 0.05], (count, 1))
    points = (
        TOWN_COORDINATES[rng.integers(len(TOWN_COORDINATES), size=count)]
        + rng.normal(size=(count, 2)) * spread
    )
    return [
        (key, min(lat, 90.0), (lon + 180) % 360 - 180)
        for key, (lat, lon) in enumerate(points.tolist())
    ]


def make_points_df(spark, points, key_col):
    return spark.createDataFrame(
        points, f"{key_col} bigint, latitude double, longitude double"
    )


@pytest.mark.parametrize("target_count", [0, 2, 1500, module.MAX_INLINE_TARGETS + 1])
@pytest.mark.parametrize("count, within_m", [(1, float("inf")), (3, 800)])
def test_nearest_neighbour_join_matches_brute_force(
    spark, target_count, count, within_m
):
    origins = [*generate_points(1, 200), (999, -60.0, -100.0)]
    targets = generate_points(2, target_count)
    expected = []
    target_coords = np.array([target[1:] for target in targets]).reshape(-1, 2)
    for key, latitude, longitude in origins:
        distances = haversine_metres(latitude, longitude, *target_coords.T)
        nearest_indices = [
            index
            for index in np.argsort(distances, kind="stable")[:count]
            if distances[index] <= within_m
        ]
        matches = [
            (key, rank, int(index), float(distances[index]))
            for rank, index in enumerate(nearest_indices, 1)
        ]
        expected += matches or [(key, None, None, None)]
    result_df = nearest_neighbour_join(
        make_points_df(spark, origins, "id"),
        "id",
        make_points_df(spark, targets, "rider"),
        "rider",
        count,
        within_m,
    )
    assert_same_rows(
        collect_sorted_rows(result_df.select("id", "place", "rider", "distance_m")),
        expected,
    )


def test_candidate_pairs_per_origin_are_bounded_for_dense_targets(spark):
    targets_df = spark.range(20_000).selectExpr(
        "id", "12.9 + rand(1) / 100 AS latitude", "77.6 + rand(2) / 100 longitude"
    )
    origins_df = spark.range(100).selectExpr(
        "id AS outlet",
        "struct(12.89 + rand(3) / 30 AS latitude, 77.59 + rand(4) / 30 AS longitude) AS origin",
    )
    assert (
        module._find_candidate_pairs(origins_df, "outlet", targets_df, 3, 3000).count()
        < 100 * 50
    )


def test_candidate_search_sorts_at_most_one_level_per_job(spark, monkeypatch):
    plans, materialize = [], module.materialize

    def capture_plan_and_materialize(df, purpose):
        plans.append(get_query_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(module, "materialize", capture_plan_and_materialize)
    targets_df = spark.range(2000).selectExpr(
        "id", "12 + pow(rand(1), 4) AS latitude", "77 + pow(rand(2), 4) longitude"
    )
    origins_df = spark.range(1).selectExpr(
        "id AS outlet", "struct(12.1D AS latitude, 77.1D AS longitude) AS origin"
    )
    plans.append(
        get_query_plan(
            module._find_candidate_pairs(origins_df, "outlet", targets_df, 3, 3000)
        )
    )
    levels_per_plan = [plan.count("[sum(targets") for plan in plans]
    assert max(levels_per_plan) == 1 < sum(levels_per_plan)
