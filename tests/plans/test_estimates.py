"""Test jobs that have no reference SQL against brute-force computations on the same data."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from kerbside import jobs
from tests.support.compare import (
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.support.geo import (
    assert_valid_clustering,
    grid_search_min_mean_distance,
    mean_distance,
    haversine_metres,
)
from tests.support.tables import at, order, ping

CURRENT_ORDERS_SQL = "(FROM delivery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1)"
VALID_COORDINATES_SQL = (
    "abs(latitude) <= 90 AND latitude NOT IN (0, 28.47) AND abs(longitude) <= 180"
)
ADDRESSES_SQL = (
    f"(FROM (SELECT seller_id, address.* FROM sellers) WHERE {VALID_COORDINATES_SQL})"
)


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    return run_duckdb_query(data_dir, query).fetchall()


def check_coverage(spark, data_dir):
    cells_sql = f"""
        SELECT floor(latitude * 100), floor(longitude * 100), update_timestamp::DATE, list(rider_id)
        FROM rider_locations WHERE rider_id IS NOT NULL AND update_timestamp IS NOT NULL AND {VALID_COORDINATES_SQL} GROUP BY ALL
    """
    riders_by_cell_day = {row[:3]: row[3] for row in fetch_rows(data_dir, cells_sql)}
    estimates = jobs.approx_rider_coverage(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(riders_by_cell_day)
    for y, x, day, ping_count, day_riders, week_riders in estimates:
        week_rider_ids = {
            rider_id
            for days_ago in range(7)
            for rider_id in riders_by_cell_day.get(
                (y, x, day - timedelta(days_ago)), []
            )
        }
        assert ping_count == len(riders_by_cell_day[y, x, day])
        assert (day_riders, week_riders) == pytest.approx(
            (len(set(riders_by_cell_day[y, x, day])), len(week_rider_ids)),
            rel=0.05,
            abs=1,
        )


def check_quantiles(spark, data_dir):
    durations_sql = f"""
        SELECT chain_id, stage, list(minutes)
        FROM (SELECT chain_id, unnest(['pickup', 'delivery']) AS stage,
                     (epoch_us(unnest([pickup_time, delivered_time])) - epoch_us(order_time)) / 60e6 AS minutes
              FROM {CURRENT_ORDERS_SQL} JOIN sellers USING (seller_id) WHERE order_status = 5 AND chain_id IS NOT NULL)
        WHERE minutes >= 0 GROUP BY ALL
    """
    minutes_by_group = {
        row[:2]: np.array(row[2]) for row in fetch_rows(data_dir, durations_sql)
    }
    estimates = jobs.approx_delivery_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in minutes_by_group.items()
    )
    for row in estimates:
        values = minutes_by_group[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def check_localities(spark, data_dir):
    counts_sql = f"SELECT lower(trim(locality, ' ')) AS key, count(*) FROM {CURRENT_ORDERS_SQL} WHERE key != '' GROUP BY key"
    counts = dict(fetch_rows(data_dir, counts_sql))
    estimates = dict(jobs.approx_busy_localities(spark, data_dir).collect())
    total = sum(counts.values())
    assert (
        {key for key, count in counts.items() if count >= 0.005 * total}
        <= estimates.keys()
        != set()
    )
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


@pytest.mark.parametrize("check", [check_coverage, check_quantiles, check_localities])
def test_sketches_stay_within_error_bounds(spark, data_dir, check):
    check(spark, data_dir)


def test_saturated_sketches_stay_within_error_bounds(spark, source):
    source.add_one_of_each()
    rng = np.random.default_rng(1)
    for batch in range(4):
        keys = range(batch * 20_000, (batch + 1) * 20_000)
        localities = np.where(
            rng.random(20_000) < 0.4, rng.zipf(1.3, 20_000), np.array(keys) + 1000
        ).astype(str)
        end_times = [
            at("08:00") + timedelta(minutes=minutes)
            for minutes in rng.lognormal(3, 1, 20_000)
        ]
        overrides = [
            {"order_status": 5, "locality": locality, "delivered_time": end_time}
            for locality, end_time in zip(localities, end_times)
        ]
        source.add(
            "delivery_orders",
            [order(key, at("09:00"), **fields) for key, fields in zip(keys, overrides)],
        )
        source.add(
            "rider_locations",
            [
                ping(key, at("09:00", 10 + batch), rider_id=key - 9000 * batch)
                for key in keys
            ],
        )
    for check in (check_coverage, check_quantiles, check_localities):
        check(spark, source.data_dir)


def test_outlet_locations_are_geometric_medians(spark, data_dir):
    coordinate_template = r"nullif(regexp_extract(trip.pickup_{}, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1), '')::DOUBLE"
    pickups_sql = f"""
        SELECT seller_id, list([latitude, longitude])
        FROM (SELECT seller_id, {coordinate_template.format("lat")} AS latitude, {coordinate_template.format("lng")} AS longitude FROM {CURRENT_ORDERS_SQL})
        SEMI JOIN sellers USING (seller_id) WHERE {VALID_COORDINATES_SQL} GROUP BY ALL HAVING count(*) >= 5
    """
    points = {
        seller_id: np.array(coords)
        for seller_id, coords in fetch_rows(data_dir, pickups_sql)
    }
    addresses = {
        seller_id: address
        for seller_id, *address in fetch_rows(data_dir, f"FROM {ADDRESSES_SQL}")
    }
    estimates = jobs.outlet_location_estimate(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (seller_id, len(coords)) for seller_id, coords in points.items()
    )
    for seller_id, _, *location, mean_distance_m, offset_m in estimates:
        min_mean_distance_m = grid_search_min_mean_distance(points[seller_id])
        assert mean_distance_m == pytest.approx(
            mean_distance(points[seller_id], *location), abs=0.01
        )
        assert mean_distance_m <= min_mean_distance_m + max(
            1, min_mean_distance_m / 1000
        )
        assert offset_m == (
            pytest.approx(haversine_metres(*location, *addresses[seller_id]))
            if seller_id in addresses
            else None
        )


def test_waiting_points_are_converged_k_means_centroids(spark, data_dir):
    pickups_sql = f"""
        SELECT cluster_id, list([a.latitude, a.longitude]) FROM {CURRENT_ORDERS_SQL} JOIN {ADDRESSES_SQL} a USING (seller_id)
        WHERE cluster_id IS NOT NULL GROUP BY ALL
    """
    points = dict(fetch_rows(data_dir, pickups_sql))
    centroids = sorted(jobs.rider_waiting_points(spark, data_dir).collect())
    assert {centroid.cluster_id for centroid in centroids} == points.keys()
    for cluster_id, coords in points.items():
        assert_valid_clustering(
            np.array(coords),
            [
                centroid[1:]
                for centroid in centroids
                if centroid.cluster_id == cluster_id
            ],
        )


def test_delivery_odds_match_markov_chain_absorption_probabilities(spark, data_dir):
    state_sequences_sql = """
        SELECT client_id, list(new_state ORDER BY action_time, log_id)
        FROM request_state_log
        JOIN (SELECT request_id, first(client_id ORDER BY last_updated DESC) AS client_id
              FROM delivery_requests GROUP BY ALL) USING (request_id)
        WHERE client_id IS NOT NULL AND new_state IS NOT NULL AND action_time IS NOT NULL
        GROUP BY client_id, request_id
    """
    transitions, expected = defaultdict(Counter), []
    for client_id, states in fetch_rows(data_dir, state_sequences_sql):
        transitions[client_id].update(
            transition
            for transition in pairwise(states)
            if transition[0] != transition[1]
        )
    for client_id, counts in transitions.items():
        states = sorted({state for transition in counts for state in transition})
        count_matrix = np.array(
            [
                [counts[from_state, to_state] for to_state in states]
                for from_state in states
            ]
        )
        transition_matrix = np.eye(len(states))
        for index, state in enumerate(states):
            if state not in (4, 6, 8, 16) and count_matrix[index].any():
                transition_matrix[index] = (
                    count_matrix[index] / count_matrix[index].sum()
                )
        probabilities = np.linalg.matrix_power(transition_matrix, 2**14) @ np.equal(
            states, 4
        )
        expected += [
            (client_id, state, int(row.sum()), float(probability))
            for state, row, probability in zip(states, count_matrix, probabilities)
        ]
    assert_same_rows(
        collect_sorted_rows(jobs.parcel_delivery_odds(spark, data_dir)), expected
    )
