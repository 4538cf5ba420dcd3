"""Tests for GPS track and location reports. Points lie along one meridian so distances can be computed by hand."""

from datetime import date
from math import radians

from kerbside import jobs
from tests.support.tables import at, ping

# One step is 0.001 degrees of latitude.
STEP_M = 6_367_000 * radians(0.001)


def point_north(steps: float) -> dict:
    return {"latitude": 12.5 + steps / 1000, "longitude": 77.5}


def add_track(source, *points: tuple[str, float]) -> None:
    source.add(
        "rider_locations",
        [
            ping(key, at(time_str), **point_north(steps))
            for key, (time_str, steps) in enumerate(points)
        ],
    )


def test_diagonally_adjacent_dense_cells_merge_into_one_hotspot(source):
    dense_points = [
        {"latitude": 12.501, "longitude": 77.501},
        {"latitude": 12.503, "longitude": 77.503, "cluster_id": 3},
    ]
    source.add_orders(
        *dense_points * 4, *[point_north(steps) for steps in (101, 201, 301, 401)]
    )
    source.expect(jobs.delivery_hotspots, (6250, 38750, 2, 8, 2, 12.502, 77.502))


def test_order_is_flagged_if_another_service_cluster_is_over_1_km_closer(source):
    centres = [("Near", 1), ("Own", 11), ("Parcel HUB", 0)]
    source.add_numbered(
        "service_clusters",
        [{"cluster_name": name, **point_north(steps)} for name, steps in centres],
    )
    source.add_orders(point_north(0), point_north(2))
    expected = [
        (1, 2, 1, STEP_M, 11 * STEP_M, True),
        (2, 2, 1, STEP_M, 9 * STEP_M, False),
    ]
    source.expect(jobs.nearest_cluster_audit, *expected)


def test_suggests_only_available_riders_with_recent_ping_within_radius(source):
    source.add("sellers", [{"seller_id": 2, "address": point_north(0)}])
    source.add_orders({"order_status": 0})
    source.add_numbered(
        "riders", [{"rider_state": state} for state in (0, 0, 0, 0, 3)], rider_status=1
    )
    last_pings = {
        1: ("13:45", 26),
        2: ("14:00", 2),
        3: ("13:44:59", 1),
        4: ("13:50", 27),
        5: ("13:50", 1),
    }
    source.add(
        "rider_locations",
        [
            ping(key, at(time_str), key, **point_north(steps))
            for key, (time_str, steps) in last_pings.items()
        ],
    )
    source.expect(
        jobs.nearest_free_riders,
        (1, 1, 2, at("14:00"), 2 * STEP_M),
        (1, 2, 1, at("13:45"), 26 * STEP_M),
    )


def test_delivery_is_checked_against_latest_ping_in_preceding_15_minutes(source):
    add_track(source, ("09:00", 0), ("09:20", 10))
    deliveries = [
        {"delivered_time": at(time_str), **point_north(10)}
        for time_str in ("09:15", "09:15:01", "09:20")
    ]
    source.add_orders(*deliveries, {"delivered_time": at("09:20")}, order_status=5)
    source.expect(
        jobs.delivery_location_check,
        (1, 2, 0, at("09:00"), 10 * STEP_M, "far"),
        (2, 2, None, None, None, "no_ping"),
        (3, 2, 1, at("09:20"), 0.0, "near"),
        (4, 2, 1, at("09:20"), None, "no_address"),
    )


def test_daily_distance_excludes_gps_jumps_and_includes_time_gaps(source):
    add_track(
        source, ("09:00", 50), ("09:00", 0), ("09:15", 2), ("09:15:02", 3), ("09:31", 6)
    )
    source.expect(
        jobs.rider_daily_distance, (2, date(2025, 3, 17), 4, 1, 1, 5 * STEP_M)
    )


def test_idle_stop_requires_ten_minutes_and_tolerates_gps_drift(source):
    add_track(
        source,
        ("09:00", 0),
        ("09:05", 0.4),
        ("09:10", 0.8),
        ("09:11", 5),
        ("09:20:59", 5),
        ("09:36", 5),
    )
    source.expect(
        jobs.rider_idle_stops, (2, at("09:00"), at("09:10"), 3, 12.5004, 77.5)
    )


def test_trip_distance_uses_pings_strictly_between_pickup_and_delivery(source):
    add_track(source, ("09:00", 90), ("09:10", 7), ("09:30", 90))
    trip = {
        "pickup_lat": "12.5",
        "pickup_lng": "77.5",
        "delivered_lat": "12.504",
        "delivered_lng": "77.5",
    }
    delivered_fields = {
        "order_status": 5,
        "trip": trip,
        "pickup_time": at("09:00"),
        "delivered_time": at("09:30"),
    }
    source.add_orders(
        {"invoice": {"distance": 2.2}},
        {"invoice": {"distance": 2.3}},
        **delivered_fields,
    )
    source.expect(
        jobs.trip_distance_audit,
        (1, 2, 1, STEP_M / 100, 2.2, False),
        (2, 2, 1, STEP_M / 100, 2.3, True),
    )
