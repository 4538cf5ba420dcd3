"""Boundary tests for the shared column expressions, each evaluated on a single row of literals."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from kerbside.functions.codes import code_to_label
from kerbside.functions.geo import Point, audit_distance_m, distance_m, geohash
from kerbside.functions.orders import (
    PLAUSIBLE_MINUTE_RANGES,
    callee_type,
    has_plausible_durations,
    met_pickup_sla,
    delivery_slot_label,
)
from kerbside.functions.riders import ORDER_TARGETS, performance_band
from kerbside.functions.text import concat_or_null, matches_any, matches_none
from kerbside.functions.times import (
    HOUR,
    MINUTE,
    elapsed_fractional_units,
    ceil_tick_index,
    floor_time,
    to_local_time,
    to_time_column,
    rounded_minutes,
    week_start,
    elapsed_whole_units,
)
from kerbside.functions.values import nan_to_null, rounded_ratio
from tests.support.tables import at

NAN = float("nan")


@pytest.fixture
def value(spark):
    def evaluate(expression, **columns):
        literals = {
            name: (
                to_time_column(raw_value)
                if isinstance(raw_value, datetime)
                else lit(raw_value)
            )
            for name, raw_value in columns.items()
        }
        return (
            spark.sql("VALUES (1)").withColumns(literals).select(expression).first()[0]
        )

    return evaluate


def point(latitude, longitude) -> Point:
    return Point(lit(latitude).cast("double"), lit(longitude).cast("double"))


def test_whole_minutes_truncate_and_rounded_minutes_round_half_away_from_zero(value):
    start, end = at("09:58"), at("10:00:30")
    assert [
        value(elapsed_whole_units(MINUTE, start, end)),
        value(elapsed_whole_units(MINUTE, end, start)),
    ] == [2, -2]
    assert [value(rounded_minutes(start, end)), value(rounded_minutes(end, start))] == [
        3,
        -3,
    ]


def test_time_arithmetic_ignores_session_time_zone_dst(value, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    assert value(elapsed_fractional_units(HOUR, at("01:00", 9), at("04:00", 9))) == 3
    assert value(floor_time(at("02:30", 9), HOUR)) == at("02:00", 9)


def test_floor_time_rounds_down_before_epoch(value):
    assert value(floor_time(datetime(1969, 12, 31, 23, 30), HOUR)) == datetime(
        1969, 12, 31, 23
    )


def test_weeks_start_on_monday(value):
    assert [value(week_start(at("23:59", day))) for day in (16, 17)] == [
        date(2025, 3, 10),
        date(2025, 3, 17),
    ]


@pytest.mark.parametrize(
    "clock, tick", [("08:00", 0), ("09:00", 0), ("09:00:00.000001", 1), ("09:01", 1)]
)
def test_ceil_tick_index_returns_first_tick_at_or_after_timestamp(value, clock, tick):
    assert value(ceil_tick_index(at(clock), at("09:00"), MINUTE)) == tick


@pytest.mark.parametrize(
    "clock, slot",
    {
        "07:00": "S1",
        "09:29": "S1",
        "09:29:00.5": "other",
        "09:30": "S2",
        "12:00:01": "other",
        "19:30": "S4",
    }.items(),
)
def test_delivery_slot_boundaries(value, clock, slot):
    assert value(delivery_slot_label(to_time_column(at(clock)))) == slot


def test_delivery_slots_use_local_time(value):
    assert (
        value(
            delivery_slot_label(
                to_local_time(at("04:00"), "Asia/Kolkata"), with_caption=True
            )
        )
        == "S2 (09:30am-12:00pm)"
    )


@pytest.mark.parametrize(
    "seconds, plausible", [(-60, False), (-59, True), (1859, True), (1860, False)]
)
def test_plausible_duration_bounds_are_inclusive_in_whole_minutes(
    value, seconds, plausible
):
    timestamps = {
        "scheduled_time": at("10:00"),
        "allot_time": at("10:00") + timedelta(seconds=seconds),
    }
    assert (
        value(has_plausible_durations(PLAUSIBLE_MINUTE_RANGES, "allot"), **timestamps)
        is plausible
    )


@pytest.mark.parametrize(
    "clock, met", [("10:14:59.9", True), ("10:15", False), ("09:00", True)]
)
def test_pickup_sla_limit_is_exclusive(value, clock, met):
    assert (
        value(
            met_pickup_sla(),
            order_time=at("10:00"),
            pickup_time=at(clock),
            pickup_sla=15,
        )
        is met
    )


@pytest.mark.parametrize(
    "role, orders, band",
    [
        ("FT", 7, "low_performing"),
        ("ft", 8, "performing"),
        ("PRT", 3, "low_performing"),
        ("PRT", 4, "performing"),
        ("FT", 0, "no_orders"),
        ("FT ", 9, "no_orders"),
        (None, 9, "no_orders"),
    ],
)
def test_performance_bands(value, role, orders, band):
    assert (
        value(performance_band(ORDER_TARGETS), rider_role=role, order_count=orders)
        == band
    )


def test_code_to_label(value):
    assert [
        value(code_to_label("cancel_reason"), cancel_reason=code) for code in (-1, 9)
    ] == ["No reason specified", None]
    assert value(code_to_label("attendance_status", "-"), attendance_status=None) == "-"


def test_callee_type_ignores_only_case_and_trailing_spaces(value):
    assert [
        value(callee_type(), call_to=text) for text in ("RIDER  ", " rider", None)
    ] == ["rider", "other", "other"]


def test_null_text_fails_pattern_checks_and_propagates_through_concat(value):
    assert value(matches_any("name", ["%green%crate%"]), name="GREEN Big Crate")
    assert not value(matches_any("name", ["%"]), name=None)
    assert not value(matches_none("name", []), name=None)
    assert value(concat_or_null("first", " ", "last"), first="Ana", last=None) is None


def test_ratios_round_half_up_exactly(value):
    ratios = [
        value(rounded_ratio(lit(numerator), lit(denominator)))
        for numerator, denominator in [(23, 20), (5, 4), (1, 3), (1, 0)]
    ]
    assert ratios == [1.2, 1.3, 0.3, None]


def test_distances(value):
    assert value(distance_m(point(0, 0), point(0, 1))) == pytest.approx(111_125.1134745)
    assert value(distance_m(point(10, 179.5), point(10, -179.5))) == pytest.approx(
        109_436.8, abs=0.1
    )
    assert value(audit_distance_m(point(12.9, 77.6), point(12.9, 77.6))) == 0


@pytest.mark.parametrize("odd", [None, NAN, float("inf")])
def test_distance_is_null_for_null_or_non_finite_coordinate(value, odd):
    assert value(distance_m(point(12.9, 77.6), point(odd, 77.6))) is None


def test_nan_becomes_null(value):
    assert value(nan_to_null(lit(NAN))) is None


# These invalid coordinates are synthetic test data.
@pytest.mark.parametrize(
    "text", ["0.0", "28.470", "91", "12,9", "1e1", "+12.9", "12.9\n", "NaN", "", None]
)
def test_rejects_invalid_latitudes(value, text):
    assert not value(Point.from_text("lat", "lng").usable(), lat=text, lng="77.6")


@pytest.mark.parametrize(
    "latitude, longitude, expected",
    [
        (57.64911, 10.40744, "u4pruydqqvj"),
        (42.6, -5.6, "ezs42"),
        (90, 180, "zzzzzz"),
        (-90, -180, "000"),
        (0, 0, "s00"),
    ],
)
def test_geohashes(value, latitude, longitude, expected):
    assert value(geohash(point(latitude, longitude), len(expected))) == expected
