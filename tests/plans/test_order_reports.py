"""Tests for order and parcel reports against hand-computed results. Orders are scheduled for 08:00 by default."""

from datetime import date
from decimal import Decimal

from kerbside import jobs
from tests.support.tables import at, order

TODAY = date(2025, 3, 17)
CLEAN_ORDER_FIELDS = {
    "allot_time": at("07:59:01"),
    "accept_time": at("08:30:59"),
    "pickup_time": at("08:03"),
    "delivered_time": at("09:30"),
}


def scans(request_id: int, *transitions: tuple) -> list[dict]:
    return [
        {"request_id": request_id, "new_state": state, "action_time": time}
        for state, time in transitions
    ]


def test_feed_offset_is_forward_filled_for_empty_minutes(source):
    source.add(
        "delivery_orders",
        [order(1, at("13:57:10")), order(1, at("13:58")), order(2, at("13:58:00.5"))],
    )
    minute_rows = sorted(
        jobs.feed_position_history(source.spark, source.data_dir).collect()
    )
    assert len(minute_rows) == (14 * 24 + 14) * 60
    assert minute_rows[-4:] == [
        (at("13:57"), 0, None, None),
        (at("13:58"), 1, at("13:58"), 0.0),
        (at("13:59"), 1, at("13:58:00.5"), 59.5),
        (at("14:00"), 0, at("13:58:00.5"), 119.5),
    ]


def test_verifications_are_refreshed_if_changed_or_pending_for_app_version(source):
    source.add_numbered(
        "riders", [{"app_version": version} for version in (17, 29, 30)]
    )
    source.add_orders(*[{"rider_id": rider_id} for rider_id in (1, 2, 3, 1)])
    verifications = [
        {"timestamp_updated": at(time_str)} for time_str in ["13:55"] * 3 + ["13:55:01"]
    ]
    source.add_numbered("order_verifications", verifications, is_verified=0)
    source.expect(
        jobs.verification_refresh_set,
        (2, 2, 29, 1, 0, at("13:55"), False, "unverified"),
        (3, 3, 30, 1, 0, at("13:55"), False, "in_progress"),
        (4, 1, 17, 1, 0, at("13:55:01"), True, None),
    )


def test_calls_join_to_order_version_as_of_call_time(source):
    source.add(
        "delivery_orders",
        [order(1, at("09:00")), order(1, at("09:30"), order_status=5)] * 2,
    )
    calls = [
        {"created": at(time_str)} for time_str in ("08:59", "09:00", "09:29", "09:30")
    ]
    source.add_numbered("order_calls", calls, order_id=1, call_to="Rider ")
    expected = [
        ("unmatched", "rider", 1, 1),
        ("Allotted", "rider", 2, 1),
        ("Delivered", "rider", 1, 1),
    ]
    source.expect(jobs.calls_by_order_status, *expected)


def test_cancellations_are_grouped_by_reason(source):
    late_pickup = {"cancel_reason": 2, "amount": Decimal("10.50")}
    source.add_orders(
        late_pickup,
        late_pickup | {"accept_time": at("08:05")},
        {},
        {"order_status": None},
        order_status=302,
    )
    source.expect(
        jobs.cancellation_breakdown,
        (2, "Rider late for pickup", 2, 1, 21, 2 / 3, 0.5),
        (2, "unknown", 1, 0, 0, 1 / 3, 0.25),
    )


def test_rolling_clean_rate_covers_orders_from_seven_calendar_days(source):
    source.add_orders(
        CLEAN_ORDER_FIELDS,
        *[{"scheduled_time": at("08:00", day)} for day in (10, 11, 11, 11)]
    )
    source.expect(
        jobs.clean_order_trend,
        (2, date(2025, 3, 10), 1, 0, 0.0, 0.0),
        (2, date(2025, 3, 11), 3, 0, 0.0, 0.0),
        (2, TODAY, 1, 1, 1.0, 0.25),
    )


def test_backlog_counts_order_from_update_time_until_closing_version(source):
    statuses = {"13:00": 0, "13:15:01": 4, "13:45": 5}
    source.add(
        "delivery_orders",
        [
            order(1, at(time_str), order_status=status)
            for time_str, status in statuses.items()
        ],
    )
    expected = [
        (2, at("13:00"), 1, 1, 0),
        (2, at("13:15"), 1, 1, 0),
        (2, at("13:30"), 1, 0, 1),
    ]
    source.expect(jobs.open_order_backlog, *expected)


def test_later_funnel_stage_implies_earlier_stages(source):
    source.add_orders(
        {},
        {"allot_time": at("08:01")},
        {"pickup_time": at("08:10")},
        CLEAN_ORDER_FIELDS,
    )
    source.expect(jobs.order_funnel, (TODAY, "seller", 4, 3, 2, 2, 1, 0.25))


def test_time_in_status_starts_at_first_version_with_that_status(source):
    reassigned = [
        order(1, at("09:00")),
        order(1, at("09:01"), rider_id=3),
        order(1, at("09:03"), order_status=3),
    ]
    source.add(
        "delivery_orders",
        [*reassigned, order(2, at("09:00")), order(2, at("09:01"), order_status=3)],
    )
    source.expect(jobs.order_status_transitions, (1, 3, 2, 2, 120.0, 180.0, 1))


def test_each_rollup_grain_sums_to_total(source):
    source.add_one_of_each()
    source.add_orders(
        CLEAN_ORDER_FIELDS,
        CLEAN_ORDER_FIELDS | {"delivered_time": at("08:44")},
        {"order_time": at("08:00", 16)},
    )
    source.expect(
        jobs.sla_rollup,
        ("day", "KVR", 2, date(2025, 3, 16), 1, 0, 0, 0, 0.0),
        ("day", "KVR", 2, TODAY, 2, 2, 1, 1, 0.5),
        ("cluster", "KVR", 2, None, 3, 2, 1, 1, 1 / 3),
        ("city", "KVR", None, None, 3, 2, 1, 1, 1 / 3),
        ("total", None, None, None, 3, 2, 1, 1, 1 / 3),
    )


def test_slot_fill_counts_only_real_riders(source):
    source.add_one_of_each()
    source.add(
        "riders",
        [{"rider_id": 3, "profile": {"first_name": "GREEN", "last_name": "Crate Van"}}],
    )
    bookings = (
        {"order_status": 5},
        {"rider_id": 3},
        {"rider_id": 9},
        {"rider_id": None, "order_status": 302},
    )
    source.add_orders(
        *bookings,
        {"scheduled_time": at("03:59:30")},
        awb="Scheduled",
        scheduled_time=at("03:59")
    )
    expected = [
        (2, TODAY, "S1", 4, 2, 1, 1, 1, 0.25),
        (2, TODAY, "other", 1, 0, 0, 0, 0, 1.0),
    ]
    source.expect(jobs.slot_fill_summary, *expected)


def test_duration_percentiles_are_not_interpolated(source):
    source.add_orders(
        *[
            {"allot_time": at(time_str)}
            for time_str in ("07:58:01", "08:02:59", "08:04", "08:15")
        ]
    )
    source.expect(jobs.stage_duration_percentiles, (2, "allot", 4, 2, 15, 15, 5.0))


def test_verified_rate_excludes_deliveries_without_verification_code(source):
    source.add_one_of_each()
    source.add_orders({}, {}, {}, order_status=5)
    verifications = [
        {"is_verified": 1, "is_sms_sent": 1, "attempts_total": 2},
        {"is_verified": 0, "attempts_total": 9},
    ]
    source.add_numbered(
        "order_verifications", verifications, timestamp_updated=at("09:00")
    )
    source.expect(jobs.verification_by_app_version, (20, 3, 2, 1, 1, 0.5, 2.0))


def test_outlet_with_fewer_deliveries_ranks_worse_when_breach_counts_tie(source):
    source.add_numbered("sellers", [{"outlet_name": name} for name in "AB"], city_id=7)
    deliveries = [(1, "08:45"), (1, "08:44"), (2, "09:00")]
    source.add_orders(
        *[
            {"seller_id": seller_id, "delivered_time": at(time_str)}
            for seller_id, time_str in deliveries
        ],
        order_status=5
    )
    source.add_numbered(
        "order_calls", [{"order_id": order_id} for order_id in (1, 1, 2)]
    )
    source.expect(
        jobs.worst_sla_outlets,
        (7, 1, 2, "B", 1, 1, 1.0, 0),
        (7, 2, 1, "A", 2, 1, 0.5, 2),
    )


def test_duplicate_scans_count_as_one_attempt(source):
    source.add_numbered(
        "delivery_requests", [{}] * 4, last_updated=at("13:00"), client_id=5, hub_id=6
    )
    attempt = (3, at("09:00"))
    retry = (3, at("10:00"))
    delivered = (4, at("10:00"))
    state_log = (
        scans(1, attempt, attempt, delivered)
        + scans(2, attempt, retry, delivered)
        + scans(3, attempt, (16, at("11:00")))
        + scans(4, delivered)
    )
    source.add_numbered("request_state_log", state_log)
    source.expect(jobs.parcel_delivery_attempts, (5, 6, 3, 4, 2, 1, 1, 0, 1 / 3))


def test_parcel_is_stuck_after_more_than_two_days_in_non_terminal_state(source):
    source.add_numbered(
        "delivery_requests", [{}] * 3, last_updated=at("13:00"), hub_id=6
    )
    completed = scans(
        1, (3, at("09:00", 10)), (3, at("10:00", 10)), (4, at("10:30", 10))
    )
    source.add_numbered(
        "request_state_log",
        completed + scans(2, (3, at("14:00", 15))) + scans(3, (3, at("13:59", 15))),
    )
    source.expect(
        jobs.request_state_dwell, (6, 3, 1, 1.5, 1.5, 2, 1), (6, 4, 0, None, None, 1, 0)
    )
