"""Tests for rider and ticket reports against hand-computed results."""

from datetime import date
from decimal import Decimal

from kerbside import jobs
from tests.support.tables import at

YESTERDAY = date(2025, 3, 16)
TODAY = date(2025, 3, 17)


def make_attendance_rows(
    status_by_day: dict[int, int | None], rider_id: int = 2
) -> list[dict]:
    """Build a rider's attendance rows for the given days in March, each with an expected start of 09:00."""
    return [
        {"rider_id": rider_id, "attendance_status": status}
        | {"attendance_date": date(2025, 3, day), "expected_intime": at("09:00", day)}
        for day, status in status_by_day.items()
    ]


def add_sessions(source, *intervals: tuple) -> None:
    source.add_numbered(
        "rider_sessions",
        [{"in_time": start, "out_time": end} for start, end in intervals],
        rider_id=2,
    )


def test_area_lead_performance_buckets_sum_to_present_riders(source):
    source.add("service_clusters", [{"cluster_id": 2, "area_lead": "North"}])
    roles = ["prt", "FT", "FT", "other"]
    source.add_numbered(
        "riders", [{"profile": {"rider_role": role}} for role in roles], cluster_id=2
    )
    source.add_numbered(
        "rider_attendance",
        [
            row
            for rider_id in (1, 2, 3, 4)
            for row in make_attendance_rows({17: 0}, rider_id)
        ],
    )
    source.add_orders(*[{"rider_id": rider_id} for rider_id in [1] * 4 + [2] * 7 + [4]])
    source.expect(jobs.area_lead_scorecard, ("North", TODAY, 4, 12, 1, 1, 2))


def test_weekly_punctuality_uses_first_session_of_each_day(source):
    source.add_one_of_each()
    source.add_numbered(
        "rider_attendance",
        make_attendance_rows({10: 0, 11: 0, 12: 0, 13: 5, 14: 2, 16: None}),
    )
    check_ins = [(at("09:15", 10), 0), (at("08:45", 11), 1), (at("12:00", 11), 0)]
    sessions = [
        {"in_time": start, "geofence_flag": geofence_flag}
        for start, geofence_flag in check_ins
    ]
    source.add_numbered("rider_sessions", sessions, rider_id=2)
    source.expect(
        jobs.attendance_adherence_summary,
        (2, date(2025, 3, 10), 6, 3, 1, 1, 1, 1, 1, 1, 1),
    )


def test_orders_per_rider_are_rounded_half_up(source):
    source.add_one_of_each()
    source.add_orders(
        *[{"rider_id": rider_id} for rider_id in (1, 2, 3, 4, None)],
        {"order_status": 7},
        {"order_source": 9}
    )
    source.expect(
        jobs.cluster_productivity_daily, (2, TODAY, "Alvora", "KVR", 5, 4, 1.3)
    )


def test_session_ending_on_hour_boundary_is_excluded_from_next_hour(source):
    source.add_one_of_each()
    add_sessions(source, (at("07:59"), at("09:00")), (at("08:10"), at("08:20")))
    source.add_orders({}, {}, {"scheduled_time": at("09:00")})
    expected = [
        (2, at("07:00"), 0, 1, 0.0),
        (2, at("08:00"), 2, 1, 2.0),
        (2, at("09:00"), 1, 0, None),
    ]
    source.expect(jobs.cluster_supply_demand, *expected)


def test_low_performer_streak_skips_days_off_and_ends_when_target_is_met(source):
    source.add_one_of_each()
    source.add_numbered(
        "rider_attendance",
        make_attendance_rows({10: 0, 11: 5, 12: 0, 14: 0, 15: 0, 16: 0, 17: 0}),
    )
    source.add_orders(
        *[{"scheduled_time": at("08:00", day)} for day in [12] * 7 + [15] * 8]
    )
    source.expect(
        jobs.low_performer_streaks,
        (2, date(2025, 3, 10), date(2025, 3, 14), 3, 7, False),
    )


def test_ledger_running_balance_includes_cash_orders_and_approved_tickets(source):
    cash_order = {
        "order_status": 5,
        "payment_mode": 1,
        "delivered_time": at("09:00", 16),
        "amount": Decimal("10.10"),
    }
    source.add_orders({}, {"amount": None}, {"payment_mode": 0}, **cash_order)
    credit_ticket = {
        "rider_id": 2,
        "type_ticket": 1,
        "approved_date": at("09:00"),
        "amount": Decimal(-4),
    }
    source.add_numbered(
        "tickets", [{"ticket_status": 2}, {"ticket_status": 1}], **credit_ticket
    )
    source.expect(
        jobs.rider_cash_ledger,
        (2, YESTERDAY, 2, 0, Decimal("10.10"), 0, Decimal("10.10")),
        (2, TODAY, 0, 1, 0, -4, Decimal("6.10")),
    )


def test_duty_hours_split_at_midnight_and_open_sessions_end_at_current_time(source):
    add_sessions(
        source,
        (at("22:00", 16), at("01:00")),
        (at("01:00"), at("02:00")),
        (at("12:30"), None),
    )
    source.add_numbered(
        "rider_attendance", make_attendance_rows({17: 0}), total_working_hours=8.0
    )
    source.expect(
        jobs.rider_duty_hours,
        (2, YESTERDAY, 2.0, 1, at("22:00", 16), at("00:00"), None),
        (2, TODAY, 3.5, 2, at("00:00"), at("14:00"), 8.0),
    )


def test_scorecard_joins_do_not_fan_out(source):
    source.add_numbered("riders", [{}] * 3, rider_status=1, cluster_id=2)
    source.add_orders({"issue": 4}, {"issue": 2}, {"order_status": 302}, order_status=5)
    source.add_numbered("tickets", [{}, {}, {"closed_date": at("09:00")}], rider_id=2)
    source.add_numbered(
        "delivery_requests", [{}] * 3, rider_id=2, last_updated=at("09:00")
    )
    source.add_numbered(
        "rider_attendance",
        make_attendance_rows({16: 0, 17: 0})
        + make_attendance_rows({17: 0}, rider_id=1),
    )
    source.expect(
        jobs.rider_scorecard,
        (1, 2, 0, 0, 0, None, None, 0, 0, 1, 0.0, 2),
        (2, 2, 3, 2, 2, 2, at("08:00"), 3, 2, 2, 1.0, 1),
        (3, 2, 0, 0, 0, None, None, 0, 0, 0, None, None),
    )


def test_utilization_merges_overlapping_orders_and_counts_only_on_duty_time(source):
    add_sessions(source, (at("09:00"), at("10:00")))
    trips = [("08:50", "09:10"), ("09:05", "09:15"), ("09:50", "09:40")]
    source.add_orders(
        *[{"accept_time": at(start), "delivered_time": at(end)} for start, end in trips]
    )
    source.expect(jobs.rider_utilization, (2, 3600.0, 1500.0, 900.0, 0.25))


def test_open_ticket_age_buckets_have_inclusive_lower_bounds(source):
    closed_tickets = [
        {"date_raised": at("09:00"), "closed_date": at(time_str)}
        for time_str in ("08:00", "10:00", "11:00", "15:00")
    ]
    open_tickets = [
        {"date_raised": at("14:00", 16)},
        {"date_raised": at("14:00", 10), "ticket_status": 2},
    ]
    source.add_numbered(
        "tickets", closed_tickets + open_tickets, category_id=3, amount=Decimal(5)
    )
    source.expect(jobs.ticket_resolution_summary, (3, 6, 3, 1.5, 1, 1, 1, 5))
