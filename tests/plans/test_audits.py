"""Test the audit jobs against hand-computed findings."""

from kerbside import jobs
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, order, ping


def test_order_flags_are_validated_against_timestamp_and_status(source):
    accepted = {"accepted_flag": 1, "accept_time": at("08:05")}
    cases = [
        {"order_status": 8, "pickup_flag": 0, "delivered_flag": 0} | accepted,
        {"order_status": 4, "pickup_flag": 1} | accepted,
        {"order_status": 8, "pickup_flag": 1, "pickup_time": at("08:10")} | accepted,
        {"order_status": 3} | accepted | {"accepted_flag": 0},
        {"order_status": 302, "pickup_flag": 1, "pickup_time": at("08:10")} | accepted,
        {"order_status": 302, "delivered_flag": 1},
    ]
    source.add(
        "delivery_orders",
        [order(key, at("09:00"), **case) for key, case in enumerate(cases)],
    )
    assert collect_sorted_rows(
        jobs.order_consistency_audit(source.spark, source.data_dir).select(
            "order_id", "finding"
        )
    ) == [
        (1, "pickup_flag_contradicts_time"),
        (2, "pickup_flag_contradicts_status"),
        (3, "accepted_flag_contradicts_status"),
        (3, "accepted_flag_contradicts_time"),
        (5, "delivered_flag_contradicts_status"),
        (5, "delivered_flag_contradicts_time"),
    ]


def test_duplicate_call_detection_ignores_case_and_trailing_spaces(source):
    call = {"order_id": 1, "created": at("09:00")}
    recipients = ["rider", "Rider ", "seller"]
    source.add(
        "order_calls",
        [
            call | {"call_id": key, "call_to": recipient}
            for key, recipient in enumerate(recipients)
        ],
    )
    assert collect_sorted_rows(
        jobs.repeated_record_audit(source.spark, source.data_dir)
    ) == [("order_calls", 1, 0)]


def test_tracking_coverage_excludes_pings_with_invalid_coordinates(source):
    shift = {"in_time": at("09:00"), "out_time": at("10:00")}
    source.add(
        "rider_sessions",
        [shift | {"session_id": rider_id, "rider_id": rider_id} for rider_id in (2, 3)],
    )
    source.add(
        "rider_locations", [ping(1, at("09:00")), ping(2, at("09:30"), latitude=28.47)]
    )
    source.add(
        "rider_locations", [ping(3, at("09:00"), rider_id=3, latitude=float("nan"))]
    )
    coverage_df = jobs.duty_tracking_coverage(source.spark, source.data_dir)
    assert collect_sorted_rows(coverage_df) == [
        (2, 1.0, 0.25, 0.25),
        (3, 1.0, 0.0, 0.0),
    ]


def test_null_and_orphaned_foreign_keys_are_counted_separately(source):
    source.add_one_of_each()
    source.add_numbered(
        "rider_sessions", [{"rider_id": rider_id} for rider_id in (2, None, 7, 7, 8)]
    )
    audit_rows = jobs.broken_reference_audit(source.spark, source.data_dir).collect()
    assert (
        len(audit_rows) == 18 and ("rider_sessions.rider_id", 5, 1, 3, 2) in audit_rows
    )


def test_code_share_denominator_includes_null_codes(source):
    source.add_numbered(
        "rider_attendance", [{"attendance_status": code} for code in (0, 0, 77, None)]
    )
    source.expect(
        jobs.code_usage_audit,
        ("attendance_status", 0, "Present", 2, 0.5),
        ("attendance_status", 77, None, 1, 0.25),
    )


def test_ping_is_late_only_if_strictly_older_than_a_preceding_ping(source):
    ping_times = ["09:00", "09:10", "09:10", "09:08:30.5"]
    source.add(
        "rider_locations",
        [ping(ping_id, at(ping_time)) for ping_id, ping_time in enumerate(ping_times)],
    )
    source.expect(jobs.late_location_audit, (2, 4, 1, 89.5, 1, True))


def test_request_status_is_reconciled_with_latest_scan(source):
    source.add_numbered(
        "delivery_requests",
        [{"request_status": code} for code in (4, 3, 3)],
        last_updated=at("10:00"),
    )
    scans = [
        {"request_id": key, "new_state": state}
        for key, state in [(1, 3), (1, 4), (2, 3), (2, 4), (9, 0)]
    ]
    source.add_numbered("request_state_log", scans, action_time=at("09:00"))
    source.expect(
        jobs.request_status_mismatch,
        (2, "differs", 3, at("10:00"), 4, at("09:00")),
        (3, "no_log", 3, at("10:00"), None, None),
        (9, "no_request", None, None, 0, at("09:00")),
    )


def test_accounts_are_linked_by_normalized_phone_number(source):
    # Synthetic phone numbers.
    phones = [("11-1", None), ("222", "111"), ("333", "2 22"), ("", None), ("", None)]
    riders = [
        {"allotted_phone": allotted, "profile": {"personal_phone": personal}}
        for allotted, personal in phones
    ]
    source.add_numbered("riders", riders, rider_status=1)
    groups_df = jobs.shared_phone_audit(source.spark, source.data_dir)
    assert collect_sorted_rows(
        groups_df.select("rider_id", "group_id", "active_accounts")
    ) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
