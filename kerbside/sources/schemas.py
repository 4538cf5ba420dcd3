"""Source table schemas and schema validation."""

from functools import cache
from typing import NamedTuple

from pyspark.sql.types import StructType

SCHEMAS = {
    "delivery_orders": """
        order_id bigint, last_updated timestamp_ntz, order_status int, order_source int,
        seller_id bigint, rider_id bigint, cluster_id bigint, coid string, awb string,
        order_time timestamp_ntz, scheduled_time timestamp_ntz, allot_time timestamp_ntz,
        accept_time timestamp_ntz, pickup_time timestamp_ntz, delivered_time timestamp_ntz,
        accepted_flag int, pickup_flag int, delivered_flag int,
        amount decimal(12,2), payment_mode int, issue int, cancel_reason int,
        house_number string, locality string, latitude double, longitude double,
        trip struct<acceptance_lat: string, acceptance_lng: string, arrival_lat: string, arrival_lng: string,
                    pickup_lat: string, pickup_lng: string, delivered_lat: string, delivered_lng: string,
                    arrival_time: timestamp_ntz>,
        invoice struct<final_charge: decimal(12,2), distance: double>
    """,
    "order_verifications": """
        order_id bigint, timestamp_updated timestamp_ntz, otp string, receiver_mobile string,
        is_sms_sent int, is_verified int, attempts_total int, attempts_resend int, acknowledgement_recvd int,
        timestamp_verified timestamp_ntz, latitude double, longitude double
    """,
    "delivery_requests": """
        request_id bigint, last_updated timestamp_ntz, request_status int, request_source int,
        client_id bigint, client_order_id string, awb_number string, customer_city string, customer_state string,
        cluster_id bigint, hub_id bigint, dispatch_center_id bigint, rider_id bigint, runsheet_id bigint,
        order_date date, scheduled_date date, creation_date timestamp_ntz
    """,
    "rider_locations": """
        location_id bigint, rider_id bigint, update_timestamp timestamp_ntz, latitude double, longitude double
    """,
    "order_calls": "call_id bigint, order_id bigint, call_to string, created timestamp_ntz",
    "rider_attendance": """
        attendance_id bigint, rider_id bigint, attendance_date date, attendance_status int,
        expected_intime timestamp_ntz, expected_outtime timestamp_ntz,
        actual_intime timestamp_ntz, actual_outtime timestamp_ntz,
        total_working_hours double, timestamp_updated timestamp_ntz
    """,
    "rider_sessions": """
        session_id bigint, rider_id bigint, in_time timestamp_ntz, out_time timestamp_ntz, geofence_flag int
    """,
    "tickets": """
        ticket_id bigint, date_raised timestamp_ntz, approved_date timestamp_ntz, closed_date timestamp_ntz,
        ticket_status int, type_ticket int, flag int, expired int,
        rider_id bigint, seller_id bigint, cluster_id bigint, category_id bigint,
        description string, amount decimal(12,2)
    """,
    "request_state_log": "log_id bigint, request_id bigint, new_state int, action_time timestamp_ntz",
    "riders": """
        rider_id bigint, cluster_id bigint, rider_status int, rider_state int, app_version int,
        date_of_join date, allotted_phone string,
        profile struct<first_name: string, last_name: string, rider_role: string, shift_type: int,
                       personal_phone: string>
    """,
    "sellers": """
        seller_id bigint, outlet_name string, chain_id bigint, chain_name string,
        slas array<struct<pickup_sla: int, delivered_sla: int>>,
        seller_status int, outlet_status int, category string, city_id bigint,
        address struct<latitude: double, longitude: double>
    """,
    "service_clusters": """
        cluster_id bigint, cluster_name string, city string, operational_city string, city_id bigint,
        latitude double, longitude double, area_lead string
    """,
    "feed_arrivals": """
        arrival_id bigint, feed string, order_id bigint, request_id bigint, stamp timestamp_ntz,
        arrived_at timestamp_ntz
    """,
}


class Feed(NamedTuple):
    """A source table with a record key column (`key`) and a write timestamp column (`stamp`)."""

    table: str
    key: str
    stamp: str


ORDER_FEED = Feed("delivery_orders", "order_id", "last_updated")
VERIFICATION_FEED = Feed("order_verifications", "order_id", "timestamp_updated")
REQUEST_FEED = Feed("delivery_requests", "request_id", "last_updated")
CHANGE_FEEDS = (ORDER_FEED, VERIFICATION_FEED, REQUEST_FEED)
CALL_LOG = Feed("order_calls", "order_id", "created")
STATE_LOG = Feed("request_state_log", "request_id", "action_time")


class SchemaMismatchError(ValueError):
    """Columns are missing or do not have the expected type."""


@cache
def parsed(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def validate_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise SchemaMismatchError if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
