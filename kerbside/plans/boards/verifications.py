"""Verification board: whether and where each delivery was confirmed with the customer's one-time password (OTP)."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbside.clock import AS_OF
from kerbside.functions.geo import Point, audit_distance_m
from kerbside.functions.orders import open_verification_reason
from kerbside.functions.times import to_time_column, is_on_day, rounded_minutes
from kerbside.operators.joins import KeySet, lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.plans.orders.verification import get_current_verifications
from kerbside.sources.schemas import ORDER_FEED, VERIFICATION_FEED
from kerbside.sources.tables import SourceTables

BOARD = Board(
    name="verification_board",
    key=["order_id"],
    feeds=[VERIFICATION_FEED, ORDER_FEED],
    lookups=["sellers", "riders", "service_clusters"],
    schema="""
        order_id bigint NOT NULL, outlet_name string, amount decimal(12,2), order_status int, order_source int,
        chain_id bigint, receiver_mobile string, otp string, sms_sent_str string, verified_str string,
        is_verified int, attempts_total int, attempts_resend int, acknowledgement_recvd int, rider_id bigint,
        rider_name string, allotted_phone string, personal_phone string, app_version int, cluster_id bigint,
        cluster_name string, curr_time timestamp_ntz, scheduled_time timestamp_ntz, allot_time timestamp_ntz,
        accept_time timestamp_ntz, pickup_time timestamp_ntz, delivered_time timestamp_ntz,
        timestamp_verified timestamp_ntz, timestamp_updated timestamp_ntz, distance_m double,
        time_past_scheduling bigint, time_to_allot bigint, time_to_accept bigint, time_to_pickup bigint,
        time_to_verify bigint, time_to_deliver bigint
    """,
)


def verification_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
) -> DataFrame:
    """Refresh the OTP verification board, with stage delays and the distance between OTP entry and drop-off.

    Each cycle processes orders whose verification or order record changed. It also reprocesses today's open ones,
    because their waiting time grows even without updates. An order that no longer has a rider is deleted.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    refresh_ids = (
        None
        if cycle.takes_everything
        else cycle.changed_ids(_get_open_verifications(tables, now.date()))
    )
    outlets = tables.sellers().select("seller_id", "outlet_name", "chain_id")
    clusters = tables.clusters().select("cluster_id", "cluster_name")
    verifications = (
        get_current_verifications(tables, refresh_ids)
        .where(col("has_profile") & col("trip").isNotNull())
        .transform(lookup, clusters, "cluster_id", "inner")
        .transform(lookup, outlets, "seller_id", "inner")
    )
    waiting_minutes = rounded_minutes("scheduled_time", now)
    derived_columns = {
        "curr_time": to_time_column(now),
        "sms_sent_str": _format_yes_no("is_sms_sent"),
        "verified_str": _format_yes_no("is_verified"),
        "distance_m": audit_distance_m(Point.of(), Point.of_trip("delivered")),
        "time_past_scheduling": waiting_minutes,
        "time_to_verify": waiting_minutes,
        "time_to_allot": rounded_minutes("scheduled_time", "allot_time"),
        "time_to_accept": rounded_minutes("allot_time", "accept_time"),
        "time_to_pickup": rounded_minutes("scheduled_time", "pickup_time"),
        "time_to_deliver": rounded_minutes("scheduled_time", "delivered_time"),
    }
    return cycle.publish(
        verifications.withColumns(derived_columns),
        replacing=refresh_ids and cycle.stored(refresh_ids),
    )


def _get_open_verifications(tables: SourceTables, day: date) -> DataFrame:
    placed_ids = KeySet(
        tables.feed(ORDER_FEED).where(is_on_day("order_time", day)), "order_id"
    )
    return get_current_verifications(tables, placed_ids).where(
        open_verification_reason(day).isNotNull()
    )


def _format_yes_no(column_name: str) -> Column:
    return when(col(column_name) == 1, "YES").otherwise("NO")
