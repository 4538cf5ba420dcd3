"""Slot board: rider assignment and delivery progress of grocery orders booked for a time slot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbside.clock import AS_OF, LOCAL_ZONE, midnight
from kerbside.functions.codes import GROCERY_CHAIN_ID, OrderStatus, label_columns
from kerbside.functions.orders import SLOT_BOOKING_WAYBILL_PATTERNS, delivery_slot_label
from kerbside.functions.riders import PLACEHOLDER_NAME_PATTERNS
from kerbside.functions.text import matches_any
from kerbside.functions.times import date_of, to_local_time, to_time_column
from kerbside.operators.joins import lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions

BOARD = Board(
    name="slot_board",
    key=["order_id"],
    version="last_updated",
    feeds=[ORDER_FEED],
    look_back=midnight,
    inclusive=True,
    lookups=["sellers", "riders", "service_clusters"],
    schema="""
        order_id bigint NOT NULL, order_date date, scheduled_time timestamp_ntz, order_time timestamp_ntz,
        curr_time timestamp_ntz, last_updated timestamp_ntz, coid string, outlet_name string, city string,
        cluster_name string, atl_th string, rider_id bigint, rider_name string, allotted_phone string,
        pickup_flag int, delivered_flag int, order_status int, order_status_str string,
        assigned string, slot string, tracker string
    """,
)


def slot_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
    chain_id: int = GROCERY_CHAIN_ID,
    waybills: Sequence[str] = SLOT_BOOKING_WAYBILL_PATTERNS,
    stand_in_names: Sequence[str] = PLACEHOLDER_NAME_PATTERNS,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Refresh the board of one chain's slot bookings, with each order's slot, rider and pending step.

    Bookings are identified by waybill pattern. An order on a placeholder rider account shows as not `assigned`,
    so that dispatchers assign a real rider before the slot begins.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    outlets = (
        tables.sellers()
        .where(col("chain_id") == chain_id)
        .select("seller_id", "outlet_name")
    )
    riders = tables.riders().select(
        "rider_id", "rider_name", "allotted_phone", lit(True).alias("rider_known")
    )
    clusters = tables.clusters().select("cluster_id", "cluster_name", "city")
    bookings = (
        cycle.changes(ORDER_FEED)
        .where(matches_any("awb", waybills))
        .transform(lookup, outlets, "seller_id", "inner")
        .transform(latest_order_versions)
        .transform(lookup, riders, "rider_id", "left")
        .transform(lookup, clusters, "cluster_id", "left")
    )
    derived_columns = {
        "order_date": date_of("scheduled_time"),
        "curr_time": to_time_column(now),
        "atl_th": lit("--"),
        "rider_id": when(col("rider_known"), col("rider_id")),
        "assigned": when(matches_any("rider_name", stand_in_names), "NO").otherwise(
            "YES"
        ),
        "slot": delivery_slot_label(
            to_local_time("scheduled_time", zone), with_caption=True
        ),
        "tracker": _pending_step(),
    }
    return cycle.publish(
        bookings.withColumns(derived_columns | label_columns("order_status"))
    )


def _pending_step() -> Column:
    """Return the order's pending step, or null if none remains."""
    status = col("order_status")
    picked_up = col("pickup_flag") != 0
    is_deliverable = ~status.isin(
        OrderStatus.REJECTED_BY_CUSTOMER, OrderStatus.CANCELLED
    )
    return (
        when(is_deliverable & picked_up & (col("delivered_flag") == 0), "undelivered")
        .when(
            ~status.isin(OrderStatus.UNASSIGNED, OrderStatus.CANCELLED) & ~picked_up,
            "unpicked",
        )
        .when(status == OrderStatus.UNASSIGNED, "unassigned")
    )
