"""Order-fact board: one denormalized row per order, with codes mapped to labels."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbside.clock import AS_OF
from kerbside.functions.codes import (
    ORDER_CODE_COLUMNS,
    RIDER_CODE_COLUMNS,
    SELLER_CODE_COLUMNS,
    label_columns,
)
from kerbside.functions.orders import TRIP_STEPS
from kerbside.functions.riders import MAX_PING_AGE
from kerbside.functions.text import concat_or_null, matches_none
from kerbside.functions.times import date_of, to_time_column
from kerbside.functions.values import nan_to_null
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables

BOARD = Board(
    name="order_fact_board",
    key=["order_id"],
    version="last_updated",
    feeds=[ORDER_FEED],
    lookups=["sellers", "riders", "service_clusters", "rider_locations"],
    schema="""
        order_id bigint NOT NULL, curr_time timestamp_ntz, last_updated timestamp_ntz, order_date date,
        order_time timestamp_ntz, scheduled_time timestamp_ntz, allot_time timestamp_ntz,
        accept_time timestamp_ntz, arrival_time timestamp_ntz, pickup_time timestamp_ntz,
        delivered_time timestamp_ntz, order_status int, payment_mode int, issue int, cancel_reason int,
        order_source int, order_status_str string, payment_mode_str string, issue_str string,
        cancel_reason_str string, order_source_str string, amount decimal(12,2), locality string, coid string,
        accepted_flag int, pickup_flag int, delivered_flag int, cluster_id bigint, cluster_name string,
        city string, seller_id bigint, chain_id bigint, city_id bigint, outlet_name string, chain_name string,
        category string, seller_status int, outlet_status int, seller_status_str string,
        outlet_status_str string, rider_id bigint, rider_name string, allotted_phone string, rider_status int,
        rider_state int, rider_status_str string, rider_state_str string, acceptance_location string,
        arrival_location string, pickup_location string, delivered_location string, final_charge decimal(12,2),
        invoice_distance double, ping_time timestamp_ntz, rider_latitude double, rider_longitude double
    """,
)


def order_fact_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    locations_dir: str | None = None,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
    freshness: timedelta = MAX_PING_AGE,
    excluded_clusters: Sequence[str] = ("%test%",),
) -> DataFrame:
    """Refresh the order fact table used by most dashboards, with outlet, chain, rider, trip, invoice and label columns.

    An order is included once it has a known rider, whose location is added if it is no older than `freshness`.
    Pings may be stored in a separate `locations_dir`; a cycle with no changed orders does not scan them.
    """
    tables = SourceTables(spark, data_dir, rider_locations=locations_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    clusters = (
        tables.clusters()
        .where(matches_none("cluster_name", excluded_clusters))
        .select("cluster_id", "cluster_name", "city")
    )
    riders = tables.riders().select(
        "rider_id", "rider_name", "allotted_phone", *RIDER_CODE_COLUMNS
    )
    outlets = tables.sellers().drop("slas", "address")
    riders_with_location = riders.join(
        _get_latest_locations_since(cycle, now - freshness), "rider_id", "left"
    )
    # Pick the latest eligible version using only four narrow columns, so discarded wide rows skip the lookup joins.
    latest_versions = (
        cycle.changes(ORDER_FEED)
        .transform(lookup, clusters.select("cluster_id"), "cluster_id", "left_semi")
        .transform(lookup, riders.select("rider_id"), "rider_id", "left_semi")
        .groupBy("order_id")
        .agg(F.max("last_updated").alias("last_updated"))
    )
    orders = (
        latest_per_key(
            cycle.changes(ORDER_FEED), latest_versions.columns, ["last_updated"]
        )
        .join(latest_versions, latest_versions.columns)
        .transform(lookup, clusters, "cluster_id", "left")
        .transform(lookup, riders_with_location, "rider_id", "left")
        .transform(lookup, outlets, "seller_id", "left")
    )
    derived_columns = {
        "curr_time": to_time_column(now),
        "order_date": date_of("scheduled_time"),
        "arrival_time": col("trip.arrival_time"),
        "final_charge": col("invoice.final_charge"),
        "invoice_distance": nan_to_null("invoice.distance"),
        **{
            f"{step}_location": concat_or_null(
                f"trip.{step}_lat", ",", f"trip.{step}_lng"
            )
            for step in TRIP_STEPS
        },
    }
    return cycle.publish(
        orders.withColumns(
            derived_columns
            | label_columns(
                *ORDER_CODE_COLUMNS, *SELLER_CODE_COLUMNS, *RIDER_CODE_COLUMNS
            )
        )
    )


def _get_latest_locations_since(cycle: RefreshCycle, since: datetime) -> DataFrame:
    """Return the latest location of each rider with a ping at or after `since`. Older pings are not read."""
    recent_pings = cycle.pings(since).where(
        col("update_timestamp") >= to_time_column(since)
    )
    return latest_per_key(
        recent_pings, ["rider_id"], ["update_timestamp", "location_id"]
    ).select(
        "rider_id",
        col("update_timestamp").alias("ping_time"),
        nan_to_null("latitude").alias("rider_latitude"),
        nan_to_null("longitude").alias("rider_longitude"),
    )
