"""Clean-order board: flags orders whose stage durations are plausible."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_format, least

from kerbside.clock import AS_OF, midnight
from kerbside.functions.codes import GROCERY_CHAIN_ID
from kerbside.functions.orders import (
    PLAUSIBLE_MINUTE_RANGES,
    STAGES,
    StageRanges,
    has_plausible_durations,
    is_regular_order,
    stage_minutes,
    is_updated_on_same_day,
)
from kerbside.functions.riders import NON_SERVICE_CLUSTER_PATTERNS
from kerbside.functions.text import matches_none
from kerbside.functions.times import date_of
from kerbside.functions.values import to_flag
from kerbside.operators.joins import lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions

# These chains and clusters run on their own schedules, so the plausible duration ranges do not apply.
EXCLUDED_CHAINS = (GROCERY_CHAIN_ID, 1662, 1717)
EXCLUDED_CLUSTERS = (*NON_SERVICE_CLUSTER_PATTERNS, "%zumbrik%")

BOARD = Board(
    name="clean_order_board",
    key=["order_id"],
    version="last_updated",
    feeds=[ORDER_FEED],
    look_back=midnight,
    lookups=["sellers", "riders", "service_clusters"],
    schema="""
        order_id bigint NOT NULL, order_status int, order_source int, seller_id bigint, outlet_name string,
        city string, operational_city string, cluster_id bigint, cluster_name string, order_date date,
        day_name string, rider_id bigint, rider_name string, allotted_phone string, address string,
        amount decimal(12,2), scheduled_time timestamp_ntz, allot_time timestamp_ntz, accept_time timestamp_ntz,
        pickup_time timestamp_ntz, delivered_time timestamp_ntz, last_updated timestamp_ntz,
        allot_minutes bigint, accept_minutes bigint, pickup_minutes bigint, delivered_minutes bigint,
        allot_clean int, accept_clean int, pickup_clean int, delivered_clean int, clean_order int
    """,
)


def clean_order_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
    bands: StageRanges = PLAUSIBLE_MINUTE_RANGES,
    excluded_chains: Sequence[int] = EXCLUDED_CHAINS,
    excluded_clusters: Sequence[str] = EXCLUDED_CLUSTERS,
) -> DataFrame:
    """Refresh the board that flags whether each stage of an order had a plausible duration.

    Riders who confirm all steps at once, or hours late, skew averages; the flags let reports filter out
    those orders. Only updates made on an order's scheduled day are applied, and rows are never deleted.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    outlets = (
        tables.sellers()
        .where(~col("chain_id").isin(*excluded_chains))
        .select("seller_id", "outlet_name")
    )
    riders = (
        tables.riders()
        .where("has_profile")
        .select("rider_id", "rider_name", "allotted_phone")
    )
    clusters = (
        tables.clusters()
        .where(matches_none("cluster_name", excluded_clusters))
        .select("cluster_id", "cluster_name", "city", "operational_city")
    )
    orders = (
        cycle.changes(ORDER_FEED)
        .where(is_updated_on_same_day("scheduled_time") & is_regular_order())
        .transform(lookup, clusters, "cluster_id", "inner")
        .transform(lookup, outlets, "seller_id", "inner")
        .transform(lookup, riders, "rider_id", "inner")
        .transform(latest_order_versions)
    )
    derived_columns = {
        "order_date": date_of("scheduled_time"),
        "day_name": date_format(date_of("scheduled_time"), "EEEE"),
        "address": concat("house_number", "locality"),
        **{f"{stage}_minutes": stage_minutes(stage) for stage in STAGES},
    }
    flags = {
        f"{stage}_clean": to_flag(has_plausible_durations(bands, stage))
        for stage in STAGES
    }
    return cycle.publish(
        orders.withColumns(derived_columns | flags).withColumn(
            "clean_order", least(*flags)
        )
    )
