"""Order SLA board: whether each order met its chain's pickup and delivery SLAs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lead, least

from kerbside.clock import AS_OF
from kerbside.functions.orders import (
    DEFAULT_SERVICE_LEVELS,
    ServiceLevels,
    call_aggregates,
    sla_flags,
    is_updated_on_same_day,
)
from kerbside.functions.times import date_of
from kerbside.operators.joins import lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import CALL_LOG, ORDER_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions

BOARD = Board(
    name="order_sla_board",
    key=["order_id"],
    feeds=[ORDER_FEED, CALL_LOG],
    lookups=["sellers", "riders", "service_clusters"],
    schema="""
        order_id bigint NOT NULL, order_date date NOT NULL, seller_id bigint NOT NULL, outlet_name string,
        chain_id bigint, cluster_id bigint NOT NULL, cluster_name string, city string, rider_id bigint,
        rider_name string, order_time timestamp_ntz, allot_time timestamp_ntz, pickup_time timestamp_ntz,
        delivered_time timestamp_ntz, last_updated timestamp_ntz, pickup_sla int NOT NULL,
        delivered_sla int NOT NULL, rider_calls bigint, seller_calls bigint, last_called_at timestamp_ntz,
        met_pickup_sla int, met_delivery_sla int, met_sla int
    """,
)


def order_sla_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
    default_slas: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Refresh the board of SLA compliance flags and call counts per order.

    A call changes an order's board row without updating the order record, so every order that changed in
    either feed is recomputed. Only order updates made on the day the order was placed are applied.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    changed_ids = cycle.changed_ids()
    outlets = tables.sellers().select(
        "seller_id", "outlet_name", "chain_id", *default_slas.of_seller()
    )
    clusters = tables.clusters().select("cluster_id", "cluster_name", "city")
    riders = tables.riders().select("rider_id", "rider_name")
    return cycle.publish(
        tables.feed(ORDER_FEED, changed_ids)
        .where(is_updated_on_same_day("order_time"))
        .transform(lookup, clusters, "cluster_id", "inner")
        .transform(lookup, outlets, "seller_id", "inner")
        .transform(latest_order_versions)
        .withColumns({"order_date": date_of("order_time"), **sla_flags()})
        .withColumn("met_sla", least("met_pickup_sla", "met_delivery_sla"))
        .transform(
            _with_call_totals_through_order_date, tables.feed(CALL_LOG, changed_ids)
        )
        .transform(lookup, riders, "rider_id", "left")
    )


def _with_call_totals_through_order_date(
    orders: DataFrame, calls: DataFrame
) -> DataFrame:
    """Add each order's call totals up to and including its order date. Calls with a null date are counted.

    Calls are pre-aggregated into running totals per order and day, of which at most one matches an order.
    This avoids join fan-out and skew from orders with many calls.
    """
    order_window = Window.partitionBy("called_order").orderBy(
        asc_nulls_first("call_date")
    )
    cumulative_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        calls.groupBy(
            col("order_id").alias("called_order"), date_of("created").alias("call_date")
        )
        .agg(*call_aggregates())
        .withColumns(
            {
                "rider_calls": F.sum("rider_calls").over(cumulative_window),
                "seller_calls": F.sum("seller_calls").over(cumulative_window),
                "next_call_date": lead("call_date").over(order_window),
            }
        )
    )
    join_condition = expr(
        "called_order = order_id AND (call_date <= order_date) IS NOT FALSE"
        " AND (next_call_date > order_date) IS NOT FALSE"
    )
    return orders.join(running_totals, join_condition, "left").fillna(
        0, ["rider_calls", "seller_calls"]
    )
