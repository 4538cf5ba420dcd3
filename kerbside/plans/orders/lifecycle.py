"""Order lifecycle reports built from the version history in the order feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from kerbside.clock import AS_OF, PERIOD_START
from kerbside.functions.codes import OrderStatus, code_to_label
from kerbside.functions.orders import callee_type
from kerbside.functions.times import (
    SECOND,
    elapsed_fractional_units,
    ceil_tick_index,
    to_time_column,
    tick_time,
)
from kerbside.operators.timelines import Timelines, by_time, previous
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables


def build_version_timelines(versions: DataFrame) -> Timelines:
    """Return each order's versions in chronological order, with exact duplicates removed."""
    return Timelines.of(
        versions,
        "order_id",
        ["last_updated"],
        by_time("last_updated"),
        winner="last_updated",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each status transition: its count, the time spent in the previous status and the rider changes.

    Consecutive versions with the same status are collapsed, so they do not reset the time in that status.
    """
    versions = (
        SourceTables(spark, data_dir).feed(ORDER_FEED).dropna(subset=["order_status"])
    )
    seconds_in_status = elapsed_fractional_units(SECOND, "since", "last_updated")
    return (
        build_version_timelines(versions)
        .with_columns(before=previous(struct("order_status", "rider_id")))
        .where(~col("before.order_status").eqNullSafe(col("order_status")))
        .with_columns(since=previous("last_updated"))
        .rows()
        .dropna(subset=["since"])
        .groupBy(
            col("before.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg(seconds_in_status).alias("mean_seconds"),
            F.max(seconds_in_status).alias("max_seconds"),
            count_if(col("before.rider_id") != col("rider_id")).alias("rider_swaps"),
        )
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START,
    now: datetime = AS_OF,
    step: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Count the open orders in each cluster at every `step` from `start` to `now`.

    An order emits a +1 delta for its cluster when it opens and a -1 when it closes or changes cluster. The
    backlog is the running sum, so an order that stays open for weeks costs no more to process than any other.
    """
    end_tick = (now - start) // step + 1
    status = col("order_status")
    delta = col("change")
    count_conditions = {
        "open_orders": lit(True),
        "unassigned": status == OrderStatus.UNASSIGNED,
        "collected": status == OrderStatus.COLLECTED,
    }
    # Each window partition has at most one row per step, regardless of versions per order or orders per cluster.
    order_window = Window.partitionBy("order_id").orderBy("tick")
    cluster_window = Window.partitionBy("cluster_id").orderBy("tick")
    open_intervals = (
        SourceTables(spark, data_dir)
        .feed(ORDER_FEED)
        .where(col("last_updated") <= to_time_column(start + (end_tick - 1) * step))
        .groupBy("order_id", ceil_tick_index("last_updated", start, step).alias("tick"))
        .agg(
            *[
                max_by(name, "last_updated").alias(name)
                for name in ("cluster_id", "order_status")
            ]
        )
        .withColumn("until", lead("tick", 1, end_tick).over(order_window))
        .where(status.isin(*OrderStatus.OPEN) & col("cluster_id").isNotNull())
    )
    return (
        open_intervals.selectExpr(
            "cluster_id",
            "order_status",
            "stack(2, tick, 1, until, -1) AS (tick, change)",
        )
        .groupBy("cluster_id", "tick")
        .agg(
            *[
                F.sum(when(condition, delta).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumns(
            {name: F.sum(name).over(cluster_window) for name in count_conditions}
        )
        .withColumn("until", lead("tick").over(cluster_window))
        .where(col("open_orders") > 0)
        .withColumn("tick", explode(sequence("tick", col("until") - 1)))
        .select(
            "cluster_id",
            tick_time("tick", start, step).alias("snapshot_time"),
            *count_conditions,
        )
    )


def calls_by_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by callee and order status at call time, to show where the process needs manual intervention.

    The as-of join unions and sorts calls with their order's versions rather than joining each call to every
    version. A call that precedes all known versions, or has no order ID, is labelled 'unmatched'.
    """
    tables = SourceTables(spark, data_dir)
    versions = tables.feed(ORDER_FEED).selectExpr(
        "order_id", "last_updated AS created", "struct(order_status) version"
    )
    events = tables.read("order_calls").unionByName(versions, allowMissingColumns=True)
    sort_columns = ["created", "call_id"]
    status_label = code_to_label(
        "order_status", "unknown", held_in="version.order_status"
    )
    status = when(col("version").isNull(), "unmatched").otherwise(status_label)
    return (
        Timelines.of(
            events, "order_id", sort_columns, by_time(*sort_columns), winner="created"
        )
        .with_columns(version=previous("version"))
        .rows()
        .dropna(subset=["call_id"])
        .groupBy(status.alias("status_then"), callee_type().alias("callee"))
        .agg(count("*").alias("calls"), count_distinct("order_id").alias("order_count"))
    )
