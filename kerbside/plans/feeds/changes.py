"""Incremental change sets for downstream consumers of the feeds."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from kerbside.clock import AS_OF, midnight, parse_time
from kerbside.functions.orders import open_verification_reason
from kerbside.functions.times import changed_since, to_time_column, is_on_day
from kerbside.functions.values import null_to_zero
from kerbside.operators.joins import KeySet
from kerbside.plans.orders.verification import get_current_verifications
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.schemas import CALL_LOG, ORDER_FEED, VERIFICATION_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions
from kerbside.workspace import materialize, open_store

ORDER_CHANGES = TableSpec(
    name="order_changes",
    key=["start_rule", "order_id"],
    schema="""
        start_rule string, order_id bigint, last_updated timestamp_ntz, order_status int, seller_id bigint,
        rider_id bigint, cluster_id bigint, next_position timestamp_ntz
    """,
)


def order_changes_since(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF
) -> DataFrame:
    """Pull the changed orders for three types of consumer, and store them with each consumer's new watermark.

    Without a stored watermark, 'five_minutes' and 'one_day' start that long before `now`, and 'today' at
    midnight. The 'today' watermark is inclusive, so rows exactly at it are returned again on the next run.
    """
    table = KeyedTable(open_store(spark, store_dir), ORDER_CHANGES)
    default_starts = {
        "five_minutes": now - timedelta(minutes=5),
        "one_day": now - timedelta(days=1),
        "today": midnight(now),
    }
    watermarks = {
        rule: parse_time(table.notes.get(rule)) or start
        for rule, start in default_starts.items()
    }
    feed = SourceTables(spark, data_dir).feed(ORDER_FEED)
    changes = feed.where(
        changed_since("last_updated", min(watermarks.values()), inclusive=True)
    )
    (max_updated,) = changes.agg(F.max("last_updated")).first()
    next_watermarks = {
        rule: max(watermark, max_updated or watermark)
        for rule, watermark in watermarks.items()
    }
    rule_matches = [
        when(
            changed_since("last_updated", watermark, inclusive=rule == "today"),
            struct(
                lit(rule).alias("start_rule"),
                to_time_column(next_watermarks[rule]).alias("next_position"),
            ),
        )
        for rule, watermark in watermarks.items()
    ]
    table.replace(
        latest_order_versions(changes).select(
            "*", inline(array_compact(array(*rule_matches)))
        ),
        next_watermarks,
    )
    return table.read()


def sla_refresh_set(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    position: datetime | None = None
) -> DataFrame:
    """Return today's orders with an update or a call after the `position` watermark (default: five hours ago).

    `next_position` covers both update and call timestamps. A watermark based only on order updates would
    keep returning orders that have later calls.
    """
    tables = SourceTables(spark, data_dir)
    position = position or now - timedelta(hours=5)
    placed_today = is_on_day("order_time", now.date())
    order_ids = KeySet(tables.feed(ORDER_FEED).where(placed_today), "order_id")
    calls = tables.feed(CALL_LOG, order_ids).groupBy("order_id")
    changed = changed_since("last_updated", position)
    called = changed_since("last_called_at", position)
    changed_by = (
        when(changed & called, "both")
        .when(changed, "order")
        .when(called, "call")
        .alias("changed_by")
    )
    orders_to_refresh = materialize(
        tables.current_orders(order_ids)
        .where(placed_today)
        .join(
            calls.agg(
                F.max("created").alias("last_called_at"), count("*").alias("calls")
            ),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "last_updated",
            "last_called_at",
            changed_by,
            null_to_zero("calls").alias("calls"),
        )
        .dropna(subset=["changed_by"]),
        "due-orders",
    )
    next_watermark = orders_to_refresh.agg(
        F.max(greatest("last_updated", "last_called_at"))
    )
    return orders_to_refresh.withColumn("next_position", next_watermark.scalar())


def verification_refresh_set(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    position: datetime | None = None
) -> DataFrame:
    """Return verifications that `changed` after `position` (default: five minutes ago), plus today's open ones.

    Older app versions can complete a delivery without its OTP, so the verification is open while 'unverified'.
    Newer versions require the OTP, so it is open while 'in_progress'.
    """
    tables = SourceTables(spark, data_dir)
    day = now.date()
    changed = changed_since("timestamp_updated", position or now - timedelta(minutes=5))
    placed_ids = (
        tables.feed(ORDER_FEED).where(is_on_day("order_time", day)).select("order_id")
    )
    order_ids = KeySet(
        tables.feed(VERIFICATION_FEED)
        .where(changed)
        .select("order_id")
        .union(placed_ids),
        "order_id",
    )
    output_columns = [
        "order_id",
        "rider_id",
        "app_version",
        "order_status",
        "is_verified",
        "timestamp_updated",
    ]
    return (
        get_current_verifications(tables, order_ids)
        .select(
            *output_columns,
            changed.alias("changed"),
            open_verification_reason(day).alias("open_reason")
        )
        .where("changed OR open_reason IS NOT NULL")
    )
