"""Streaming jobs that maintain tables derived from the order change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from kerbside.functions.orders import (
    DEFAULT_SERVICE_LEVELS,
    ServiceLevels,
    call_aggregates,
    sla_flags,
)
from kerbside.functions.values import MONEY_TOTAL_TYPE, money_sum
from kerbside.operators.joins import KeySet, lookup
from kerbside.sinks.keyed_table import KeyedTable, TableSpec, CommitMetadata
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.tables import latest_order_versions
from kerbside.streaming.runner import StreamJob, is_batch_applied
from kerbside.workspace import staged

CURRENT_ORDERS = TableSpec(
    name="stream_order_upsert",
    key=["order_id"],
    version="last_updated",
    schema=SCHEMAS["delivery_orders"],
)
MAIN_ORDER_COLUMNS = (
    "order_id",
    "last_updated",
    "order_status",
    "seller_id",
    "rider_id",
    "cluster_id",
    "scheduled_time",
    "delivered_time",
    "amount",
    "locality",
)
SERVICE_LEVELS = TableSpec(
    name="stream_order_sla",
    key=["order_id"],
    schema="""
        order_id bigint, last_updated timestamp_ntz, met_pickup_sla int, met_delivery_sla int,
        rider_calls bigint, seller_calls bigint, last_called_at timestamp_ntz
    """,
)
STATUS_COUNTS = TableSpec(
    name="stream_order_status_counts",
    key=["cluster_id", "order_status"],
    schema=f"cluster_id bigint, order_status int, order_count bigint, total_amount {MONEY_TOTAL_TYPE}",
)
COUNTED_ORDERS = TableSpec(
    name="stream_counted_orders",
    key=["order_id"],
    version="last_updated",
    schema="order_id bigint, last_updated timestamp_ntz, cluster_id bigint, order_status int, amount decimal(12,2)",
)


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
) -> DataFrame:
    """Upsert the latest version of each order with all its columns, and return the main columns.

    The table resolves conflicts by latest `last_updated`, so micro-batches are written without reading existing rows.
    """
    job = StreamJob(spark, data_dir, store_dir, CURRENT_ORDERS, live)

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        job.table.upsert(latest_order_versions(batch_df), metadata)

    return job.run(job.source("delivery_orders"), upsert_batch, heartbeat=True).select(
        *MAIN_ORDER_COLUMNS
    )


def stream_order_sla(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
    default_slas: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Maintain SLA flags and call counts per order from the order and call streams.

    Both streams are aggregated into one state row per order, which also holds calls that arrive before their
    order. Unlike a stream-stream join, this does not buffer individual calls or order versions.
    """
    job = StreamJob(spark, data_dir, store_dir, SERVICE_LEVELS, live)
    order_columns = (
        "last_updated",
        "seller_id",
        "order_time",
        "pickup_time",
        "delivered_time",
    )
    updates_df = (
        job.source("delivery_orders")
        .unionByName(job.source("order_calls"), allowMissingColumns=True)
        .dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            *[max_by(name, "last_updated").alias(name) for name in order_columns],
            *call_aggregates(),
        )
        .dropna(subset=["last_updated"])
    )

    def upsert_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        seller_slas_df = job.tables().sellers().select("seller_id", "slas")
        with staged(spark, batch_df) as staged_df:
            orders_df = lookup(staged_df, seller_slas_df, "seller_id", "left")
            job.table.upsert(
                orders_df.select("*", *default_slas.of_seller()).withColumns(
                    sla_flags()
                ),
                metadata,
            )

    return job.run(updates_df, upsert_batch)


def stream_order_status_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
) -> DataFrame:
    """Maintain the order count and total goods value per cluster and status, counting each order once.

    A second table tracks each order's current group. Each micro-batch retracts its orders from their previous
    groups and adds them to their new ones, so the totals never need a full recomputation.
    """
    job = StreamJob(spark, data_dir, store_dir, COUNTED_ORDERS, live)
    totals_table = KeyedTable(job.store, STATUS_COUNTS)

    def update_totals(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with staged(spark, latest_order_versions(batch_df)) as staged_df:
            # Commit the totals first, because upserting the orders overwrites their previous groups.
            if not is_batch_applied(totals_table, metadata["batch"]):
                before_df = job.table.read(KeySet(staged_df, "order_id"))
                after_df = latest_order_versions(before_df.unionByName(staged_df))
                totals_table.replace(
                    _aggregate_status_counts(
                        totals_table.read()
                        .union(_to_signed_counts(before_df, -1))
                        .union(_to_signed_counts(after_df, 1))
                    ),
                    metadata,
                )
            job.table.upsert(staged_df, metadata)

    job.run(
        job.source("delivery_orders").select(*job.table.schema.names), update_totals
    )
    return totals_table.read()


def _to_signed_counts(orders_df: DataFrame, sign: int) -> DataFrame:
    return orders_df.select(*STATUS_COUNTS.key, lit(sign), col("amount") * sign)


def _aggregate_status_counts(counts_df: DataFrame) -> DataFrame:
    aggregates = F.sum("order_count").alias("order_count"), money_sum(
        "total_amount"
    ).alias("total_amount")
    return (
        counts_df.groupBy(*STATUS_COUNTS.key)
        .agg(*aggregates)
        .where(col("order_count") > 0)
    )
