"""Streaming job that tracks unconfirmed one-time codes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from kerbside.clock import AS_OF, CYCLE_INTERVAL, schedule_cycles
from kerbside.functions.times import MINUTE, elapsed_whole_units
from kerbside.sinks.keyed_table import KeyedTable, TableSpec, CommitMetadata
from kerbside.streaming.runner import StreamJob
from kerbside.workspace import scratch_scope

UNCONFIRMED_CODES = TableSpec(
    name="stream_unconfirmed_codes",
    key=["order_id"],
    schema="order_id bigint, attempts_total int, timestamp_updated timestamp_ntz, first_seen timestamp_ntz",
)
OPEN_VERIFICATIONS = TableSpec(
    name="stream_open_verifications",
    key=["order_id"],
    schema="""
        order_id bigint, rider_id bigint, order_status int, attempts_total int, timestamp_updated timestamp_ntz,
        first_seen timestamp_ntz, waiting_minutes bigint
    """,
)


def stream_open_verifications(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    cycles: int | None = 1,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Maintain a table of today's orders with an unconfirmed code, including each order's wait time in minutes.

    Wait times grow and the date rolls over even without new input, when Spark triggers no micro-batch. The job therefore
    runs in cycles (indefinitely if `cycles=None`), each of which drains the stream and then overwrites the output table.
    """
    job = StreamJob(spark, data_dir, store_dir, UNCONFIRMED_CODES)
    output_table = KeyedTable(job.store, OPEN_VERIFICATIONS)
    verification_columns = ("timestamp_updated", "is_verified", "attempts_total")
    latest_values = [
        max_by(name, "timestamp_updated").alias(name) for name in verification_columns
    ]
    first_seen = F.min("timestamp_updated").alias("first_seen")
    updates_df = (
        job.source("order_verifications")
        .groupBy("order_id")
        .agg(first_seen, *latest_values)
    )

    def upsert_unconfirmed(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        job.table.upsert(batch_df, metadata, deleted=~col("is_verified").eqNullSafe(0))

    for cycle_time in schedule_cycles(now, interval, cycles):
        unconfirmed_df = job.run(updates_df, upsert_unconfirmed)
        wait_times_df = unconfirmed_df.withColumn(
            "waiting_minutes", elapsed_whole_units(MINUTE, "first_seen", cycle_time)
        )
        with scratch_scope():
            orders_df = job.tables().current_orders_on(
                "order_time", cycle_time.date(), cycle_time.date()
            )
            output_table.replace(wait_times_df.join(orders_df, "order_id"))
    return output_table.read()
