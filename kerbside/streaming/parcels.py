"""Streaming job that builds parcel timelines from the state log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, struct

from kerbside.functions.parcels import (
    STATE_TIME_COLUMNS_DDL,
    is_complete_scan,
    state_time_aggregates,
)
from kerbside.sinks.keyed_table import TableSpec
from kerbside.streaming.runner import StreamJob

TIMELINES = TableSpec(
    name="stream_state_timeline",
    key=["request_id"],
    schema=f"request_id bigint, current_state int, log_rows bigint, {STATE_TIME_COLUMNS_DDL}",
)


def stream_state_timeline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    live: bool = False,
) -> DataFrame:
    """Maintain each parcel's current state and the last time it entered each state, without rescanning the log."""
    job = StreamJob(spark, data_dir, store_dir, TIMELINES, live)
    current_state = max_by("new_state", struct("action_time", "log_id")).alias(
        "current_state"
    )
    scans_df = job.source("request_state_log").where(is_complete_scan())
    return job.run(
        scans_df.groupBy("request_id").agg(
            current_state, count("*").alias("log_rows"), *state_time_aggregates()
        )
    )
