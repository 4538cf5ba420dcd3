"""Parcel delivery attempts and outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from kerbside.functions.codes import RequestState
from kerbside.operators.ranking import top_per_key
from kerbside.sources.tables import SourceTables


def parcel_delivery_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempts and outcomes per client and hub for parcels that went out for delivery.

    Outcomes (delivered on the first or a later attempt, returned, lost) come from the state log, not the
    request's status. Duplicate scans with the same timestamp count as one attempt.
    """
    tables = SourceTables(spark, data_dir)
    state = col("new_state")
    action_time = col("action_time")
    outcomes = (
        tables.scans()
        .where(state.isin(*RequestState.FINAL))
        .groupBy("request_id")
        .agg(
            F.min(when(state == RequestState.DELIVERED, action_time)).alias(
                "delivered_at"
            ),
            bool_or(state == RequestState.RETURNED_TO_CLIENT).alias("returned"),
            bool_or(state == RequestState.LOST).alias("lost"),
        )
    )
    attempts = (
        tables.scans()
        .where(state == RequestState.OUT_FOR_DELIVERY)
        .select("request_id", action_time)
        .distinct()
    )
    attempt_stats = attempts.groupBy("request_id").agg(
        count("*").alias("attempts"), F.min(action_time).alias("first_attempt")
    )
    second_attempts = (
        top_per_key(attempts, ["request_id"], [action_time], 2)
        .where(col("place") == 2)
        .select("request_id", action_time.alias("second_attempt"))
    )
    is_first_attempt_delivery = expr(
        "first_attempt <= delivered_at AND (second_attempt IS NULL OR second_attempt > delivered_at)"
    )
    return (
        attempt_stats.join(
            tables.current_requests().dropna(subset=["client_id", "hub_id"]),
            "request_id",
        )
        .join(second_attempts, "request_id", "left")
        .join(outcomes, "request_id", "left")
        .groupBy("client_id", "hub_id")
        .agg(
            count("*").alias("parcels"),
            F.sum("attempts").alias("attempts"),
            count("delivered_at").alias("delivered"),
            count_if(is_first_attempt_delivery).alias("first_time"),
            count_if("returned").alias("returned"),
            count_if("lost").alias("lost"),
        )
        .withColumn("first_time_rate", col("first_time") / col("parcels"))
    )
