"""Ticket resolution times and backlog age."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from kerbside.clock import AS_OF
from kerbside.functions.codes import APPROVED_TICKET
from kerbside.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    to_time_column,
    elapsed_whole_units,
)
from kerbside.functions.values import money_sum
from kerbside.operators.percentiles import exact_median
from kerbside.sources.tables import SourceTables


def ticket_resolution_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute the exact median time to close and the open ticket counts by age bucket, per category as of `now`.

    Tickets with a negative time to close count as closed but are excluded from the median.
    """
    closed_date = when(col("closed_date") <= to_time_column(now), col("closed_date"))
    tickets = (
        SourceTables(spark, data_dir)
        .read("tickets")
        .where(
            col("category_id").isNotNull() & (col("date_raised") <= to_time_column(now))
        )
        .withColumn(
            "time_to_close",
            elapsed_whole_units(MICROSECOND, "date_raised", closed_date),
        )
    )
    valid_closed_tickets = tickets.where(col("time_to_close") >= 0)
    medians = exact_median(
        valid_closed_tickets, ["category_id"], "time_to_close", MINUTE // MICROSECOND
    )
    open_duration = when(
        col("time_to_close").isNull(), to_time_column(now) - col("date_raised")
    )
    age_buckets = {
        "open_new": open_duration < DAY,
        "open_week": (open_duration >= DAY) & (open_duration < 7 * DAY),
        "open_older": open_duration >= 7 * DAY,
    }
    return (
        tickets.groupBy("category_id")
        .agg(
            count("*").alias("ticket_count"),
            count("time_to_close").alias("closed_count"),
            *[count_if(cond).alias(name) for name, cond in age_buckets.items()],
            money_sum(
                when(col("ticket_status") == APPROVED_TICKET, col("amount"))
            ).alias("approved_amount"),
        )
        .join(medians, "category_id", "left")
        .withColumn("median_close_hours", col("median") / (HOUR // MICROSECOND))
        .select(
            "category_id",
            "ticket_count",
            "closed_count",
            "median_close_hours",
            *age_buckets,
            "approved_amount",
        )
    )
