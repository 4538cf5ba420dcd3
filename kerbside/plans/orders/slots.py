"""Fill rates of booked delivery slots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from kerbside.clock import LOCAL_ZONE
from kerbside.functions.orders import (
    SLOT_BOOKING_WAYBILL_PATTERNS,
    is_cancelled,
    is_delivered,
    delivery_slot_label,
)
from kerbside.functions.riders import PLACEHOLDER_NAME_PATTERNS
from kerbside.functions.text import matches_any
from kerbside.functions.times import date_of, to_local_time
from kerbside.functions.values import to_flag
from kerbside.operators.joins import lookup
from kerbside.sources.tables import SourceTables


def slot_fill_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    stand_in_names: Sequence[str] = PLACEHOLDER_NAME_PATTERNS,
    zone: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize rider assignment and outcomes for all chains' slot bookings, per cluster, local date and slot.

    `fill_rate` is the share of bookings assigned to a real rider, rather than to no rider or a placeholder account.
    """
    tables = SourceTables(spark, data_dir)
    riders = tables.riders().select(
        "rider_id", to_flag(matches_any("rider_name", stand_in_names)).alias("stand_in")
    )
    placeholder_flag = col("stand_in")
    return (
        tables.current_orders()
        .where(matches_any("awb", SLOT_BOOKING_WAYBILL_PATTERNS))
        .dropna(subset=["cluster_id", "scheduled_time"])
        .transform(lookup, riders, "rider_id", "left")
        .withColumn("local_time", to_local_time("scheduled_time", zone))
        .groupBy(
            "cluster_id",
            date_of("local_time").alias("local_date"),
            delivery_slot_label(col("local_time")).alias("slot"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(placeholder_flag.isNull()).alias("without_rider"),
            count_if(placeholder_flag == 1).alias("with_stand_in"),
            count_if(is_delivered()).alias("delivered"),
            count_if(is_cancelled()).alias("cancelled"),
            (count_if(placeholder_flag == 0) / count("*")).alias("fill_rate"),
        )
    )
