"""Audit of out-of-order and duplicate location pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, greatest, lit, max_by

from kerbside.functions.times import SECOND, elapsed_fractional_units
from kerbside.operators.timelines import Timelines, by_id, max_before
from kerbside.sources.tables import SourceTables


def late_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rider's late-arriving pings (received after a newer one) and duplicate pings.

    When `last_is_late` is true, boards that pick the latest ping by arrival order and boards that pick it
    by event time show the rider in different locations.
    """
    lateness_seconds = greatest(
        elapsed_fractional_units(SECOND, "update_timestamp", "newest"), lit(0.0)
    )

    def aggregate_by_rider(pings: DataFrame) -> DataFrame:
        return pings.groupBy("rider_id").agg(
            count("*").alias("pings"),
            count_if(lateness_seconds > 0).alias("late_pings"),
            F.max(lateness_seconds).alias("max_lateness_seconds"),
            (count("*") - count_distinct("update_timestamp")).alias("repeated_pings"),
            max_by(lateness_seconds > 0, "location_id").alias("last_is_late"),
        )

    return (
        Timelines.of(
            SourceTables(spark, data_dir).timed_pings(),
            "rider_id",
            ["location_id"],
            by_id("location_id"),
        )
        .with_columns(newest=max_before("update_timestamp"))
        .apply(aggregate_by_rider)
        .rows()
    )
