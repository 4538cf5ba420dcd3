"""Rider distance travelled and idle stop detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from kerbside.functions.geo import COORDINATE_COLUMNS, Point, distance_m
from kerbside.functions.riders import MAX_PING_AGE
from kerbside.functions.times import SECOND, date_of, elapsed_fractional_units
from kerbside.operators.timelines import previous
from kerbside.plans.tracking.tracks import (
    TIME_COLUMN,
    gps_fix_struct,
    build_rider_tracks,
)
from kerbside.sources.tables import SourceTables


def rider_daily_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    max_speed_m_s: float = 40,
    max_silence: timedelta = MAX_PING_AGE,
) -> DataFrame:
    """Sum the distance in metres between consecutive GPS fixes, per rider and day.

    A segment faster than `max_speed_m_s` is treated as a GPS error: it counts as a jump and adds no
    distance. A segment lasting longer than `max_silence` counts as a tracking gap.
    """
    prev_fix = col("origin")
    metres = col("metres")
    seconds = col("seconds")
    is_jump = metres > seconds * max_speed_m_s
    return (
        build_rider_tracks(SourceTables(spark, data_dir))
        .with_columns(origin=previous(gps_fix_struct(TIME_COLUMN)))
        .rows()
        .withColumn("track_date", date_of(TIME_COLUMN))
        .withColumn(
            "origin",
            when(date_of(prev_fix[TIME_COLUMN]) == col("track_date"), prev_fix),
        )
        .withColumn("metres", distance_m(Point.of(prev_fix), Point.of()))
        .withColumn(
            "seconds",
            elapsed_fractional_units(SECOND, prev_fix[TIME_COLUMN], TIME_COLUMN),
        )
        .groupBy("rider_id", "track_date")
        .agg(
            count("*").alias("fixes"),
            count_if(is_jump).alias("jumps"),
            count_if(seconds > max_silence.total_seconds()).alias("gaps"),
            F.sum(when(~is_jump, metres).otherwise(0.0)).alias("distance_m"),
        )
    )


def rider_idle_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    max_step_m: float = 50,
    max_silence: timedelta = MAX_PING_AGE,
    min_length: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Sessionize GPS fixes into idle stops lasting at least `min_length`, with their location, start and end.

    A fix belongs to the same stop as the previous fix if it is within `max_step_m` and `max_silence` of it.
    """
    fix_time = col(TIME_COLUMN)
    prev_fix = col("origin")
    is_same_stop = (fix_time - prev_fix[TIME_COLUMN] <= max_silence) & (
        distance_m(Point.of(prev_fix), Point.of()) <= max_step_m
    )

    def aggregate_stops(fixes: DataFrame) -> DataFrame:
        return fixes.groupBy(
            "rider_id", coalesce("begins", "begun").alias("stop_start")
        ).agg(
            F.max(fix_time).alias("stop_end"),
            count("*").alias("fixes"),
            *[avg(name).alias(name) for name in COORDINATE_COLUMNS],
        )

    return (
        build_rider_tracks(SourceTables(spark, data_dir))
        .with_columns(origin=previous(gps_fix_struct(TIME_COLUMN)))
        .apply(
            lambda fixes: fixes.withColumn(
                "begins", when(is_same_stop, None).otherwise(fix_time)
            )
        )
        .with_columns(begun=previous("begins"))
        .apply(aggregate_stops)
        .rows()
        .where(col("stop_end") - col("stop_start") >= min_length)
    )
