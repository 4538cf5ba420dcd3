"""Operators on time intervals stored in the columns `start` and `end`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from kerbside.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_time,
    elapsed_whole_units,
)


def split_intervals(intervals: DataFrame, unit: timedelta) -> DataFrame:
    """Split intervals of positive length at every `unit` boundary; `end` is exclusive.

    `unit_start` is the start of the hour, day or other time bucket that contains each part.
    """
    unit_starts = sequence(
        floor_time("start", unit), floor_time(col("end") - MICROSECOND, unit), lit(unit)
    )
    return intervals.withColumn("unit_start", explode(unit_starts)).withColumns(
        {
            "start": greatest("start", "unit_start"),
            "end": least("end", col("unit_start") + unit),
        }
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta = timedelta(0),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap, touch or are at most `gap` apart, summing the `sums` columns.

    Intervals always merge if they start at the same instant, or start in the same short time bucket and
    reach its end. These are pre-aggregated before the shuffle, so the size of a key's sort grows with the
    time it spans rather than with its row count.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[F.sum(name).alias(name) for name in sums],
    ]
    bucket_size = max(gap, MINUTE)
    bucket_end = floor_time("start", bucket_size) + bucket_size
    merge_key = when(col("end") + gap >= bucket_end, bucket_end).otherwise(col("start"))
    pre_aggregated = intervals.groupBy(*keys, merge_key.alias("_shared")).agg(
        *aggregations
    )

    window = Window.partitionBy(*keys).orderBy("start", "_shared")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pre_aggregated.withColumn(
            "_opens", when(col("start") <= previous_max_end + gap, 0).otherwise(1)
        )
        .withColumn(
            "_period",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_period")
        .agg(*aggregations)
        .drop("_period")
    )


def compute_interval_coverage(
    first: DataFrame, second: DataFrame, key: str, unit: timedelta
) -> DataFrame:
    """Compute per key the time covered by the `first` intervals, the `second`, and `both`, measured in `unit`.

    The overlap is derived by inclusion-exclusion (the two totals minus their union), which avoids an interval join.
    """
    intervals = first.withColumn("kind", lit("first")).unionByName(
        second.withColumn("kind", lit("second"))
    )
    duration = elapsed_whole_units(MICROSECOND, "start", "end")
    totals = {
        kind: F.sum(when(col("kind") == kind, duration).otherwise(0))
        for kind in ("first", "second", "either")
    }
    totals["both"] = totals["first"] + totals["second"] - totals.pop("either")
    return (
        merge_intervals(
            intervals.withColumn("kind", explode(array("kind", lit("either")))),
            [key, "kind"],
        )
        .groupBy(key)
        .agg(
            *[
                (total / (unit // MICROSECOND)).alias(name)
                for name, total in totals.items()
            ]
        )
    )
