"""Exact percentiles from value counts, since Spark's `percentile` collects all of a key's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, posexplode, when

from kerbside.functions.values import integer_divide
from kerbside.operators.joins import lookup


def discrete_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Return the non-null count (`total`), `mean` and nearest-rank percentiles (`p<percent>`) for each key.

    Intended for low-cardinality values, such as whole minutes: only each key's distinct values are sorted.
    """
    counts_df = _cumulative_counts(rows.dropna(subset=[value]), keys, value)
    scaled_cumulative_count = col("_through") * 100
    return counts_df.groupBy(*keys).agg(
        F.sum("count").alias("total"),
        (F.sum(col(value).cast("double") * col("count")) / F.sum("count")).alias(
            "mean"
        ),
        *[
            F.min(
                when(scaled_cumulative_count >= col("_total") * percent, col(value))
            ).alias(f"p{percent}")
            for percent in percents
        ],
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, bin_width: int
) -> DataFrame:
    """Return the `median` of an integer column per non-null key, averaging the middle two values for an even count.

    Intended for high-cardinality values. A histogram locates the bins containing the median, and only those are sorted.
    """
    binned_df = rows.dropna(subset=[value]).withColumn(
        "_bin", integer_divide(value, bin_width)
    )
    total = col("_total")
    cumulative_count = col("_through")
    rank = col("_rank")
    preceding_count = cumulative_count - col("count")
    contains_rank = (rank > preceding_count) & (rank <= cumulative_count)
    median_ranks = array(integer_divide(total + 1, 2), integer_divide(total + 2, 2))
    median_bins = (
        _cumulative_counts(binned_df, keys, "_bin")
        .select("*", posexplode(median_ranks).alias("_side", "_rank"))
        .where(contains_rank)
        .select(*keys, "_bin", "_side", (rank - preceding_count).alias("_rank"))
    )
    candidates = lookup(binned_df, median_bins, [*keys, "_bin"], "inner")
    middle_values = _cumulative_counts(
        candidates, [*keys, "_side", "_rank"], value
    ).where(contains_rank)
    return middle_values.groupBy(*keys).agg(avg(value).alias("median"))


def _cumulative_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the `count`, inclusive cumulative count (`_through`) and key total (`_total`) per key and value."""
    window = Window.partitionBy(*keys).orderBy(value)
    cumulative_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        rows.groupBy(*keys, value)
        .count()
        .withColumns({"_through": cumulative_count, "_total": total})
    )
