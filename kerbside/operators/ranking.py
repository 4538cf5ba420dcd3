"""Top-N, deduplication and ranking per key.

Spark applies a `row_number` limit within each input partition before the shuffle, so even a skewed key
shuffles at most N rows per partition. Unused columns are still pruned at the scan, which aggregating
over a struct of the whole row would prevent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from kerbside.operators.joins import lookup


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key in the given order, with the 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], stamps: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `stamps`. Rows tied on `keys` and `stamps` must be exact duplicates."""
    return top_per_key(rows, keys, [desc(column) for column in stamps], 1).drop("place")


def with_rank(rows: DataFrame, key: str, score: str, rank_column: str) -> DataFrame:
    """Add each row's rank within its key by descending score. Ties share a rank; a null key or score gives null.

    Only each key's distinct scores are sorted, rather than all of its rows.
    """
    higher_scores_window = (
        Window.partitionBy(key)
        .orderBy(desc(score))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    ranks_df = (
        rows.groupBy(key, score).count().select(key, score, rank.alias(rank_column))
    )
    return lookup(rows, ranks_df, [key, score], "left").select(
        *rows.columns, rank_column
    )
