"""Skew-tolerant window functions that never process all rows of a hot key in a single task.

A regular window sorts all rows of a key in one task, and one shared login can account for a third of all pings.
Rows are therefore counted per key first. Non-skewed keys use regular windows, which share one shuffle and one sort.
Hot keys are split into blocks that are processed in parallel; each block's results are then merged with the
aggregate of the preceding or following blocks, computed by a window over one summary row per block.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from kerbside.functions.times import EPOCH, HOUR, MINUTE, elapsed_whole_units
from kerbside.functions.values import to_column, null_to_zero, integer_divide
from kerbside.operators.ranking import latest_per_key

# A key is hot if it has at least this many rows and exceeds the average shuffle partition size on its own.
MIN_HOT_KEY_ROWS_SETTING = "spark.kerbside.timelines.minCrowdedRows"
DEFAULT_MIN_HOT_KEY_ROWS = 5000

# Above this many rows per key, blocks span one minute, since an hourly block could be too large for one task.
_MAX_ROWS_FOR_HOURLY_BLOCKS = 10_000_000
_IDS_PER_BLOCK = 2048

# Maps the largest key's row count to block columns, from coarse to fine. Each must be non-decreasing in the sort order.
BlockingStrategy = Callable[[int], list[Column]]


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate of `value` over a key's other rows that can be computed block by block.

    `within` evaluates it inside a block, `whole` summarizes an entire block, and `both` merges the
    in-block result with the result from the other blocks.
    """

    value: Column
    within: Callable[[str, WindowSpec], Column]
    whole: Callable[[str, Column], Column]
    both: Callable[[Column, Column], Column]


def previous(value: Column | str) -> WindowAggregate:
    """Return the last non-null value in the preceding rows."""
    return WindowAggregate(
        to_column(value),
        lambda name, window: expr(f"lag({name}) IGNORE NULLS").over(window),
        max_by,
        coalesce,
    )


def following(value: Column | str) -> WindowAggregate:
    """Return the first non-null value in the following rows."""
    return WindowAggregate(
        to_column(value),
        lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        min_by,
        coalesce,
    )


def sum_before(value: Column | str) -> WindowAggregate:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return WindowAggregate(
        to_column(value),
        lambda name, window: null_to_zero(
            F.sum(name).over(_preceding_rows_window(window))
        ),
        _order_independent(F.sum),
        operator.add,
    )


def max_before(value: Column | str) -> WindowAggregate:
    """Return the maximum over all preceding rows."""
    return WindowAggregate(
        to_column(value),
        lambda name, window: F.max(name).over(_preceding_rows_window(window)),
        _order_independent(F.max),
        greatest,
    )


def by_time(time: str, tiebreak: str | None = None) -> BlockingStrategy:
    """Split time-ordered rows into blocks. A unique integer `tiebreak` also splits rows that share a timestamp."""

    def get_block_columns(max_key_rows: int) -> list[Column]:
        time_bucket = elapsed_whole_units(
            HOUR if max_key_rows <= _MAX_ROWS_FOR_HOURLY_BLOCKS else MINUTE, EPOCH, time
        )
        return (
            [time_bucket, struct(time, integer_divide(tiebreak, _IDS_PER_BLOCK))]
            if tiebreak
            else [time_bucket]
        )

    return get_block_columns


def by_id(name: str) -> BlockingStrategy:
    """Split rows ordered by a unique integer column into blocks."""
    return lambda max_key_rows: [
        integer_divide(name, _IDS_PER_BLOCK**2),
        integer_divide(name, _IDS_PER_BLOCK),
    ]


@dataclass(frozen=True)
class Timelines:
    """Ordered rows partitioned by an integer key, split into non-skewed keys (`ordinary`) and hot keys (`crowded`)."""

    key: str
    order: Sequence[str]
    blocks: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        blocking_strategy: BlockingStrategy,
        *,
        winner: str | None = None,
        sources: Sequence[DataFrame] = (),
    ) -> Timelines:
        """Build timelines partitioned by `key` and sorted by `order`.

        Rows must be unique on `key` and `order` unless `winner` is given, in which case they are deduplicated by
        keeping the highest `winner`. If `df` is expensive to compute, pass its `sources` to count keys there instead.
        """
        hot_key_counts = _find_hot_keys(key, sources or [df])
        block_columns = {}
        hot_df = None
        if hot_key_counts:
            is_hot_key = _null_safe_isin(key, hot_key_counts)
            block_columns = {
                f"_block_{level}": block
                for level, block in enumerate(
                    blocking_strategy(max(hot_key_counts.values()))
                )
            }
            df, hot_df = df.where(~is_hot_key), df.where(is_hot_key)
            hot_df = (
                latest_per_key(hot_df, [key, *order], [winner]) if winner else hot_df
            ).withColumns(block_columns)
        return cls(
            key,
            order,
            list(block_columns),
            _deduplicate_ties(df, key, order, winner) if winner else df,
            hot_df,
        )

    def with_columns(self, **aggregates: WindowAggregate) -> Timelines:
        """Add window columns defined with `previous`, `following`, `sum_before` or `max_before`."""
        with_inputs = self.apply(
            lambda df: df.withColumns(
                {name: agg.value for name, agg in aggregates.items()}
            )
        )
        return replace(
            self,
            ordinary=_apply_window_aggregates(
                with_inputs.ordinary, self.key, [], self.order, aggregates
            ),
            crowded=self.crowded
            and _apply_window_aggregates(
                with_inputs.crowded, self.key, self.blocks, self.order, aggregates
            ),
        )

    def where(self, condition: Column) -> Timelines:
        return self.apply(lambda df: df.where(condition))

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply a transformation that treats keys independently. Aggregating non-skewed keys needs no extra shuffle."""
        return replace(
            self,
            ordinary=transform(self.ordinary),
            crowded=self.crowded and transform(self.crowded),
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary.unionByName(self.crowded.drop(*self.blocks))
            if self.crowded
            else self.ordinary
        )


def _find_hot_keys(key: str, sources: Sequence[DataFrame]) -> dict[int | None, int]:
    """Return the row count of each hot key. By definition, there are fewer hot keys than shuffle partitions."""
    conf = sources[0].sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_HOT_KEY_ROWS_SETTING, str(DEFAULT_MIN_HOT_KEY_ROWS)))
    counts_df = (
        reduce(DataFrame.union, [df.select(key) for df in sources]).groupBy(key).count()
    )
    observation = Observation()
    candidates_df = counts_df.observe(observation, F.sum("count").alias("rows")).where(
        col("count") >= min_rows
    )
    top_keys = candidates_df.orderBy(desc("count")).take(num_partitions)
    return {
        value: count
        for value, count in top_keys
        if count * num_partitions > observation.get["rows"]
    }


def _null_safe_isin(key: str, values: Collection[int | None]) -> Column:
    """Return an `isin` predicate that is never null, so every row matches either it or its negation."""
    matches_non_null = col(key).isNotNull() & col(key).isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | col(key).isNull() if None in values else matches_non_null


def _deduplicate_ties(
    df: DataFrame, key: str, order: Sequence[str], winner: str
) -> DataFrame:
    """Deduplicate like `latest_per_key`, but share the sort that the downstream windows already require."""
    sort_key = struct(*order)
    is_tied = (
        lead(sort_key)
        .over(Window.partitionBy(key).orderBy(*order, winner))
        .eqNullSafe(sort_key)
    )
    return df.withColumn("_tied", is_tied).where("NOT _tied").drop("_tied")


def _apply_window_aggregates(
    df: DataFrame,
    key: str,
    block_columns: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Replace each named column with its window aggregate, recursing over block summaries for cross-block results."""
    window = Window.partitionBy(key, *block_columns).orderBy(*order)
    in_block_df = df.withColumns(
        {name: agg.within(name, window) for name, agg in aggregates.items()}
    )
    if not block_columns:
        return in_block_df
    sort_key = struct(*order)
    block_summaries = [
        agg.whole(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name, agg in aggregates.items()
    ]
    cross_block_df = _apply_window_aggregates(
        df.groupBy(key, *block_columns).agg(*block_summaries),
        key,
        block_columns[:-1],
        block_columns[-1:],
        aggregates,
    )
    join_condition = [
        col(name).eqNullSafe(col("_beyond")[name]) for name in (key, *block_columns)
    ]
    return (
        in_block_df.join(
            cross_block_df.select(struct("*").alias("_beyond")), join_condition, "left"
        )
        .withColumns(
            {
                name: agg.both(col(name), col("_beyond")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop("_beyond")
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _order_independent(
    aggregate: Callable[[str], Column],
) -> Callable[[str, Column], Column]:
    return lambda name, sort_key: aggregate(name)
