"""Skew-tolerant joins against lookup tables that have few rows per key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from kerbside.workspace import materialize

_BYTES_PER_KEY = 16
_ROUTE_COLUMN = "_kerbside_route"

# Maximum number of 64-bit words in a blocked Bloom filter. Each key sets a few bits in a single word.
_FILTER_WORDS = 2**18
_BITS_PER_KEY = 4
_WORD, _BITS = "_kerbside_word", "_kerbside_bits"


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a table with few rows per key; `how` is inner, left, left_semi or left_anti.

    The table is broadcast if its size is within `spark.sql.autoBroadcastJoinThreshold`. Larger tables use
    a shuffle join, structured so that adaptive query execution can split skewed partitions.
    """
    return _join_by_size(
        rows,
        table,
        estimated_bytes(table),
        [on] if isinstance(on, str) else list(on),
        how,
    )


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `lookup` against a materialized table that few of the rows match; `how` is inner or left.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast and only passing rows are shuffled.
    """
    if _can_broadcast(rows, estimated_bytes(table)):
        return lookup(rows, table, keys, how)
    candidates, unmatched = _split_by_bloom_filter(rows, table, keys)
    joined = lookup(candidates, table, keys, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows that have a match in a materialized table, without shuffling them.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast, so false positives are possible.
    """
    if _can_broadcast(rows, estimated_bytes(table)):
        return lookup(rows, table, keys, "left_semi")
    return _split_by_bloom_filter(rows, table, keys)[0]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for materialized tables but too high for join results."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class KeySet:
    """The distinct values of one id column, materialized once and used to filter large tables.

    The optimizer cannot tell that a minute's worth of changes is small. Counting the keys allows a broadcast
    join, and their minimum and maximum let a scan skip the files and row groups of older ids.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        observation = Observation()
        metrics = {"count": count(key), "least": F.min(key), "greatest": F.max(key)}
        values = rows.select(key).dropna().distinct()
        self._values = materialize(
            values.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            ),
            "keys",
        )
        self._count, self._least, self._greatest = map(observation.get.get, metrics)

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. An empty set skips the scan entirely.

        If the set is too large to broadcast, a Bloom filter drops most non-matching rows before the shuffle,
        unless broadcast joins are disabled for the session.
        """
        if not self._count:
            return rows.where(lit(False))
        in_range = rows.where(col(self._key).between(self._least, self._greatest))
        set_bytes = self._count * _BYTES_PER_KEY
        if _can_broadcast(rows, 0) and not _can_broadcast(rows, set_bytes):
            in_range, _ = _split_by_bloom_filter(in_range, self._values, [self._key])
        return _join_by_size(
            in_range, self._values, set_bytes, [self._key], "left_semi"
        )


def _join_by_size(
    rows: DataFrame, table: DataFrame, table_bytes: int, keys: list[str], how: str
) -> DataFrame:
    if _can_broadcast(rows, table_bytes):
        return rows.join(broadcast(table), keys, how)
    # Spark splits a skewed partition only if no aggregate or window shares the join's shuffles. Adding the
    # key hash as an extra join key forces dedicated shuffles without changing the result.
    key_hash = F.hash(*_cast_join_keys(rows, keys))
    return (
        rows.withColumn(_ROUTE_COLUMN, key_hash)
        .join(table.withColumn(_ROUTE_COLUMN, key_hash), [*keys, _ROUTE_COLUMN], how)
        .drop(_ROUTE_COLUMN)
    )


def _split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into possible matches and definite non-matches, using a Bloom filter of the table's keys."""
    key_hash = xxhash64(*_cast_join_keys(rows, keys))
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 32) % _FILTER_WORDS
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bit_mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = table.groupBy(word_index.alias(_WORD)).agg(
        bit_or(bit_mask).alias(_BITS)
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
    might_match = col(_BITS).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.where(might_match).drop(_WORD, _BITS), probed.where(
        ~might_match
    ).drop(_WORD, _BITS)


def _can_broadcast(rows: DataFrame, table_bytes: int) -> bool:
    return (
        table_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _cast_join_keys(rows: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys]
