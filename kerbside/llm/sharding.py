"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards take turns claiming
their next free slot. Slot counts differ by at most one between shards, and adding or removing a shard reassigns few
of the other shards' slots. The table is broadcast, so assigning a document takes one hash and one lookup, with no
shuffle.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    split,
    xxhash64,
)

from kerbside.llm.tables import unique_column_name

SHARDS = range(64)
TABLE_SIZE = 65_537

# Caps the size of the broadcast table, regardless of corpus size.
MAX_TABLE_SIZE = 2**20


def assign_shards(
    documents: DataFrame,
    shards: Iterable[int] = SHARDS,
    *,
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the `slot` that each row's `key` hashes to, and the `shard` that owns the slot.

    The assignment depends only on the key, so it is stable as the corpus grows. Rows with equal keys, including null
    keys, go to the same shard. All rows are kept regardless of their text, and existing `slot` or `shard` columns
    are replaced.
    """
    join_key = unique_column_name(documents, "table_slot")
    lookup_table = _slot_table_to_df(
        documents.sparkSession, build_maglev_table(shards, table_size)
    ).toDF(join_key, "shard")
    slot = pmod(xxhash64(key), lit(table_size)).cast("int")
    with_slots = documents.drop("slot", "shard").withColumns(
        {"slot": slot, join_key: slot}
    )
    return with_slots.join(broadcast(lookup_table), join_key).drop(join_key)


def repartition_by_shard(sharded: DataFrame) -> DataFrame:
    """Range-partition and sort rows by shard and slot, which interleaves the sources within each shard.

    The ranges are balanced, so a large shard spans several tasks and the file count is only slightly above the task
    count. A slot skewed by a hot key is split by input partition ID.
    """
    return sharded.repartitionByRange(
        "shard", "slot", spark_partition_id()
    ).sortWithinPartitions("shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write sharded rows as Parquet to `<path>/shard=<n>/` and read them back. `path` must not already exist."""
    repartition_by_shard(sharded).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def build_maglev_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the lookup table that maps each slot to its shard."""
    permutations = {shard: _slot_permutation(shard, size) for shard in sorted(shards)}
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table's size must be a prime up to {MAX_TABLE_SIZE}, not {size}."
        )
    if not 0 < len(permutations) <= size:
        raise ValueError(
            f"A table of {size} slots serves 1 to {size} shards, not {len(permutations)}."
        )
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(permutations), size):
        shard_by_slot[
            next(slot for slot in permutations[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield all slots in the shard's preference order. Because `size` is prime, any stride visits every slot."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = digest % size
    stride = digest // size % (size - 1) + 1
    for step in range(size):
        yield (offset + step * stride) % size


def _slot_table_to_df(spark: SparkSession, shard_by_slot: list[int]) -> DataFrame:
    """Build the lookup table DataFrame from a single literal, so executors need no Python worker to read it."""
    return spark.range(1).select(
        posexplode(
            split(lit(",".join(map(str, shard_by_slot))), ",").cast("array<int>")
        )
    )
