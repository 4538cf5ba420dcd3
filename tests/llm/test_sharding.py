from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbside.llm.queries import shard_placement
from kerbside.llm.sharding import (
    assign_shards,
    build_maglev_table,
    repartition_by_shard,
    write_shards,
)
from tests.llm.corpus import assert_native_plan
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_query_plan


def test_slots_are_balanced_across_shards():
    assert (
        sorted(Counter(build_maglev_table(range(10), 1009)).values())
        == [100] + [101] * 9
    )


def test_removing_a_shard_remaps_few_slots_of_other_shards():
    before = build_maglev_table(range(20))
    after = build_maglev_table(set(range(20)) - {7})
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [(3, 100), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_table_size_or_shard_count(shards, size):
    with pytest.raises(ValueError):
        build_maglev_table(range(shards), size)


def test_assigns_rows_evenly_by_slot_without_shuffle(spark, nothing_broadcast):
    sharded_df = assign_shards(spark.range(20_000).toDF("doc_id"), range(8))
    slot_to_shard = build_maglev_table(range(8))
    rows = sharded_df.collect()
    assert len(rows) == 20_000 and all(
        row.shard == slot_to_shard[row.slot] for row in rows
    )
    assert all(
        2300 < size < 2700 for size in Counter(row.shard for row in rows).values()
    )
    assert "hashpartitioning" not in get_query_plan(sharded_df)
    assert_native_plan(sharded_df)


def test_skewed_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned_df = repartition_by_shard(
        assign_shards(
            spark.range(0, 6000, 1, 20).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
        )
    )
    partition_sizes = Counter(
        row.task
        for row in repartitioned_df.withColumn("task", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 1000


def test_edge_case_rows_round_trip_through_shards(odd, tmp_path):
    sharded_df = assign_shards(odd.withColumns({"shard": odd.text, "slot": odd.text}))
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df.drop("slot", "shard")) == collect_sorted_rows(
        odd
    )
    assert written_df.where("doc_id = 6").select("shard").distinct().count() == 1
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row.shard}" for row in written_df.collect()
    }


def test_empty_table_has_no_shards(empty, tmp_path):
    assert (
        write_shards(assign_shards(empty), str(tmp_path / "shards"))
        .select("doc_id", "shard")
        .isEmpty()
    )


def test_each_sample_document_is_assigned_to_exactly_one_shard(spark, sample_dir):
    assert sorted(
        row.doc_id for row in shard_placement(spark, sample_dir).collect()
    ) == list(range(1000))
