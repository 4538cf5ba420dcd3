from collections import Counter

import pytest
from pyspark.sql.functions import col, sha2, spark_partition_id

from kerbside.operators import joins
from kerbside.operators.joins import KeySet, prefilter_by_keys, lookup, sparse_lookup
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2900 THEN id div 100 END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(25).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffle_lookup_matches_plain_join(skewed, names, nothing_broadcast, how):
    assert collect_sorted_rows(
        lookup(skewed, names, "key", how)
    ) == collect_sorted_rows(skewed.join(names, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("filter_words", [1, joins._FILTER_WORDS])
def test_sparse_lookup_matches_plain_join(
    skewed, names, nothing_broadcast, monkeypatch, how, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    int_key_df = names.withColumn("key", col("key").cast("int"))
    assert collect_sorted_rows(
        sparse_lookup(skewed, int_key_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(names, "key", how))


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 * 2**20])
def test_prefilter_by_keys_is_exact_for_small_table(
    skewed, names, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    filtered_df = prefilter_by_keys(skewed, names.union(names), ["key"])
    assert collect_sorted_rows(
        filtered_df.select(*skewed.columns)
    ) == collect_sorted_rows(skewed.where("key < 25"))


def test_lookup_broadcasts_only_within_threshold(skewed, names, configure):
    assert "BroadcastExchange" in get_query_plan(lookup(skewed, names, "key", "left"))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "BroadcastExchange" not in get_query_plan(
        lookup(skewed, names, "key", "left")
    )


def test_hot_key_is_split_across_tasks_when_lookup_table_is_aggregated(
    skewed, nothing_broadcast, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 500)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 500)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    df = skewed.withColumn("load", sha2(col("id").cast("string"), 512)).repartition(
        20, "load"
    )
    joined_df = lookup(df, skewed.groupBy("key").count(), "key", "inner").withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(Counter(row.task for row in joined_df.collect() if row.key == 0).values())
        < 250
    )


def test_join_keys_may_differ_in_integer_width_and_nullability(
    spark, nothing_broadcast
):
    df = spark.range(3).selectExpr("named_struct('id', id) AS key")
    lookup_df = spark.range(3).selectExpr(
        "named_struct('id', int(nullif(id, 0))) AS key"
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", "left_semi").select("key.id")
    ) == [(1,), (2,)]


def test_large_lookup_table_is_not_replicated(skewed, names, nothing_broadcast):
    assert "Generate" not in get_query_plan(lookup(skewed, names, "key", "left"))


def test_key_set_filters_rows_and_pushes_down_key_range(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "rows"))
    keys = KeySet(spark.sql("VALUES (12L), (12L), (15L), (NULL) AS wanted(key)"), "key")
    filtered_df = keys.restrict(spark.read.parquet(str(tmp_path / "rows")))
    assert "GreaterThanOrEqual(key,12), LessThanOrEqual(key,15)" in get_query_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df.groupBy("key").count()) == [
        (12, 100),
        (15, 100),
    ]


def test_empty_key_set_skips_scan(skewed):
    filtered_df = KeySet(skewed.where("key < 0"), "key").restrict(skewed)
    assert "Range" not in get_query_plan(filtered_df)


def test_key_set_too_large_to_broadcast_prefilters_before_shuffle(
    skewed, names, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    even_keys_df = names.where("key % 2 = 0")
    filtered_df = KeySet(even_keys_df, "key").restrict(skewed)
    assert "bit_or" in get_query_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        skewed.join(even_keys_df, "key", "left_semi")
    )
