"""Pipeline that turns raw documents into sharded training data using the `kerbside.llm` operators.

Each stage takes the full output of the previous stage and fits any state it needs on that input alone. All stages
but the last preserve the input schema, including extra columns. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.decontamination import decontaminate
from kerbside.llm.language_id import fit_language_filters, filter_by_language
from kerbside.llm.mixing import mix_sources
from kerbside.llm.queries import MIXTURE
from kerbside.llm.sharding import assign_shards, repartition_by_shard
from kerbside.llm.simhash import drop_near_duplicates
from kerbside.llm.tables import read_table
from kerbside.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the input's `lang` column.

    Language is detected from the text, so a document with a null or incorrect `lang` can still be kept.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, the one with the lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the `benchmark` table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source, including null, toward its target weight. Copies keep their id."""
    return mix_sources(docs, MIXTURE)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `slot` and `shard` columns and repartition by shard. Rows with equal or null ids share a shard."""
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlaps),
    ("source_mixing", mix_to_target_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
