"""Queries that run each operator with its production settings on a full table from a data directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, sha2

from kerbside.llm.decontamination import flag_contamination
from kerbside.llm.embedding_dedup import group_similar_embeddings
from kerbside.llm.language_id import fit_language_filters
from kerbside.llm.language_model import score_documents
from kerbside.llm.mixing import MixtureConfig, mixture_report, round_robin_weights
from kerbside.llm.secret_patterns import PATTERNS
from kerbside.llm.secret_scan import scan_secrets
from kerbside.llm.secret_training import fit_secret_tagger
from kerbside.llm.sharding import assign_shards, write_shards
from kerbside.llm.simhash import simhash_groups
from kerbside.llm.spans import count_spans_of_kind, format_spans
from kerbside.llm.tables import in_fold, read_table
from kerbside.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from kerbside.workspace import open_store

MIXTURE = MixtureConfig(round_robin_weights([1, 2, 3]), budget=1.0, max_rate=3.0)

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document's benchmark contamination, with the matched items and the number of overlapping words."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards in `<store_dir>/shards` and read back each document's shard assignment."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    stored = write_shards(sharded, (open_store(spark, store_dir) / "shards").path)
    return stored.select("doc_id", "shard", "slot", "source", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a bigram model trained on 80% of the documents."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(1, 5)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    return mixture_report(read_table(spark, data_dir, "documents"), MIXTURE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's best-matching URL rule and whether the page is allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of the secrets in each document, without exposing their values."""
    documents = read_table(spark, data_dir, "documents")
    return _summarise_findings(
        scan_secrets(documents, fit_secret_tagger(documents)), PATTERNS
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether deduplication keeps it."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = fit_language_filters(documents.where(~held_out)).identify("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def _summarise_findings(
    scan_results: DataFrame, pattern_kinds: Collection[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the regex-matched spans, along with all spans.

    The counts and digest exclude the tagger's spans, so they are stable across retraining.
    """
    pattern_spans = F.filter("spans", lambda span: span["kind"].isin(*pattern_kinds))
    return scan_results.select(
        "doc_id",
        *[
            count_spans_of_kind("spans", kind).alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
