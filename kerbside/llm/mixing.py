"""Resample a corpus so that its sources match target mixture weights.

Each source gets a target word count, and its sampling rate is that target divided by its size. A document is
emitted floor(rate) times, plus once more if its normalised hash is below the fractional part of the rate. Texts are
never shuffled unless there are too many sources to broadcast their rates, and sampling is deterministic across runs.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbside.llm.tables import unique_column_name
from kerbside.operators.joins import lookup
from kerbside.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANDOM_BITS = 53


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Callable[[], Column]:
    """Return a weight function that looks up each source in `weights`, falling back to `default_weight`."""

    def weight_expr() -> Column:
        cases = [
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return coalesce(*cases, lit(default_weight))

    return weight_expr


def round_robin_weights(weights: Sequence[float]) -> Callable[[], Column]:
    """Return a weight function that cycles through `weights` over the sources in code point order, nulls last."""

    def weight_expr() -> Column:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return lit([float(value) for value in weights])[source_index % len(weights)]

    return weight_expr


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for mixing sources.

    The total target is `budget` times the corpus word count, split across sources in proportion to `weight`, which
    is evaluated on one row per source. Sampling rates are capped at `max_rate`, and a capped source's shortfall is
    redistributed to the other sources by weight.

    Sampling variance can leave a source with few or very long documents far from its target, so each source uses
    the seed in `seeds` that gets closest. With a single seed, documents are sampled independently.
    """

    weight: Callable[[], Column]
    budget: float = 1.0
    max_rate: float = 3.0
    seeds: Sequence[int] = range(16)

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_rate <= 0 or not self.seeds:
            raise ValueError(
                "A mixture needs a budget of at least 0, a positive max_rate and a seed."
            )


def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the resampled corpus, with one row per sampled copy of a document and its columns unchanged.

    A null source is treated as a source of its own. Sources with no words or no positive weight are dropped; in all
    other sources, null and empty texts are sampled normally. Duplicate rows each count towards the source size and
    get the same number of copies.
    """
    return _resample_rows(
        documents,
        _build_sampling_plans(_document_sizes(documents), config),
        _document_hash(),
    )


def mixture_report(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Report how `mix_sources` samples each document, including the documents it drops.

    The columns are `doc_id`, `size` (word count), the source's `source_size` and `target`, `taken` (words sampled),
    `copies`, `source` and `rate`. Duplicate rows are reported separately.
    """
    document_sizes = _document_sizes(documents)
    plans = _build_sampling_plans(document_sizes, config)
    sampled = _resample_rows(document_sizes, plans, col("hash")).withColumn(
        "copies", lit(1)
    )
    copy_counts = (
        sampled.unionByName(document_sizes.withColumn("copies", lit(0)))
        .groupBy(*document_sizes.columns)
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return _join_sampling_plan(copy_counts, plans, "plan").select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        sampled_words,
        "copies",
        "source",
        "plan.rate",
    )


def compute_sampling_rates(
    document_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Compute each source's `source_size`, `weight`, `target` and `rate` from rows with `source` and `size`."""
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.withColumn("weight", greatest(config.weight(), lit(0.0))),
        "sources",
    )
    max_words = col("source_size") * float(config.max_rate)
    target = least(
        max_words,
        col("weight") * _solve_words_per_weight(sources, max_words, config.budget),
    )
    return sources.withColumns(
        {
            "target": target,
            "rate": coalesce(try_divide(target, "source_size"), lit(0.0)),
        }
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, budget: float
) -> float:
    """Find the target words per unit of weight by water-filling.

    The budget left over by capped sources is redistributed until no further source reaches its cap.
    """
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        estimate = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if estimate is None or estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _document_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's word count and hash, without its text.

    The `row` column distinguishes duplicate rows and does not affect sampling.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        documents.select(
            row_id, "doc_id", "source", size, _document_hash().alias("hash")
        ),
        "sizes",
    )


def _build_sampling_plans(
    document_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each source's sampling rate, with the `seed` whose sample is closest to the target word count."""
    rates = compute_sampling_rates(document_sizes, config)

    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            col("size") * _copy_count(col("hash"), col("rate"), lit(seed))
        )
        return struct(
            F.abs(sampled_words - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(evaluate_seed, config.seeds)))["seed"].alias(
        "seed"
    )
    sizes_with_rates = _join_sampling_plan(document_sizes, rates, "plan").select(
        "plan.*", "size", "hash"
    )
    return materialize(
        sizes_with_rates.groupBy(*rates.columns).agg(best_seed).hint("rebalance"),
        "plans",
    )


def _copy_count(document_hash: Column, rate: Column, seed: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(document_hash, seed.cast("bigint")), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)
    return floor(rate).cast("int") + (uniform < rate % 1).cast("int")


def _resample_rows(df: DataFrame, plans: DataFrame, document_hash: Column) -> DataFrame:
    plan_col = unique_column_name(df, "plan")
    copies = _copy_count(document_hash, col(plan_col)["rate"], col(plan_col)["seed"])
    return (
        _join_sampling_plan(df, plans, plan_col)
        .withColumn(plan_col, explode(array_repeat(lit(0), copies)))
        .drop(plan_col)
    )


def _join_sampling_plan(df: DataFrame, plans: DataFrame, plan_col: str) -> DataFrame:
    """Join each row to its source's plan, added as the struct column `plan_col`.

    The join key is wrapped in a struct to make the join null-safe.
    """
    join_key = unique_column_name(df, "source_key")
    keyed_plans = plans.select(
        struct("source").alias(join_key), struct("*").alias(plan_col)
    )
    return lookup(
        df.withColumn(join_key, struct("source")), keyed_plans, join_key, "inner"
    ).drop(join_key)
