"""Benchmark contamination detection in training documents using spaced seeds.

A document overlaps a benchmark item if they share a window of words, allowing for a few substitutions. A spaced
seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions. The masks guarantee
that at least one seed matches in every such window, wherever the substitutions occur. Documents and items are
joined on the seed, and each candidate match is verified against the context words stored with the seed.

A fixed-size bitmap filter drops document seeds absent from the benchmark, so only candidate matches are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    reverse,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    zip_with,
)

from kerbside.llm.arrays import chain_hash, lengths_to_row_indices, to_list_array
from kerbside.llm.tables import row_key, unique_column_name
from kerbside.llm.words import hash_strings, rebatch_by_text_size, split_by_char_class
from kerbside.operators.joins import lookup
from kerbside.workspace import materialize

# The filter uses 256 bits per benchmark seed, capped at 8 MiB. The cap only lets more false positives reach the join.
MAX_FILTER_WORDS = 2**20
_FILTER_WORDS_PER_SEED = 4

# Matching ignores case and punctuation, since a passage that differs only in those is still a copy.
_WORD_CHARACTERS = r"\pL\pM\pN"

_PADDING_HASH = 0


@dataclass(frozen=True)
class SpacedSeedConfig:
    """Overlap criteria and equal-length seed masks, validated to detect every overlap."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self) -> None:
        if any(
            len(mask) != self.span or mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError("Masks must be equally long, and begin and end with a 1.")
        if not 0 <= self.reach < 64 - self.window:
            raise ValueError(
                "A window must hold a mask, and all windows around a seed must fit into 63 words."
            )
        shifted_seeds = [
            {shift + pos for pos in positions}
            for positions in self.ones
            for shift in range(self.reach + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in shifted_seeds):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """The maximum offset of a seed within a window, in words."""
        return self.window - self.span

    @property
    def ones(self) -> list[list[int]]:
        return [
            [pos for pos, digit in enumerate(mask) if digit == "1"]
            for mask in self.masks
        ]


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    design: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, overlapping `item_ids` and `overlap_words` count.

    `benchmark` must have `item_id` and `text` columns. An item with fewer words than the required number of matches
    counts only if it appears in full. Items shorter than a mask are indistinguishable from common phrases and never
    match, nor do null or empty texts. An item with a null ID flags the document but is omitted from `item_ids`.
    Benchmark items are deduplicated, and duplicate documents get the same result.
    """
    overlaps = find_benchmark_overlaps(documents, benchmark, design)
    return lookup(
        documents.select("doc_id", row_key().alias("row")), overlaps, "row", "left"
    ).select(
        "doc_id",
        col("overlap_words").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("overlap_words", lit(0)).alias("overlap_words"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    design: SpacedSeedConfig = SpacedSeedConfig(),
) -> DataFrame:
    """Drop the rows that `flag_contamination` flags, preserving all columns and any duplicates among the rest."""
    join_key = unique_column_name(documents, "row")
    contaminated_keys = find_benchmark_overlaps(documents, benchmark, design).select(
        col("row").alias(join_key)
    )
    return lookup(
        documents.withColumn(join_key, row_key()),
        contaminated_keys,
        join_key,
        "left_anti",
    ).drop(join_key)


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, design: SpacedSeedConfig
) -> DataFrame:
    """Return the `row` key, `item_ids` and number of matching words in overlaps for each contaminated document."""
    items = benchmark.select(col("item_id").alias("owner"), "text").distinct()
    benchmark_seeds = materialize(
        _extract_seeds(items, design).toDF(
            "item_id", "seed", "item_place", "item_words", "item"
        ),
        "seeds",
    )
    document_seeds = _extract_seeds(
        documents.select(row_key().alias("owner"), "text"),
        design,
        _build_seed_filter(benchmark_seeds),
    )
    candidates = lookup(document_seeds, benchmark_seeds, "seed", "inner")
    overlaps = (
        candidates.withColumn("equal", _word_match_mask())
        .withColumn("matched", _overlap_mask(col("equal"), design))
        .where("matched != 0")
        .select(
            col("owner").alias("row"),
            "item_id",
            explode(_matched_positions(design)).alias("place"),
        )
        .groupBy("row")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            count_distinct("place").alias("overlap_words"),
        )
    )
    return materialize(overlaps, "overlaps")


def _extract_seeds(
    texts: DataFrame, design: SpacedSeedConfig, seed_filter: np.ndarray | None = None
) -> DataFrame:
    """Return one row per `seed` that passes the optional filter.

    Each row has the source text's key (`owner`) and word count (`words`), the seed's position (`place`), and the
    hashes of the surrounding words (`context`).
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, seed bigint, place bigint, words bigint, context array<bigint>"
    return texts.mapInArrow(partial(_hash_seeds, design, seed_filter), schema)


def _hash_seeds(
    design: SpacedSeedConfig,
    seed_filter: np.ndarray | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-design.reach, design.window)
    for batch in rebatch_by_text_size(batches):
        words = split_by_char_class(batch["text"], _WORD_CHARACTERS)
        hashes, row_indices = hash_strings(words.vocabulary)[
            words.codes
        ], lengths_to_row_indices(words.lengths)
        num_seeds = max(len(hashes) - design.span + 1, 0)
        for mask_positions in design.ones:
            seeds = reduce(
                chain_hash, (hashes[pos : pos + num_seeds] for pos in mask_positions)
            )
            is_candidate = row_indices[:num_seeds] == row_indices[design.span - 1 :]
            if seed_filter is not None:
                is_candidate &= (
                    seed_filter[(seeds >> 6) % len(seed_filter)] >> (seeds & 63)
                ) & 1 == 1
            starts = np.flatnonzero(is_candidate)
            rows = row_indices[starts]
            context_indices = starts[:, None] + context_offsets
            in_bounds = (context_indices >= words.offsets[rows, None]) & (
                context_indices < words.offsets[rows + 1, None]
            )
            context = to_list_array(
                np.where(
                    in_bounds,
                    hashes.view(np.int64).take(context_indices, mode="clip"),
                    _PADDING_HASH,
                )
            )
            columns = (
                seeds[starts].view(np.int64),
                starts - words.offsets[rows],
                words.lengths[rows],
                context,
            )
            yield pa.record_batch(
                [batch["owner"].take(rows), *columns],
                ["owner", "seed", "place", "words", "context"],
            )


def _build_seed_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    """Build a bitmap of 64-bit words with one bit set per benchmark seed."""
    size = min(benchmark_seeds.count() * _FILTER_WORDS_PER_SEED + 1, MAX_FILTER_WORDS)
    bitmap_df = benchmark_seeds.groupBy(shiftrightunsigned("seed", 6) % size).agg(
        expr("bit_or(shiftleft(1L, int(seed & 63)))")
    )
    indices, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    seed_filter = np.zeros(size, np.uint64)
    seed_filter[indices] = bits.view(np.uint64)
    return seed_filter


def _word_match_mask() -> Column:
    """Return a bitmask with bit `i` set if the document and item have the same word at context position `i`."""
    matches = zip_with(
        "context",
        "item",
        lambda doc_word, item_word: (doc_word == item_word)
        & (doc_word != _PADDING_HASH),
    )
    return aggregate(
        reverse(matches),
        lit(0).cast("bigint"),
        lambda acc, is_match: acc * 2 + is_match.cast("bigint"),
    )


def _overlap_mask(match_mask: Column, design: SpacedSeedConfig) -> Column:
    """Keep only the match bits that fall within a window with enough matching words."""
    min_matches = least(lit(design.window - design.substitutions), "item_words")
    windows = [
        match_mask.bitwiseAND((2**design.window - 1) << shift)
        for shift in range(design.reach + 1)
    ]
    verified = [
        when(bit_count(bits) >= min_matches, bits).otherwise(0) for bits in windows
    ]
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), verified)


def _matched_positions(design: SpacedSeedConfig) -> Column:
    set_bits = F.filter(
        lit(list(range(design.reach + design.window))),
        lambda bit: bit_get("matched", bit) == 1,
    )
    return transform(set_bits, lambda bit: col("place") - design.reach + bit)
