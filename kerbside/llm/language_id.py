"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and are stored with
one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain it.
A text is assigned the language with the most hits, after correcting for expected false positives.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)

from kerbside.llm.arrays import chain_hash, lengths_to_row_indices, row_sums
from kerbside.llm.words import make_text_udf, rebatch_by_text_size, split_by_char_class
from kerbside.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# An n-gram is characteristic of a language if it meets two thresholds: its frequency within the language, which caps
# each filter at 200,000 n-grams, and its frequency relative to the language where it is most common.
# This stops quotations and mislabelled rows from saturating the filters, regardless of corpus size.
MIN_NGRAM_FREQUENCY = 5e-6
MIN_RELATIVE_FREQUENCY = 0.2

# Text in a language not seen in training scores below this threshold against every filter.
MIN_SCORE = 0.2

# The filters use 2 MiB per eight languages, so at most 128 MiB is sent to the executors.
SLOT_BITS = 21
MAX_LANGUAGES = 512

_NUM_SLOTS = 2**SLOT_BITS
_HASH_SHIFTS = (0, SLOT_BITS, 2 * SLOT_BITS)
_WORD_CHARACTERS = r"\pL\pM"


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced filters where bit `i` of each `slots` row maps to `languages[i]`, ordered by most training text."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score`, the estimated fraction of n-grams in that language's filter.

        Null texts and texts without letters get `und` with score 0, as do all texts if no languages were fitted.
        Ties are broken in favour of the language with more training text, then alphabetically.
        """
        return make_text_udf(self._identify, "lang_pred string, score double")(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = split_by_char_class(texts, _WORD_CHARACTERS)
        word_ids, ngram_hashes = _hash_char_ngrams(words.vocabulary)
        masks = np.bitwise_and.reduce(
            [self.slots[(ngram_hashes >> shift) % _NUM_SLOTS] for shift in _HASH_SHIFTS]
        )

        def count_per_document(weights: np.ndarray | None) -> np.ndarray:
            return row_sums(
                np.bincount(word_ids, weights, len(words.vocabulary))[words.codes],
                words.offsets,
            )

        ngram_counts = np.maximum(count_per_document(None), 1)
        language_scores = np.full((len(texts), len(self.languages) + 1), -np.inf)
        for index, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_document((masks[:, index // 8] >> index % 8) & 1)
            language_scores[:, index] = (hits / ngram_counts - fp_rate) / (1 - fp_rate)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.where(
            has_letter, language_scores.argmax(axis=1), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        scores = language_scores[np.arange(len(texts)), best_indices].clip(0, 1)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_filters(documents: DataFrame) -> LanguageBloomFilters:
    """Fit the filters on the full `text` of every row with a non-null `lang`. Rows are not deduplicated."""
    labelled = documents.where(col("lang").isNotNull()).select("lang", "text")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        "grams",
    )
    totals_df = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    totals = dict(totals_df.take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} different values.")

    filters = _build_bloom_filters(counts, totals)
    slots = np.zeros((_NUM_SLOTS, -(-len(totals) // 8)), np.uint8)
    for index, bitmap in enumerate(filters):
        slots[:, index // 8] |= (
            np.unpackbits(bitmap.view(np.uint8), bitorder="little") << index % 8
        )
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / _NUM_SLOTS
    return LanguageBloomFilters(list(totals), slots, fill_ratios ** len(_HASH_SHIFTS))


def filter_by_language(
    documents: DataFrame,
    filters: LanguageBloomFilters,
    *,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents identified as one of `languages` (default: any fitted language), preserving all columns.

    Null texts and texts without letters are dropped. If no languages were fitted or requested, all others are kept.
    """
    if not filters.languages and languages is None:
        return documents.where(col("text").rlike(r"\p{L}"))
    prediction = filters.identify("text")
    is_allowed = (
        prediction["lang_pred"] != UNDETERMINED
        if languages is None
        else prediction["lang_pred"].isin(*languages)
    )
    return documents.where(is_allowed & (prediction["score"] >= min_score))


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each character n-gram (n >= 2), padding words with a space on both sides."""
    padded = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    word_ids = lengths_to_row_indices(pc.utf8_length(padded).to_numpy())
    hashes = code_points.astype(np.uint64)
    ngram_word_ids, ngram_hashes = [], []
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = chain_hash(hashes[:-1], code_points[offset:])
        within_word = word_ids[:-offset] == word_ids[offset:]
        ngram_word_ids.append(word_ids[offset:][within_word])
        ngram_hashes.append(hashes[within_word])
    return np.concatenate(ngram_word_ids), np.concatenate(ngram_hashes)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        for language in batch["lang"].unique():
            words = split_by_char_class(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                _WORD_CHARACTERS,
            )
            word_ids, ngram_hashes = _hash_char_ngrams(words.vocabulary)
            codes, unique_hashes = pd.factorize(ngram_hashes.view(np.int64))
            counts = np.bincount(
                codes,
                np.bincount(words.codes, minlength=len(words.vocabulary))[word_ids],
            )
            nonzero = counts > 0
            columns = [
                pa.repeat(language, int(nonzero.sum())),
                unique_hashes[nonzero],
                counts[nonzero].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["lang", "gram", "count"])


def _build_bloom_filters(counts: DataFrame, totals: dict[str, int]) -> np.ndarray:
    """Build each language's Bloom filter as a row of 64-bit words. Only these words are collected to the driver."""
    filters = np.zeros((len(totals), _NUM_SLOTS // 64), np.uint64)
    if not totals:
        return filters
    language_index = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
    frequency = col("share")
    slots = [
        shiftrightunsigned("gram", shift).bitwiseAND(_NUM_SLOTS - 1)
        for shift in _HASH_SHIFTS
    ]
    bitmap_df = (
        counts.withColumn("language", language_index)
        .withColumn(
            "share",
            col("count")
            / lit([float(total) for total in totals.values()])[col("language")],
        )
        .withColumn("greatest", F.max(frequency).over(Window.partitionBy("gram")))
        .where(
            (frequency >= MIN_NGRAM_FREQUENCY)
            & (frequency >= col("greatest") * MIN_RELATIVE_FREQUENCY)
        )
        .select("language", explode(array(*slots)).alias("slot"))
        .groupBy("language", expr("slot div 64"))
        .agg(bit_or(expr("shiftleft(1L, int(slot % 64))")))
    )
    rows, columns, bits = (column.to_numpy() for column in bitmap_df.toArrow().columns)
    filters[rows, columns] = bits.view(np.uint64)
    return filters
