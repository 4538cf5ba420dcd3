"""Near-duplicate document detection with SimHash, using deletion-variant signatures as join keys.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, at least one segment differs
by at most one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. An equi-join on
these signatures has no false negatives, and its keys are twice as long as those of an exact-segment index.

Fingerprints are deduplicated before the join. Skewed signatures are salted into cells, and pairs of cells are
compared in separate tasks. Each task emits one row per matched fingerprint instead of one per matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from kerbside.llm.tables import row_key, unique_column_name
from kerbside.llm.words import hash_strings, make_text_udf, split_words
from kerbside.operators.components import (
    connected_components,
    local_connected_components,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import top_per_key
from kerbside.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# Target number of fingerprints per cell (a salted bucket of one signature).
CELL_SIZE = 512

_SAMPLES_PER_CELL = 16
_FINGERPRINTS_PER_TASK = 2**15
_PAIRS_PER_BATCH = 2**20
_SHINGLES_PER_BATCH = 2**17

# Bit flags recording which values a cell's fingerprints have at the wildcard position.
_ZERO, _ONE, _BOTH = 1, 2, 3


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows share a component.
    Rows with a null id are matched too, and `component_id` is null only if every id in the component is null.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one document per `simhash_groups` group, with its columns unchanged.

    The row with the minimum id is kept, with null ids ordered last. Ties are broken by a hash of the text;
    among rows with the same id and text, an arbitrary one is kept.
    """
    key = unique_column_name(documents, "row")
    canonical_keys = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .select(col("first").alias(key))
        .distinct()
    )
    # Identical key types let the join reuse the deduplication shuffle, so texts are shuffled only once.
    keyed = documents.select(
        row_key().cast(canonical_keys.schema[key].dataType).alias(key),
        struct("*").alias("document"),
    )
    return (
        top_per_key(keyed, [key], [lit(0)], 1)
        .join(canonical_keys, key, "left_semi")
        .select("document.*")
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the text's shingle hashes; ties give 0.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Build (`node`, `other`) edges with the same connectivity as all `fingerprint` pairs within `max_distance`."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    distinct = materialize(fingerprints.select("fingerprint").distinct(), "distinct")
    cells = materialize(
        _build_candidate_cells(distinct, max_distance, cell_size), "cells"
    )
    left, right = (
        cells.toDF("signature", f"{side}_cell", f"{side}_bits", side)
        for side in ("left", "right")
    )
    cell_pairs = left.join(right, "signature").where(
        f"left_cell <= right_cell AND left_bits | right_bits = {_BOTH}"
    )
    candidates = cell_pairs.repartition("signature", "left_cell", "right_cell").select(
        "left", "right"
    )
    return materialize(
        candidates.mapInArrow(
            partial(_verify_candidates, max_distance), "node bigint, other bigint"
        ),
        "links",
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`row`), its `fingerprint`, and the key of its group's canonical row (`first`)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(row_key().alias("row"), fingerprint), "fingerprints"
    )
    roots = connected_components(build_similarity_edges(fingerprints, max_distance))
    with_roots = lookup(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    canonical_key = F.min(struct(isnull("row.doc_id"), "row"))["row"]
    return lookup(
        with_roots,
        with_roots.groupBy("root").agg(canonical_key.alias("first")),
        "root",
        "inner",
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    shingle_counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        positions = [starts[batch_slice] + shift for shift in range(shingle_words)]
        codes = [
            pa.array(
                words.codes.take(pos, mode="clip"), mask=pos >= text_ends[batch_slice]
            )
            for pos in positions
        ]
        shingles = pc.binary_join_element_wise(
            *map(words.vocabulary.take, codes), " ", null_handling="skip"
        )
        hashes[batch_slice] = hash_strings(shingles)
    offsets = lengths_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = row_sums((hashes.view(np.int64) >> bit) & 1, offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return pa.array(fingerprints)


def _build_candidate_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Collect the `members` of each `signature` that can produce a match into numbered cells of bounded size.

    The number of cells for a skewed signature is estimated from a sample. It does not affect which matches are found.
    """
    sample_modulus = max(cell_size // _SAMPLES_PER_CELL, 1)
    sample = fingerprints.where(F.hash("fingerprint") % sample_modulus == 0)
    num_cells = ceil(count("*") * sample_modulus / cell_size).alias("cells")
    skewed = materialize(
        _explode_signatures(sample, max_distance)
        .groupBy("signature")
        .agg(num_cells)
        .where("cells > 1"),
        "crowded",
    )

    num_partitions = fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    cell_window = Window.partitionBy("signature", "cell")
    return (
        lookup(
            _explode_signatures(
                fingerprints.repartition(num_partitions, "fingerprint"), max_distance
            ),
            skewed,
            "signature",
            "left",
        )
        .withColumn(
            "cell", coalesce(pmod(xxhash64("fingerprint"), "cells") + 1, lit(0))
        )
        .withColumns(
            {
                "size": count("*").over(cell_window),
                "bits": bit_or("bits").over(cell_window),
            }
        )
        .where(f"cell > 0 OR size > 1 AND bits = {_BOTH}")
        .groupBy("signature", "cell", "bits")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _explode_signatures(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and `signature`, with `bits` flagging the value of the wildcard bit.

    Fingerprints with an identical segment share all its signatures, so they only need comparing under the first.
    Under the remaining signatures, only fingerprints that differ in the wildcard bit need comparing.
    """
    bits = (
        when(col("leads"), _BOTH)
        .when(bit_get("fingerprint", "wildcard") == 0, _ZERO)
        .otherwise(_ONE)
    )
    signature = xxhash64("wildcard", col("fingerprint").bitwiseAND(col("mask")))
    variants = fingerprints.select("fingerprint", inline(_wildcard_masks(max_distance)))
    return variants.select(
        "fingerprint", signature.alias("signature"), bits.alias("bits")
    )


def _wildcard_masks(max_distance: int) -> Column:
    """Build a struct per `wildcard` bit: a `mask` of its segment's other bits, and `leads` if it is the first bit."""
    num_segments = max_distance // 2 + 1
    variants = []
    for start, stop in pairwise(
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ):
        for bit in range(start, stop):
            mask = int(np.uint64(2**stop - 2**start - 2**bit).view(np.int64))
            variants.append(
                f"struct({bit} AS wildcard, {mask}L AS mask, {bit == start} AS leads)"
            )
    return expr(f"array({', '.join(variants)})")


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter the candidates of each cell pair by Hamming distance, and contract the matches to star graphs."""
    for batch in batches:
        left_sizes, right_sizes = (
            pc.list_value_length(side).to_numpy().astype(np.int64)
            for side in batch.columns
        )
        for rows in bounded_slices(left_sizes * right_sizes, _PAIRS_PER_BATCH):
            left, right = (side[rows].flatten().to_numpy() for side in batch.columns)
            pair_counts = np.repeat(right_sizes[rows], left_sizes[rows])
            left = np.repeat(left, pair_counts)
            right = right[
                concat_ranges(
                    np.repeat(
                        lengths_to_offsets(right_sizes[rows])[:-1], left_sizes[rows]
                    ),
                    pair_counts,
                )
            ]
            is_match = (left != right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            yield pa.record_batch(
                list(local_connected_components(left[is_match], right[is_match])),
                ["node", "other"],
            )
