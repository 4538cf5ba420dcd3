"""Exact corpus-wide n-gram counts for each block of documents, without building a global n-gram table.

Each block hash-partitions its distinct n-grams into buckets and sends them with their counts in its training
documents. Each bucket sums the counts it receives and returns the totals to every block in request order. An
n-gram is sent once per block regardless of its frequency, and all messages are varint-encoded.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.llm.arrays import (
    chain_hash,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffers,
)
from kerbside.llm.words import hash_strings, split_words

REQUEST_SCHEMA = "block bigint, bucket bigint, gaps binary, counts binary"
RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary"

# The markers contain a space, so they cannot collide with a real word.
START, END = " start", " end"
_START_TOKEN, _END_TOKEN, _FIRST_WORD_TOKEN = range(3)


@dataclass(frozen=True)
class BlockNgrams:
    """The tokens and n-grams of a block of texts.

    `tokens` concatenates all texts, each wrapped in start and end markers. `keys` holds the distinct n-gram hashes
    in ascending order. `ending[n - 1, i]` is the index in `keys` of the n-gram ending at token `i`, or -1 if that
    n-gram would cross the start of its text.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    ending: np.ndarray


def extract_block_ngrams(texts: pa.Array, order: int) -> BlockNgrams:
    words = split_words(texts)
    offsets = lengths_to_offsets(words.lengths + 2)
    tokens = np.full(offsets[-1], _END_TOKEN, np.int32)
    tokens[offsets[:-1]] = _START_TOKEN
    tokens[concat_ranges(offsets[:-1] + 1, words.lengths)] = (
        words.codes + _FIRST_WORD_TOKEN
    )

    hashes = np.empty((order, len(tokens)), np.uint64)
    hashes[0] = np.concatenate(
        [hash_strings(pa.array([START, END])), hash_strings(words.vocabulary)]
    )[tokens]
    for context_length in range(1, order):
        hashes[context_length] = chain_hash(
            np.roll(hashes[context_length - 1], 1), hashes[0]
        )
    is_complete = concat_ranges(0, np.diff(offsets)) >= np.arange(order)[:, None]
    key_indices = np.full(hashes.shape, -1, np.int32)
    hashes = hashes[is_complete]
    keys, key_indices[is_complete] = np.unique(hashes, return_inverse=True)
    return BlockNgrams(tokens, offsets, keys, key_indices)


def build_count_requests(
    block_id: int, ngrams: BlockNgrams, train_mask: np.ndarray, num_buckets: int
) -> pa.Table:
    """Build one request row for each bucket that the block's keys map to.

    Keys are delta-encoded within each bucket. Only texts selected by `train_mask` contribute to the counts.
    """
    train_key_indices = ngrams.ending[:, np.repeat(train_mask, np.diff(ngrams.offsets))]
    counts = np.bincount(
        train_key_indices[train_key_indices >= 0], minlength=len(ngrams.keys)
    )
    bucket_ids, starts = np.unique(
        (((ngrams.keys >> 32) * num_buckets) >> 32).astype(np.int64), return_index=True
    )
    deltas = np.diff(ngrams.keys, prepend=np.uint64(0))
    deltas[starts] = ngrams.keys[starts]
    offsets = np.append(starts, len(deltas))
    columns = [
        np.full(len(bucket_ids), block_id),
        bucket_ids,
        encode_varints(deltas, offsets),
        encode_varints(counts, offsets),
    ]
    return pa.table(columns, ["block", "bucket", "gaps", "counts"])


def answer_requests(requests: pa.Table) -> pa.Table:
    """Sum the counts by key across one bucket's requests and return the totals for each requesting block."""
    deltas, offsets = decode_varints(requests["gaps"])
    keys = np.cumsum(deltas)
    keys -= np.repeat((keys - deltas)[offsets[:-1]], np.diff(offsets))
    codes, _ = pd.factorize(keys)
    totals = np.bincount(codes, weights=decode_varints(requests["counts"])[0])
    return requests.select(["block", "bucket"]).append_column(
        "counts", encode_varints(totals[codes], offsets)
    )


def merge_count_responses(responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count for each of a block's keys, in key order."""
    return decode_varints(responses.sort_by("bucket")["counts"])[0].astype(np.float64)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of non-negative integers as a byte string of varints.

    Each byte holds seven data bits, and its high bit is the continuation flag.
    """
    remaining = values.astype(np.uint64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(
            2 ** np.arange(7, 64, 7, dtype=np.uint64), remaining, side="right"
        )
        + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return from_bytes(data, byte_offsets[offsets])


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into values and row offsets."""
    data, byte_offsets = to_byte_buffers(encoded.combine_chunks())
    last_positions = np.flatnonzero(data < 128)
    widths = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.uint64)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[last_positions[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(last_positions, byte_offsets)
