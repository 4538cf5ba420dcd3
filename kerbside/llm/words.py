"""Word tokenization for Arrow batches of text, processed in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from kerbside.llm.arrays import bounded_slices, lengths_to_offsets, concat_ranges

# Intermediate arrays use about 30 times as much memory as the input text.
SLICE_BYTES = 3 * 2**20

# Matches the seed of Spark's built-in `xxhash64`.
HASH_SEED = 42


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`.

    String operations run on the vocabulary, so each distinct word is processed only once.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
    return _dictionary_encode(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def split_by_char_class(texts: pa.Array, char_class: str) -> TokenizedTexts:
    """Tokenize into runs of a regex character class, after NFKD normalization and lowercasing."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    tokens = _dictionary_encode(pc.split_pattern_regex(normalized, f"[^{char_class}]+"))
    tokens_per_word = tokens.lengths[words.codes]
    codes = tokens.codes[concat_ranges(tokens.offsets[words.codes], tokens_per_word)]
    return TokenizedTexts(
        tokens.vocabulary, codes, lengths_to_offsets(tokens_per_word)[words.offsets]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(encoded)
    )


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the total size of the `text` column in each."""
    for batch in batches:
        yield from (batch[rows] for rows in _slices_by_size(batch["text"]))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func` as an Arrow UDF. It receives size-bounded slices of non-null texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows].fill_null("")) for rows in _slices_by_size(texts)]
        )

    return arrow_udf(apply, return_type)


def _slices_by_size(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    offsets = lengths_to_offsets(non_empty)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, codes[non_empty], offsets)
