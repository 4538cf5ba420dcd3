"""Tokenization and feature extraction for the secret tagger: word shape, context words and file style."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import from_bytes, concat_ranges, row_sums, to_byte_buffers

# Character classes are bit flags, so OR-ing them over a token's bytes gives the set of classes it contains.
_SPACE = 0
_DELIMITER = 1
_LOWER = 2
_UPPER = 4
_DIGIT = 8
_SYMBOL = 16
_NON_ASCII = 32
_NUM_CHAR_CLASS_SETS = 64
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _DELIMITER: "=:\"'`,;()[]{}<>",
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
}

_LENGTH_BOUNDS = (2, 6, 8, 12, 16, 20, 28, 40)
_NUM_LENGTH_BUCKETS = len(_LENGTH_BOUNDS) + 1

# The rate of class changes between adjacent characters distinguishes random strings from words and numbers.
_TRANSITION_RATE_BOUNDS = (0.1, 0.25, 0.4, 0.55)

# Word classes are numbered from 1, and the last match wins. Class 0 covers unmatched words and text boundaries.
_WORD_CLASS_PATTERNS = (
    r"(?i)(pass(word|wd|phrase)|pwd|secret|token|key|credentials?)$",
    r"(?i)^(bearer|basic|authorization|auth)$",
    r"^[=:]$",
    r"^[\"'`]$",
    r"^/|[@.][a-z0-9-]+\.[a-z]{2,6}\b|\.[a-z]{2,4}$",
    r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"^(gh[pousr]_|github_pat_|glpat-|[sr]k[-_]|xox[abpr]-|AIza|A[KS]IA|eyJ)\S{12}",
)
_NUM_WORD_CLASSES = len(_WORD_CLASS_PATTERNS) + 1

# The number of equals signs and colons per line distinguishes prose, code and config files.
_STYLE_BOUNDS = (0.1, 0.5)
NUM_STYLES = len(_STYLE_BOUNDS) + 1

_NUM_TEMPLATES = 15
_TEMPLATE_SIZE = max(_NUM_CHAR_CLASS_SETS * _NUM_LENGTH_BUCKETS, _NUM_WORD_CLASSES**3)
FEATURE_COUNT = _NUM_TEMPLATES * _TEMPLATE_SIZE


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`. `starts` and `ends` hold each token's
    byte range within its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into single delimiters and runs of characters that are neither delimiters nor whitespace."""
    data, text_offsets = to_byte_buffers(texts)
    char_classes = _classify_bytes(data)
    is_non_space = char_classes != _SPACE
    is_boundary = np.append(True, char_classes <= _DELIMITER)
    is_boundary[text_offsets] = True
    is_token_start = is_non_space & (is_boundary[:-1] | (char_classes == _DELIMITER))
    starts = np.flatnonzero(is_token_start)
    bounds = np.flatnonzero(np.append(is_token_start[is_non_space], True))
    encoded = from_bytes(data[is_non_space], bounds).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    starts -= np.repeat(text_offsets[:-1], np.diff(offsets))
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts,
        starts + np.diff(bounds),
    )


def classify_file_styles(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    separators, newlines = (
        np.flatnonzero(mask)
        for mask in ((data == ord("=")) | (data == ord(":")), data == ord("\n"))
    )
    separators_per_line = np.diff(separators.searchsorted(offsets)) / (
        np.diff(newlines.searchsorted(offsets)) + 1
    )
    return np.digitize(separators_per_line, _STYLE_BOUNDS)


def token_features(tokens: Tokens, styles: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per feature template, holding each token's feature index."""
    char_classes, length_bucket, transition_bucket, word_class = (
        values.astype(np.int16)[tokens.codes]
        for values in _word_shape_features(tokens.vocabulary)
    )
    token_counts = np.diff(tokens.offsets)

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        shifted = np.roll(values, -offset)
        pad_lengths = np.minimum(token_counts, abs(offset))
        shifted[
            concat_ranges(
                tokens.offsets[:-1] if offset < 0 else tokens.offsets[1:] - pad_lengths,
                pad_lengths,
            )
        ] = 0
        return shifted

    lag1, lag2, lag3 = (shift(word_class, -lag) for lag in (1, 2, 3))
    shape_features = (
        char_classes,
        length_bucket,
        char_classes * _NUM_LENGTH_BUCKETS + length_bucket,
        transition_bucket * _NUM_LENGTH_BUCKETS + length_bucket,
        word_class,
    )
    context_features = (
        lag1,
        lag2,
        lag3,
        shift(word_class, -4),
        shift(word_class, 1),
        (lag1 * _NUM_WORD_CLASSES + lag2) * _NUM_WORD_CLASSES + lag3,
    )
    bigram_features = (
        shift(length_bucket, -1) * _NUM_LENGTH_BUCKETS + length_bucket,
        shift(length_bucket, -1) * _NUM_WORD_CLASSES + word_class,
    )
    global_features = np.zeros_like(word_class), np.repeat(
        styles.astype(np.int16), token_counts
    )
    for index, values in zip(
        range(_NUM_TEMPLATES),
        (*shape_features, *context_features, *bigram_features, *global_features),
        strict=True,
    ):
        yield values + index * _TEMPLATE_SIZE


def _word_shape_features(vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's character class bitmask, length bucket, transition rate bucket and word class."""
    data, offsets = to_byte_buffers(vocabulary)
    char_classes = _classify_bytes(data)
    lengths = np.diff(offsets)
    is_transition = char_classes != np.roll(char_classes, 1)
    is_transition[offsets[:-1]] = False
    word_class = np.zeros(len(vocabulary))
    for class_id, pattern in enumerate(_WORD_CLASS_PATTERNS, start=1):
        word_class[
            pc.match_substring_regex(vocabulary, pattern).to_numpy(zero_copy_only=False)
        ] = class_id
    transition_bucket = np.digitize(
        row_sums(is_transition, offsets) / lengths, _TRANSITION_RATE_BOUNDS
    )
    return (
        np.bitwise_or.reduceat(char_classes, offsets[:-1]),
        np.digitize(lengths, _LENGTH_BOUNDS),
        transition_bucket,
        word_class,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    lookup_table = np.repeat(np.array([_SYMBOL, _NON_ASCII], np.uint8), 128)
    for char_class, characters in _CHARS_BY_CLASS.items():
        lookup_table[list(characters.encode())] = char_class
    return lookup_table[data]
