"""Detect secrets with regex patterns and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO label (begin, inside or outside). It catches secrets that the patterns miss: tokens
for other services, passwords containing symbols, and multi-line keys. Scanning requires no shuffle, and the model
sent to the executors has a fixed size of about 100 kB.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from kerbside.llm.crf import LinearChainCRF
from kerbside.llm.secret_features import classify_file_styles, token_features, tokenize
from kerbside.llm.secret_patterns import Span, find_pattern_spans
from kerbside.llm.secret_training import INSIDE, OUTSIDE
from kerbside.llm.spans import SPANS_TYPE, replace_spans
from kerbside.llm.words import make_text_udf

TAGGED_KIND = "tagged"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def scan_secrets(documents: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Return each row's `doc_id`, the `spans` of its secrets, and its `redacted` text.

    Each span has a `kind`, and `start` and `end` offsets in code points. Spans are sorted by start, then by kind in
    `PATTERNS` order. Every regex match produces a span; the tagger adds spans of kind `tagged`, which may overlap them.
    Null or empty texts have no spans and are redacted to an empty string. Duplicate rows get identical results.
    """
    find_spans_udf = make_text_udf(partial(_find_spans, tagger), SPANS_TYPE)
    scanned = documents.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        find_spans_udf("text").alias("spans"),
    )
    redacted = replace_spans(
        col("text"), col("spans"), lambda span, length: lit("[SECRET]")
    )
    return scanned.select("doc_id", "spans", redacted.alias("redacted"))


def _find_spans(tagger: LinearChainCRF, texts: pa.Array) -> pa.Array:
    pattern_spans = find_pattern_spans(texts)
    tagged_ranges = _tagged_byte_ranges(tagger, texts)
    rows = [[] for _ in range(len(texts))]
    for index in pattern_spans.keys() | tagged_ranges.keys():
        spans = [
            *pattern_spans.get(index, []),
            *_byte_ranges_to_spans(texts[index].as_py(), tagged_ranges.get(index, [])),
        ]
        rows[index] = [
            (span.kind, span.start, span.end)
            for span in sorted(spans, key=lambda span: span.start)
        ]
    return pa.array(rows, _ARROW_SPANS_TYPE)


def _tagged_byte_ranges(
    tagger: LinearChainCRF, texts: pa.Array
) -> dict[int, list[tuple[int, int]]]:
    """Return the byte ranges tagged as secrets by text index, omitting texts with none."""
    tokens = tokenize(texts)
    labels = tagger.decode(
        token_features(tokens, classify_file_styles(texts)), tokens.offsets
    )
    tagged_indices = np.flatnonzero(labels != OUTSIDE)
    ranges_by_text = defaultdict(list)
    for token_index, text_index in zip(
        tagged_indices.tolist(),
        (tokens.offsets.searchsorted(tagged_indices, side="right") - 1).tolist(),
    ):
        is_continuation = (
            labels[token_index] == INSIDE
            and token_index > tokens.offsets[text_index]
            and labels[token_index - 1] != OUTSIDE
        )
        start = (
            ranges_by_text[text_index].pop()[0]
            if is_continuation
            else tokens.starts[token_index]
        )
        ranges_by_text[text_index].append((start, tokens.ends[token_index]))
    return ranges_by_text


def _byte_ranges_to_spans(
    text: str, byte_ranges: list[tuple[int, int]]
) -> Iterator[Span]:
    """Convert UTF-8 byte ranges to code point spans, stripping any sentence-ending full stops."""
    continuation_bytes = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
    )
    for byte_range in byte_ranges:
        start, end = (byte_range - continuation_bytes.searchsorted(byte_range)).tolist()
        end = start + len(text[start:end].rstrip("."))
        if end > start:
            yield Span(TAGGED_KIND, start, end, start)
