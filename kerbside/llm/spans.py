"""Column expressions for text spans: structs with a `kind`, and `start` and exclusive `end` offsets in code points.

They run in near-linear time in the length of the text, regardless of the number of spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_FIXED_WIDTH, _CODE_POINT_BYTES = "UTF-32", 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced for each element of an array."""
    return transform(F.array(value), func)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches as `start`, `end` and `found` structs. Matches must not be empty."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("found"),
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(size(matches) > 0, add_offsets(matches)).otherwise(
            F.array()
        ),
    )


def split_passages(text: Column, pattern: str) -> Column:
    """Split the text into `passage` and `end` offset structs. The pattern's matches must be contiguous."""

    def add_offsets(passages: Column) -> Column:
        ends = prefix_scan(
            transform(passages, lambda passage: F.length(passage)), operator.add
        )
        return zip_with(
            passages,
            ends,
            lambda passage, end: struct(passage.alias("passage"), end.alias("end")),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), F.length(F.bin(size(array))) - 1), array, scan_step
        )

    return bind_once(values, scan)


def with_substring_lookup(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return `func(substring)`, where `substring(start, end)` slices the text without scanning from its beginning."""

    def from_encoded(encoded: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                encoded,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), _FIXED_WIDTH)

        return func(substring)

    return bind_once(encode(text, _FIXED_WIDTH), from_encoded)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span, length)`. Spans must be sorted by start.

    When spans overlap, the later one replaces only its remaining `length`, if any.
    """

    def rewrite(
        substring: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            start = greatest(span["start"], max_ends[index])
            length = span["end"] - start
            return when(
                length > 0,
                concat(substring(max_ends[index], start), replacement(span, length)),
            )

        suffix = substring(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    running_max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    rewritten = with_substring_lookup(
        text,
        lambda substring: bind_once(
            running_max_ends, lambda max_ends: rewrite(substring, max_ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column | str) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
