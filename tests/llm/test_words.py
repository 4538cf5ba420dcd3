import re

import numpy as np
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, repeat

from kerbside.llm.arrays import bounded_slices, lengths_to_offsets, row_sums
from kerbside.llm.ngram_counts import encode_varints, decode_varints
from kerbside.llm.spans import SPANS_TYPE, find_all, replace_spans
from kerbside.llm.words import TokenizedTexts, split_by_char_class, split_words
from kerbside.operators.components import local_connected_components
from tests.llm.corpus import (
    make_documents,
    reference_connected_components,
    table,
    reference_tokenize,
)

hypothesis_settings = settings(
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(codes).to_pylist()
        for codes in np.split(tokenized.codes, tokenized.offsets[1:-1])
    ]


@hypothesis_settings
@given(some.lists(some.none() | some.text("aZé \t\n\x0b\x1c\x85\u00a0😀"), min_size=1))
def test_splits_words_on_ascii_whitespace(texts):
    assert decode_words(split_words(pa.array(texts, pa.string()))) == [
        reference_tokenize(text) for text in texts
    ]


def test_split_by_char_class_ignores_case_punctuation_and_unicode_form():
    decomposed = "e\u0301te\u0301"
    texts = pa.array([f"\u00c9T\u00c9,{decomposed} -- don't", None, "?!"])
    assert decode_words(split_by_char_class(texts, r"\pL\pM")) == [
        [decomposed, decomposed, "don", "t"],
        [],
        [],
    ]


@hypothesis_settings
@given(some.lists(some.lists(some.integers(0, 2**64 - 1)), min_size=1))
def test_varints_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    decoded = decode_varints(pa.chunked_array([encode_varints(values, offsets)]))
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


@hypothesis_settings
@given(some.lists(some.tuples(some.integers(-20, 20), some.integers(-20, 20))))
def test_local_connected_components_match_reference(edges):
    nodes, roots = local_connected_components(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots)) == reference_connected_components(
        sum(edges, ()), edges
    )


def test_empty_rows_sum_to_zero_and_oversized_row_gets_its_own_slice():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(bounded_slices(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_match_offsets_are_in_code_points():
    texts = ["", "none", "1", "😀 12 é345", " 7" * 1000]
    rows = (
        make_documents(texts)
        .orderBy("doc_id")
        .select(find_all(col("text"), "[0-9]+"))
        .collect()
    )
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        for text in texts
    ]
    assert [row[0] for row in rows] == expected


def test_overlapping_and_nested_spans_are_fully_replaced():
    spans = [("a", 1, 5), ("b", 2, 3), ("c", 4, 6), ("d", 8, 9)]
    df = table(f"text string, spans {SPANS_TYPE}", [("\ufeff1😀345\ufeff78", spans)])
    replaced = replace_spans(
        col("text"), col("spans"), lambda span, length: repeat(span["kind"], length)
    )
    assert df.select(replaced).first()[0] == "\ufeffaaaac\ufeff7d"
