import random
from itertools import combinations

import pytest

from kerbside.llm import decontamination
from kerbside.llm.decontamination import (
    SpacedSeedConfig,
    decontaminate,
    flag_contamination,
)
from kerbside.llm.queries import benchmark_contamination
from kerbside.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, table
from tests.support.compare import collect_sorted_rows

BENCHMARK_WORDS = [f"word{i}" for i in range(20)]


def make_benchmark(*texts: str | None):
    return table("benchmark", enumerate(texts))


def get_contamination_flags(texts, *items: str | None) -> list[bool]:
    flagged_df = flag_contamination(make_documents(texts), make_benchmark(*items))
    return [row.contaminated for row in flagged_df.orderBy("doc_id").collect()]


def brute_force_overlaps(text: str, items: list[str]) -> tuple[bool, list[int], int]:
    words = text.split()
    item_ids = set()
    positions = set()
    for item_id, item in enumerate(map(str.split, items)):
        for shift in range(-len(item), len(words)):
            matches = [
                pos
                for pos, word in enumerate(item, shift)
                if 0 <= pos < len(words) and words[pos] == word
            ]
            for start in matches:
                window = [pos for pos in matches if start <= pos < start + 13]
                if len(window) >= min(11, len(item)):
                    item_ids.add(item_id)
                    positions.update(window)
    return bool(positions), sorted(item_ids), len(positions)


def test_flags_windows_with_two_substitutions_but_not_three():
    def substitute_words(positions: tuple[int, ...]) -> str:
        return " ".join(
            [
                "before",
                *(
                    "other" if pos in positions else word
                    for pos, word in enumerate(BENCHMARK_WORDS[3:16])
                ),
                "end",
            ]
        )

    pairs = list(combinations(range(13), 2))
    triples = list(combinations(range(13), 3))
    assert get_contamination_flags(
        map(substitute_words, pairs + triples), " ".join(BENCHMARK_WORDS)
    ) == [True] * len(pairs) + [False] * len(triples)


@pytest.mark.parametrize("filter_words", [1, decontamination.MAX_FILTER_WORDS])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    filter_words, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    items, texts = (
        [" ".join(rng.choices("aab", k=rng.randint(8, 22))) for _ in range(n)]
        for n in (4, 60)
    )
    expected = [
        (doc_id, *brute_force_overlaps(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        flag_contamination(make_documents(texts), make_benchmark(*items))
        .orderBy("doc_id")
        .collect()
        == expected
    )
    assert len({row[1] for row in expected}) == 2


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents():
    texts = [
        ",\n".join(BENCHMARK_WORDS).upper(),
        " ".join(BENCHMARK_WORDS[:10]),
        " ".join(BENCHMARK_WORDS[10:]),
    ]
    assert get_contamination_flags(texts, " ".join(BENCHMARK_WORDS)) == [
        True,
        False,
        False,
    ]


def test_short_items_require_full_match_and_items_below_min_length_are_ignored():
    texts = [
        f"so {' '.join(words)} on"
        for words in (BENCHMARK_WORDS[:9], BENCHMARK_WORDS[:8], BENCHMARK_WORDS[12:19])
    ]
    assert get_contamination_flags(
        texts, " ".join(BENCHMARK_WORDS[:9]), " ".join(BENCHMARK_WORDS[12:19]), None, ""
    ) == [True, False, False]


def test_edge_case_rows(odd):
    benchmark_df = table(
        "benchmark",
        [
            (1, generate_text(40, 1)),
            (1, generate_text(40, 1)),
            (None, generate_text(40, 3)),
            (2, EDGE_CASE_ROWS[9][1][-200:]),
        ],
    )
    flagged_df = flag_contamination(odd, benchmark_df)
    assert flagged_df.count() == len(EDGE_CASE_ROWS)
    contaminated_df = flagged_df.where("contaminated").select("doc_id", "item_ids")
    assert collect_sorted_rows(contaminated_df) == [
        (6, [1]),
        (6, [1]),
        (7, [2]),
        (None, []),
    ]
    clean_df = decontaminate(odd, benchmark_df)
    assert clean_df.columns == odd.columns and clean_df.exceptAll(odd).isEmpty()
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]


def test_empty_tables(empty):
    assert flag_contamination(
        empty, make_benchmark(" ".join(BENCHMARK_WORDS))
    ).isEmpty()
    assert get_contamination_flags([" ".join(BENCHMARK_WORDS)]) == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeedConfig(masks=("11110011",))


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(row.text.split())
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert expected_ids and flagged_ids == expected_ids
