import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from kerbside.llm.queries import text_duplicates
from kerbside.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    simhash,
    simhash_groups,
)
from kerbside.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    reference_connected_components,
    generate_text,
    table,
    reference_tokenize,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(size):
    texts = (
        [row[1] for row in EDGE_CASE_ROWS]
        + [generate_text(length, length).upper() for length in range(8)]
        + ["a b " * 9]
    )
    rows = (
        make_documents(texts).orderBy("doc_id").select(simhash("text", size)).collect()
    )
    assert [row[0] % 2**64 for row in rows] == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "max_distance, cell_size", [(0, 512), (1, 512), (3, 512), (3, 4), (4, 16)]
)
def test_components_match_brute_force_even_when_skewed_buckets_are_split(
    max_distance, cell_size, nothing_broadcast
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(6)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)]) ^ flip_mask
        )
    signed_fingerprints = sorted({value - 2**63 for value in fingerprints})
    edges = build_similarity_edges(
        table("fingerprint bigint", zip(signed_fingerprints)), max_distance, cell_size
    ).collect()
    expected_edges = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        signed_fingerprints, edges
    ) == reference_connected_components(signed_fingerprints, expected_edges)


def test_edge_case_rows(odd):
    groups = collect_sorted_rows(simhash_groups(odd).select("doc_id", "component_id"))
    assert_same_rows(
        groups, [(row[0], 1 if row[0] in (2, 3) else row[0]) for row in EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        odd.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    )


def test_keeps_lowest_id_among_exact_and_near_duplicates():
    text = generate_text(3000, 1)
    rows = [
        (None, text),
        (5, text.upper()),
        (3, f"{text} more"),
        (4, generate_text(3000, 2)),
        *[(9, text)] * 20,
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(table("documents", rows)).select("doc_id")
    ) == [(3,), (4,)]


def test_texts_are_shuffled_once(nothing_broadcast):
    plan = get_query_plan(drop_near_duplicates(make_documents(["one", "two"])))
    assert len(re.findall(r"\) Exchange\nInput .*document#", plan)) == 1


def test_empty_table(empty):
    assert simhash_groups(empty).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[left], fingerprints[right]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert_same_rows(collect_sorted_rows(text_duplicates(spark, sample_dir)), expected)
