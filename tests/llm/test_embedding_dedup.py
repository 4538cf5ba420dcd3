import math

import numpy as np

from kerbside.llm.embedding_dedup import IndexConfig, group_similar_embeddings
from kerbside.llm.quantiser import fit_quantiser
from kerbside.llm.queries import embedding_duplicates
from kerbside.llm.tables import read_table
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings(vectors: np.ndarray, labels: np.ndarray):
    return table(
        "embeddings", zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_probing_all_lists_matches_brute_force_with_duplicates_and_skew(
    nothing_broadcast,
):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 20))[rng.integers(-15, 30, 400).clip(0)]
    vectors = (centres + 0.3 * rng.normal(size=centres.shape))[
        rng.integers(0, 400, 600)
    ]
    labels = rng.integers(0, 2, 600)
    groups_df = group_similar_embeddings(
        make_embeddings(vectors, labels),
        design=IndexConfig(sample_size=64, probes=8, tile_size=50),
    )
    assert_same_rows(
        collect_sorted_rows(groups_df), brute_force_groups(vectors, labels)
    )


def test_high_recall_just_above_threshold_and_no_matches_below():
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(6000, 64)))
    noise = rng.normal(size=(6000, 64))
    orthogonal = normalize_vectors(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9301, 0.9299], 3000)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = sorted(
        group_similar_embeddings(
            make_embeddings(vectors, np.zeros(12_000, int))
        ).collect()
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (
        link_counts[:3000].mean() >= 0.97
        and not link_counts[3000:6000].any()
        and (link_counts[:6000] == link_counts[6000:]).all()
    )


def test_distance_estimates_are_within_quantisation_error_and_prune_most_candidates():
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(2000, 50)))
    quantiser = fit_quantiser(vectors[500:], lists=4, subspaces=16)
    queries = vectors[:100]
    candidates = vectors[100:500]
    codes, errors = quantiser.encode(candidates, np.zeros(400, int))
    estimates = np.sqrt(quantiser.distances(queries, 0, codes))
    assert (
        abs(estimates - np.linalg.norm(queries[:, None] - candidates, axis=2))
        <= errors + 1e-4
    ).all()
    assert (estimates <= math.sqrt(2 - 2 * 0.93) + errors).mean() < 0.01


def test_edge_case_vectors():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [
        *[(vector, 1) for vector in invalid_vectors],
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0], 1),
    ]
    duplicates = [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [3e38, 0.0], 1),
        (22, [1e-40, 0.0], 1),
    ]
    mixed_dimensions = [
        (30, [0.0, 0.0, 1.0], 1),
        (31, [0.0, 0.1, 1.0], 1),
        (31, [1.0, 0.0], 0),
    ]
    rows = [
        *[(vec_id, *row) for vec_id, row in enumerate(singletons)],
        *duplicates,
        *mixed_dimensions,
        (None, [1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_same_rows(
        collect_sorted_rows(
            group_similar_embeddings(
                with_conflicting_columns(table("embeddings", rows))
            )
        ),
        expected,
    )


def test_empty_table():
    assert group_similar_embeddings(table("embeddings", [])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    _, vectors, labels = map(
        np.array, zip(*sorted(read_table(spark, sample_dir, "embeddings").collect()))
    )
    assert_same_rows(
        collect_sorted_rows(embedding_duplicates(spark, sample_dir)),
        brute_force_groups(vectors, labels),
    )
