import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.llm.language_model import score_documents
from kerbside.llm.queries import language_model_scores
from kerbside.llm.tables import in_fold, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    reference_tokenize,
)
from tests.support.compare import assert_same_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def reference_scores(rows, order: int) -> list[tuple]:
    """Compute expected scores directly from the definition of the smoothed n-gram probabilities."""
    sequences = [
        (row[0], ("<s> ", *reference_tokenize(row[1]), " </s>")) for row in rows
    ]
    train_sequences = [
        tokens for doc_id, tokens in sequences if not is_held_out(doc_id)
    ]
    ngram_counts = Counter(
        tokens[i : i + n]
        for tokens in train_sequences
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    token_counts = Counter(token for tokens in train_sequences for token in tokens[1:])
    total_tokens = token_counts.total()

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (
                total_tokens + 0.5 * (len(token_counts) + 1)
            )
        prior_mass = 8 * max(ngram_counts[ngram[:-1]], 1) ** 0.75
        return (ngram_counts[ngram] + prior_mass * probability(ngram[1:])) / (
            ngram_counts[ngram[:-1]] + prior_mass
        )

    def score(tokens: tuple, n: int) -> float:
        return math.fsum(
            math.log10(probability(tokens[max(end - n, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens) - 1,
            sum(token in token_counts for token in tokens[1:]),
            total_tokens,
        )
        + (score(tokens, 1), score(tokens, order))
        for doc_id, tokens in sequences
    ]


def assert_scores(scores_df, rows, order: int = 2) -> None:
    assert_same_rows(
        map(tuple, scores_df.drop("perplexity").collect()),
        reference_scores(rows, order),
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference_across_multiple_blocks(order):
    texts = [generate_text(seed * 7, seed, "ab") for seed in range(50)]
    scores_df = score_documents(
        make_documents(texts), in_fold(1, 5), order=order, block_bytes=order * 2000
    )
    assert_scores(scores_df, list(enumerate(texts)), order)


def test_conditional_probabilities_sum_to_one():
    train_texts = ["a b a c", "a b b", "c a"]
    next_words = ["a", "b", "c", "unknown"]
    test_texts = [
        text for word in next_words for text in (f"a {word}", f"unknown {word}")
    ] + ["a", "unknown"]
    scores_df = score_documents(
        make_documents(test_texts + train_texts), col("doc_id") < len(test_texts)
    )
    probs_after_a, probs_after_unknown = (
        10
        ** np.reshape(
            [row.score for row in sorted(scores_df.collect())[: len(test_texts)]],
            (-1, 2),
        ).T
    )
    unigram_probs = (np.array([4, 3, 2, 0, 3]) + 0.5) / (12 + 0.5 * 5)
    start_mass = 8 * 3**0.75
    start_prob_ratio = (2 + start_mass * unigram_probs[0]) / (
        start_mass * unigram_probs[3]
    )
    assert (
        probs_after_a / probs_after_unknown / start_prob_ratio * unigram_probs
    ).sum() == pytest.approx(1)


def test_edge_case_rows(odd):
    assert_scores(score_documents(odd, in_fold(1, 5)), EDGE_CASE_ROWS)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(empty):
    assert score_documents(empty, lit(False)).isEmpty()
    assert score_documents(make_documents(["a b"]), lit(True)).collect() == [
        (0, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]


def test_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scores_df = language_model_scores(spark, sample_dir)
    assert_scores(scores_df, read_table(spark, sample_dir, "documents").collect())
    assert (
        scores_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )
