"""Document scoring with an n-gram language model trained on the corpus itself.

The model retains every training n-gram, so it grows with the corpus and is never broadcast. Instead, documents are
hash-partitioned into blocks of bounded size. Each block fetches the corpus counts for its own n-grams, builds the
corresponding part of the backoff automaton, and uses it to score its texts.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from kerbside.llm.arrays import row_sums
from kerbside.llm.automaton import BackoffAutomaton, Smoothing
from kerbside.llm.ngram_counts import (
    RESPONSE_SCHEMA,
    END,
    REQUEST_SCHEMA,
    answer_requests,
    extract_block_ngrams,
    merge_count_responses,
    build_count_requests,
)
from kerbside.llm.words import hash_strings, rebatch_by_text_size, split_words

# Each block holds about BLOCK_BYTES / order bytes of text, which yields on the order of a million n-grams.
BLOCK_BYTES = 8 * 2**20
_BYTES_PER_ROW = 32

_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every row with an n-gram model trained on the rows where `held_out` is false or null.

    A text is tokenised into its words plus an end marker, so a null or empty text has one token. The output columns
    are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total training tokens),
    `base_score` (unigram log10 probability), `score` (log10 probability under the full model) and `perplexity`.

    Rows are not deduplicated for training or scoring. With no training rows, every token is unknown and every
    score is 0. N-grams are identified by 64-bit hashes. Each additional order adds about one hash per token
    to the shuffle.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    texts = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    num_tokens, vocab_size = _token_and_vocab_counts(texts.where(~col("held_out")))
    num_blocks = _block_count(texts, block_bytes // order)

    def request_counts(block: pa.Table) -> pa.Table:
        ngrams = extract_block_ngrams(block["text"].combine_chunks(), order)
        return build_count_requests(
            block["block"][0].as_py(), ngrams, ~block["held_out"].to_numpy(), num_blocks
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ngrams = extract_block_ngrams(block["text"].combine_chunks(), order)
        counts = merge_count_responses(block_responses)

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            """Sum token values per document, zeroing start markers in place because they are not predicted."""
            values[ngrams.offsets[:-1]] = 0
            return row_sums(values, ngrams.offsets)

        unigram_counts = counts[ngrams.ending[0]]
        automaton = BackoffAutomaton(ngrams, counts, num_tokens, vocab_size, smoothing)
        return pa.table(
            {
                "doc_id": block["doc_id"].cast(pa.int64()),
                "held_out": block["held_out"],
                "n_tokens": np.diff(ngrams.offsets) - 1,
                "n_known": sum_per_document(unigram_counts > 0),
                "base_score": sum_per_document(
                    np.log10(smoothing.unigram(unigram_counts, num_tokens, vocab_size))
                ),
                "score": sum_per_document(automaton.traverse(ngrams.tokens)),
            }
        )

    by_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    ).groupBy("block")
    requests = by_block.applyInArrow(request_counts, REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        answer_requests, RESPONSE_SCHEMA
    )
    scores = by_block.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    train_tokens = lit(num_tokens).cast("bigint").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def _block_count(texts: DataFrame, block_bytes: int) -> int:
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )
    return max(
        -(-total_bytes // block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _token_and_vocab_counts(train_df: DataFrame) -> tuple[int, int]:
    """Return the total token count and the vocabulary size."""
    partial_counts = train_df.select("text").mapInArrow(
        _count_tokens, "token bigint, count bigint"
    )
    token_counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    return tuple(token_counts.agg(coalesce(F.sum("count"), lit(0)), count("*")).first())


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        hashes = np.append(
            hash_strings(words.vocabulary), hash_strings(pa.array([END]))
        ).view(np.int64)
        counts = np.append(
            np.bincount(words.codes, minlength=len(words.vocabulary)), len(batch)
        )
        yield pa.record_batch(
            [hashes[counts > 0], counts[counts > 0]], ["token", "count"]
        )
