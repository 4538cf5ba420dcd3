"""Train the secret tagger on an unlabelled corpus using weak supervision.

Corpus excerpts are labelled with the regex patterns. To help the tagger generalise beyond those patterns, synthetic
secrets in other formats and hard negatives (harmless look-alikes) are inserted into additional excerpts.
"""

import random
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from kerbside.llm.crf import BACKGROUND_LABEL, LinearChainCRF, fit_crf
from kerbside.llm.secret_features import (
    FEATURE_COUNT,
    NUM_STYLES,
    classify_file_styles,
    token_features,
    tokenize,
)
from kerbside.llm.secret_patterns import find_pattern_spans
from kerbside.llm.words import rebatch_by_text_size

OUTSIDE, BEGIN, INSIDE = BACKGROUND_LABEL, 1, 2

MAX_EXCERPTS = 1000
_NUM_SYNTHETIC_EXAMPLES = 1500
_CHARACTERS_BEFORE, _CHARACTERS_AFTER = 60, 100

# Sampling weights, relative to plain prose, for excerpts that contain a secret or, failing that, a digit.
_SECRET_PREFERENCE, _DIGIT_PREFERENCE = 20, 10

_ALPHANUMERIC = string.ascii_letters + string.digits

# Access token prefixes used by well-known services.
_SECRET_PREFIXES = (
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "ASIA",
    "eyJ",
)

# Config key names and assignment syntaxes for synthetic examples.
_SECRET_NAMES = (
    "password",
    "DB_PASSWORD",
    "passphrase",
    "pwd",
    "client_secret",
    "auth_token",
    "private_key",
    "apiKey",
)
_NON_SECRET_NAMES = ("name", "host", "id", "version", "path", "created", "user", "Note")
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "{}='{}';",
)


class Example(NamedTuple):
    """A training example: a text excerpt, its file style, and the code point ranges of its secrets."""

    text: str
    style: int
    secrets: list[list[int]]


def fit_secret_tagger(
    documents: DataFrame, *, max_excerpts: int = MAX_EXCERPTS, seed: int = 0
) -> LinearChainCRF:
    """Fit the tagger on synthetic examples and up to `max_excerpts` short excerpts, hash-sampled from all documents.

    Excerpts are deduplicated before sampling. If the corpus is empty, only synthetic examples are used.
    """
    excerpts = documents.select("text").where(col("text") != "")
    excerpts = excerpts.mapInArrow(
        _extract_excerpts,
        "text string, style bigint, secrets array<array<int>>, preference int",
    )
    sampling_key = shiftrightunsigned(xxhash64(lit(seed), "text"), 1) / col(
        "preference"
    )
    sampled = (
        excerpts.distinct()
        .orderBy(sampling_key, *excerpts.columns)
        .limit(max_excerpts)
        .select(*Example._fields)
    )
    examples = [Example(*row) for row in sampled.collect()]
    background_texts = [
        example.text
        for example in examples
        if not example.secrets and example.text.split()
    ]
    examples += _generate_examples(
        background_texts or ["Some plain words stand here, and nothing else."],
        random.Random(seed),
    )

    tokens = tokenize(pa.array([example.text for example in examples]))
    labels = np.full(len(tokens.codes), OUTSIDE)
    for example, token_start, token_end in zip(
        examples, tokens.offsets, tokens.offsets[1:]
    ):
        for secret in example.secrets:
            byte_start, byte_end = (
                len(example.text[:char_offset].encode()) for char_offset in secret
            )
            secret_tokens = token_start + np.flatnonzero(
                (tokens.starts[token_start:token_end] < byte_end)
                & (tokens.ends[token_start:token_end] > byte_start)
            )
            labels[secret_tokens], labels[secret_tokens[:1]] = INSIDE, BEGIN
    features = np.stack(
        list(token_features(tokens, np.array([example.style for example in examples])))
    )
    return fit_crf(
        features.astype(np.intp), tokens.offsets, labels, FEATURE_COUNT, label_count=3
    )


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract one excerpt per text around its first regex match, falling back to its first digit, then its midpoint."""
    fields = {
        "text": pa.string(),
        "style": pa.int64(),
        "secrets": pa.list_(pa.list_(pa.int32())),
    }
    schema = pa.schema(fields | {"preference": pa.int32()})
    for batch in rebatch_by_text_size(batches):
        spans_by_text = find_pattern_spans(batch["text"])
        rows = []
        for index, (text, style) in enumerate(
            zip(batch["text"].to_pylist(), classify_file_styles(batch["text"]))
        ):
            spans = spans_by_text.get(index, [])
            if spans:
                anchor = spans[0].value_start
                sampling_weight = _SECRET_PREFERENCE
            elif digit_match := re.search("[0-9]", text):
                anchor = digit_match.start()
                sampling_weight = _DIGIT_PREFERENCE
            else:
                anchor, sampling_weight = len(text) // 2, 1
            start, end = max(anchor - _CHARACTERS_BEFORE, 0), anchor + _CHARACTERS_AFTER
            overlapping_spans = [
                span for span in spans if span.value_start < end and span.end > start
            ]
            secrets = [
                [max(span.value_start - start, 0), span.end - start]
                for span in overlapping_spans
            ]
            rows.append(
                dict(
                    zip(
                        schema.names, (text[start:end], style, secrets, sampling_weight)
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _generate_examples(
    background_texts: list[str], rng: random.Random
) -> Iterator[Example]:
    for text in islice(cycle(background_texts), _NUM_SYNTHETIC_EXAMPLES):
        words = text.split()
        is_secret = rng.random() < 0.5
        template, value = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng, words)
        )
        prefix, suffix = template.split("{}")
        left_context = " ".join([*words[: rng.randint(0, 3)], prefix])
        right_context = " ".join([suffix, *words[3 : rng.randint(3, 6)]])
        secrets = (
            [[len(left_context), len(left_context) + len(value)]] if is_secret else []
        )
        yield Example(
            left_context + value + right_context, rng.randrange(NUM_STYLES), secrets
        )


def _generate_secret(rng: random.Random) -> tuple[str, str]:
    """Return a template with one `{}` placeholder and a random secret to fill it."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_SECRET_NAMES), "{}"
    )
    base64_alphabet = _ALPHANUMERIC + "+/"
    return rng.choice(
        [
            (assignment, random_string(_ALPHANUMERIC + "!@#$%^&*", 6, 20)),
            (
                assignment,
                random_string(string.ascii_lowercase, 5, 9).title()
                + random_string(string.digits, 1, 4)
                + random_string("!#$", 0, 1),
            ),
            (
                assignment,
                random_string(base64_alphabet, 22, 43) + random_string("=", 0, 2),
            ),
            (
                rng.choice([assignment, "{}"]),
                rng.choice(_SECRET_PREFIXES) + random_string(_ALPHANUMERIC, 16, 48),
            ),
            (
                rng.choice(["Authorization: Bearer {}", "Bearer {}", "{}"]),
                random_string(_ALPHANUMERIC + "-_", 24, 60),
            ),
            (
                "KEY-----\n{}\n-----END",
                "\n".join(
                    random_string(base64_alphabet, 64, 64)
                    for _ in range(rng.randint(2, 4))
                ),
            ),
        ]
    )


def _generate_hard_negative(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a template with one `{}` placeholder and a non-secret value to fill it."""
    first, second, third = (
        rng.choice(words).strip(string.punctuation) for _ in range(3)
    )
    number = rng.randint(1, 2030)
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_NON_SECRET_NAMES), "{}"
    )
    if rng.random() < 0.3:
        name = rng.choice([*_SECRET_NAMES, "token", "key", "secret", "basic", "bearer"])
        dummy_assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
            name, "{}"
        ), rng.choice(["None", "null", "true", "", str(number)])
        return rng.choice(
            [dummy_assignment, (name + " {}", first), (name + " is {}", first)]
        )
    values = [
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"https://{first}.example.org/{second}/{number}?page={number}",
        f"{first}.{second}{number}@example.com",
        f"/usr/lib{number}/{first}/{second.title()}_{third}.txt",
        f"{number}-03-17T14:00:00Z",
        f"v{number % 9}.{number % 31}.{number % 7}-rc1",
        f"get{first.title()}{second.title()}{third.title()}",
        f"{first}_{second}_{third}".upper(),
        rng.choice([str.lower, str.title])(
            "".join(rng.choices(string.ascii_lowercase, k=number % 40 + 10))
        ),
        str(rng.getrandbits(rng.randint(8, 64))),
    ]
    return rng.choice([assignment, "{}"]), rng.choice(values)
