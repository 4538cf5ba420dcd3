"""Regex-based secret detection. Matches are always reported and also provide the tagger's training labels."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Maps each kind of secret to its regex and the minimum length of the captured value.
PATTERNS = {
    "assign": (
        rf"""(?i:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}


class Span(NamedTuple):
    """A code point range `[start, end)`. The secret value begins at `value_start`, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


def find_pattern_spans(texts: pa.Array) -> dict[int, list[Span]]:
    """Return the regex matches by text index, omitting texts with no matches.

    Spans are grouped by kind. Within a kind, matches are leftmost and non-overlapping.
    """
    combined_pattern = "|".join(
        pattern.replace("?P<value>", "") for pattern, _ in PATTERNS.values()
    )
    candidates = np.flatnonzero(
        pc.match_substring_regex(texts, combined_pattern).to_numpy(zero_copy_only=False)
    )
    return {
        index: spans
        for index in candidates.tolist()
        if (spans := _match_patterns(texts[index].as_py()))
    }


def _match_patterns(text: str) -> list[Span]:
    return [
        Span(kind, *match.span(), match.start("value"))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match["value"]) >= min_length
    ]
