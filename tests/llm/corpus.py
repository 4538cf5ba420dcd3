"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.tables import SCHEMAS
from tests.support.plans import get_query_plan

# Column names that operators use for intermediate values and outputs.
CONFLICTING_COLUMN_NAMES = (
    "row Row_ plan source_key size rate copies draw fingerprint root first document owner seed place block held_out "
    "score spans found entities term key step table_slot content node width links count"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(name_or_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a corpus table name or a DDL schema. Omitted trailing columns are null."""
    schema = StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return SparkSession.active().createDataFrame(arrow_table, schema)


def make_documents(texts: Iterable[str | None]) -> DataFrame:
    return table("documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "dotted.name"], lit("untouched"))
    )


def generate_text(
    num_words: int,
    seed: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots, edges = {node: node for node in nodes}, list(edges)
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def assert_native_plan(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if operator in plan
    ]


# Covers nulls in every column, empty and very long texts, special characters, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r ", "en", None, 7),
    (4, "One", None, "a", 3),
    (5, "ÉTÉ été\u00a0ÉTÉ 😀 \ufeff İ a\x00b", "fr", "b", 20),
    (6, generate_text(40, 1), "en", "b", 200),
    (6, generate_text(40, 1), "en", "b", 200),
    (6, generate_text(40, 2), "en", "b", 200),
    (None, generate_text(40, 3), "en", "c", 200),
    (7, generate_text(60_000, 4), "en", "c", 360_000),
    (8, "x" * 200_000, "en", "c", 200_000),
    (9, "12 3-" * 40_000, "en", "c", 200_000),
]
