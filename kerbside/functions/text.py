"""Helpers for free-text columns. Patterns are case-insensitive SQL LIKE patterns; nulls satisfy no predicate."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from kerbside.functions.values import to_column


def matches_any(text: Column | str, patterns: Iterable[str]) -> Column:
    text = to_column(text)
    return reduce(
        operator.or_, (text.ilike(pattern) for pattern in patterns), lit(False)
    )


def matches_none(text: Column | str, patterns: Iterable[str]) -> Column:
    return to_column(text).isNotNull() & ~matches_any(text, patterns)


def concat_or_null(first: Column | str, separator: str, second: Column | str) -> Column:
    """Concatenate two values with a separator. Null if either is null, as a partial name or point is misleading."""
    return concat(
        to_column(first).cast("string"),
        lit(separator),
        to_column(second).cast("string"),
    )
