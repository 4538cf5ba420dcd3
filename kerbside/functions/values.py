"""Column helpers for null handling, ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, nanvl, when

MONEY_TOTAL_TYPE = "decimal(22,2)"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any "greater than" filter."""
    return nanvl(to_column(value), lit(None).cast("double"))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join, with 0."""
    return coalesce(count, lit(0))


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero, without converting to floating point."""
    return call_function("div", to_column(dividend), lit(divisor))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the exact ratio of two counts, rounded half up to one decimal. Null if `denominator` is 0."""
    numerator = to_column(numerator)
    denominator = to_column(denominator)
    return when(
        denominator > 0,
        integer_divide(numerator * 20 + denominator, denominator * 2) / 10,
    )


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def weighted_mean(value: str, weight: str) -> Column:
    return F.sum(col(value) * col(weight)) / F.sum(weight)
