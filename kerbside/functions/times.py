"""Arithmetic on `timestamp_ntz` columns.

`timestampdiff` and `date_trunc` convert through the session time zone, so their results shift at DST
transitions. These helpers use interval arithmetic instead and are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_sub,
    lit,
    pmod,
    unix_date,
    weekday,
    when,
)

from kerbside.clock import midnight
from kerbside.functions.values import to_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

TimeLike = Column | str | datetime


def to_time_column(time: TimeLike) -> Column:
    """Convert a timestamp column, column name or naive UTC datetime to a Column."""
    return (
        lit(time.isoformat()).cast("timestamp_ntz")
        if isinstance(time, datetime)
        else to_column(time)
    )


def elapsed_whole_units(unit: timedelta, start: TimeLike, end: TimeLike) -> Column:
    """Return the number of whole units from `start` to `end`, truncated toward zero."""
    return integer_divide(to_time_column(end) - to_time_column(start), lit(unit))


def elapsed_fractional_units(unit: timedelta, start: TimeLike, end: TimeLike) -> Column:
    """Return the number of units from `start` to `end`, including the fractional part."""
    return elapsed_whole_units(MICROSECOND, start, end) / (unit // MICROSECOND)


def rounded_minutes(start: TimeLike, end: TimeLike) -> Column:
    """Return the minutes from `start` to `end`, rounded half away from zero."""
    return F.round(elapsed_fractional_units(MINUTE, start, end)).cast("bigint")


def floor_time(time: TimeLike, unit: timedelta) -> Column:
    """Round `time` down to a multiple of `unit` since the epoch."""
    remainder_micros = pmod(
        elapsed_whole_units(MICROSECOND, EPOCH, time), lit(unit // MICROSECOND)
    )
    return to_time_column(time) - lit(MICROSECOND) * remainder_micros


def ceil_tick_index(time: TimeLike, start: datetime, step: timedelta) -> Column:
    """Return the zero-based index of the first tick at or after `time` in the series start, start + step, ..."""
    return when(to_time_column(time) <= to_time_column(start), 0).otherwise(
        elapsed_whole_units(step, start + MICROSECOND, time) + 1
    )


def tick_time(tick_index: Column | str, start: datetime, step: timedelta) -> Column:
    """Convert a tick index from `ceil_tick_index` to its timestamp."""
    return to_time_column(start) + lit(step) * to_column(tick_index)


def date_of(time: TimeLike) -> Column:
    return to_time_column(time).cast("date")


def week_start(time: TimeLike) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = date_of(time)
    return date_sub(day, weekday(day))


def trailing_week_window(partition_keys: Sequence[str], date_column: str) -> WindowSpec:
    """Return a window over the current date and the previous six days, for tables with one row per key and date."""
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(unix_date(date_column))
        .rangeBetween(-6, Window.currentRow)
    )


def to_local_time(time: TimeLike, zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), to_time_column(time))


def time_of_day(time: TimeLike) -> Column:
    """Return the interval since midnight."""
    return to_time_column(time) - date_of(time).cast("timestamp_ntz")


def is_on_day(time: TimeLike, day: date) -> Column:
    """Check that `time` falls on `day`, using a range predicate so file statistics can be used for data skipping."""
    return (to_time_column(time) >= to_time_column(midnight(day))) & (
        to_time_column(time) < to_time_column(midnight(day) + DAY)
    )


def is_in_date_range(
    time: TimeLike, start_date: date | None, end_date: date | None
) -> Column:
    """Check that `time` is non-null and within an inclusive date range. A bound of None is unbounded."""
    day = date_of(time)
    condition = to_time_column(time).isNotNull()
    if start_date:
        condition &= day >= start_date
    if end_date:
        condition &= day <= end_date
    return condition


def changed_since(
    updated_at: TimeLike, watermark: datetime | None, inclusive: bool = False
) -> Column:
    """Check that `updated_at` is after a feed's watermark, or equal if `inclusive`. Always true without a watermark."""
    if watermark is None:
        return lit(True)
    return (
        to_time_column(updated_at) >= to_time_column(watermark)
        if inclusive
        else to_time_column(updated_at) > to_time_column(watermark)
    )
