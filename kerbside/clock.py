"""Reporting period defaults and time utilities.

Plans take `now` as an argument instead of reading the wall clock, so every run is reproducible.
All times are naive UTC.
"""

import time
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from itertools import count
from threading import Event

# The default reporting period, and the holdout window within it that is used for model evaluation.
PERIOD_START = datetime(2025, 3, 3)
HOLDOUT_START = datetime(2025, 3, 14)
AS_OF = datetime(2025, 3, 17, 14)

LOCAL_ZONE = "Asia/Kolkata"
CYCLE_INTERVAL = timedelta(seconds=60)


def utc_now() -> datetime:
    """Return the current time as naive UTC, for jobs that run continuously."""
    return datetime.now(UTC).replace(tzinfo=None)


def midnight(day: date) -> datetime:
    """Return the start of the given day."""
    return datetime(day.year, day.month, day.day)


def parse_time(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as naive UTC. Return None if `text` is None."""
    if text is None:
        return None
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def schedule_cycles(
    start_time: datetime,
    interval: timedelta,
    max_cycles: int | None,
    stop_event: Event | None = None,
) -> Iterator[datetime]:
    """Yield each cycle's `now` when it is due, until `max_cycles` (if given) is reached or `stop_event` is set.

    If a cycle overruns its interval, the next one starts immediately. Missed cycles are not backfilled.
    """
    stop_event = stop_event or Event()
    loop_start = cycle_start = time.monotonic()
    for cycle_count in count(1):
        yield start_time + timedelta(seconds=cycle_start - loop_start)
        if cycle_count == max_cycles or stop_event.wait(
            cycle_start + interval.total_seconds() - time.monotonic()
        ):
            return
        cycle_start = time.monotonic()
