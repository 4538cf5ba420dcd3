"""Rider business rules shared by boards and reports."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lower, when

from kerbside.functions.codes import ACTIVE, AttendanceStatus, OrderStatus
from kerbside.functions.geo import Point
from kerbside.functions.text import matches_none
from kerbside.functions.times import to_time_column

RIDER_DAY_KEYS = ["rider_id", "attendance_date"]

# Daily order targets by role: full-time and part-time.
ORDER_TARGETS = {"FT": 8, "PRT": 4}
OrderTargets = Mapping[str, int]
PERFORMANCE_BANDS = PERFORMING, LOW_PERFORMING, NO_ORDERS = (
    "performing",
    "low_performing",
    "no_orders",
)

# Name patterns for placeholder accounts that hold an order until a real rider is assigned.
PLACEHOLDER_NAME_PATTERNS = ("%dummy%", "%standby%", "%green%crate%")
DUMMY_NAME_PATTERNS = ("%dummy%",)

# Name patterns for clusters that serve no customers.
NON_SERVICE_CLUSTER_PATTERNS = ("%test%", "%hub%")

# Age at which a location ping becomes stale, and the tolerance around a shift's expected start and end times.
MAX_PING_AGE = timedelta(minutes=15)
PUNCTUALITY_MARGIN = timedelta(minutes=15)


def is_active_rider(
    excluded_name_patterns: Sequence[str] = DUMMY_NAME_PATTERNS,
) -> Column:
    """Check that the rider is active and their first name matches none of the excluded patterns."""
    return (col("rider_status") == ACTIVE) & matches_none(
        "first_name", excluded_name_patterns
    )


def order_target(targets: OrderTargets) -> Column:
    """Look up the daily order target for `rider_role`, ignoring case. Null if the role has no target."""
    role = lower("rider_role")
    return coalesce(
        *[when(role == name.lower(), target) for name, target in targets.items()]
    )


def performance_band(targets: OrderTargets) -> Column:
    """Classify a day's `order_count` against the target for the rider's role."""
    order_count = col("order_count")
    target = order_target(targets)
    return (
        when((order_count > 0) & (order_count >= target), PERFORMING)
        .when((order_count > 0) & (order_count < target), LOW_PERFORMING)
        .otherwise(NO_ORDERS)
    )


def workload_aggregates() -> list[Column]:
    """Return aggregates over a rider's orders: the total `order_count` and its subset `cancelled_orders`."""
    return [
        count("*").alias("order_count"),
        count_if(col("order_status").isin(*OrderStatus.DROPPED)).alias(
            "cancelled_orders"
        ),
    ]


def is_present() -> Column:
    return col("attendance_status") == AttendanceStatus.PRESENT


def is_early(actual: str, expected: str, margin: timedelta) -> Column:
    return to_time_column(expected) - to_time_column(actual) >= margin


def is_late(actual: str, expected: str, margin: timedelta) -> Column:
    return to_time_column(actual) - to_time_column(expected) >= margin


def has_rider_and_timestamp() -> Column:
    """Check that a ping has a non-null `rider_id` and `update_timestamp`."""
    return col("rider_id").isNotNull() & col("update_timestamp").isNotNull()


def is_valid_ping() -> Column:
    """Check that a ping has a rider id, a timestamp and valid coordinates."""
    return has_rider_and_timestamp() & Point.of().usable()
