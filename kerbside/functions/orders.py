"""Order business rules shared by boards, reports and streaming jobs."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, lit, lower, rtrim, when

from kerbside.functions.codes import CASH_PAYMENT, ECOM_SOURCE, OrderStatus
from kerbside.functions.times import (
    MINUTE,
    date_of,
    elapsed_fractional_units,
    is_on_day,
    time_of_day,
    elapsed_whole_units,
)
from kerbside.functions.values import to_flag

# Order stages that have a timestamp column, and trip steps at which the rider app records its location.
STAGES = ("allot", "accept", "pickup", "delivered")
TRIP_STEPS = ("acceptance", "arrival", "pickup", "delivered")

# Plausible range (inclusive) for each stage, in minutes after the scheduled time.
PLAUSIBLE_MINUTE_RANGES = {
    "allot": (0, 30),
    "accept": (0, 30),
    "pickup": (3, 50),
    "delivered": (10, 90),
}
StageRanges = Mapping[str, tuple[int, int]]

SLOT_BOOKING_WAYBILL_PATTERNS = ("%scheduled%",)

# Minimum rider app versions that prompt for the one-time code (OTP), and that require it to complete an order.
MIN_APP_VERSION_WITH_CODE = 18
MIN_APP_VERSION_ENFORCING_CODE = 30


class DeliverySlot(NamedTuple):
    """A delivery slot with inclusive start and end times, given as offsets from local midnight."""

    name: str
    caption: str
    first: timedelta
    last: timedelta


# Bookable slots. The minute before S2 and the minute before S4 are not covered by any slot.
DELIVERY_SLOTS = (
    DeliverySlot(
        "S1", "07:00am-09:30am", timedelta(hours=7), timedelta(hours=9, minutes=29)
    ),
    DeliverySlot(
        "S2", "09:30am-12:00pm", timedelta(hours=9, minutes=30), timedelta(hours=12)
    ),
    DeliverySlot(
        "S3", "5:00pm-07:30pm", timedelta(hours=17), timedelta(hours=19, minutes=29)
    ),
    DeliverySlot(
        "S4", "7:30pm-10:00pm", timedelta(hours=19, minutes=30), timedelta(hours=22)
    ),
)


class ServiceLevels(NamedTuple):
    """Default pickup and delivery SLAs, in minutes from order time, for chains without their own."""

    pickup: int = 15
    delivery: int = 45

    def of_seller(self) -> list[Column]:
        """Return `pickup_sla` and `delivered_sla` from the seller's first SLA, filling nulls with these defaults."""
        seller_sla = get("slas", 0)
        return [
            coalesce(seller_sla["pickup_sla"], lit(self.pickup)).alias("pickup_sla"),
            coalesce(seller_sla["delivered_sla"], lit(self.delivery)).alias(
                "delivered_sla"
            ),
        ]


DEFAULT_SERVICE_LEVELS = ServiceLevels()


def met_pickup_sla() -> Column:
    return elapsed_fractional_units(MINUTE, "order_time", "pickup_time") < col(
        "pickup_sla"
    )


def met_delivery_sla() -> Column:
    return elapsed_fractional_units(MINUTE, "order_time", "delivered_time") < col(
        "delivered_sla"
    )


def sla_flags() -> dict[str, Column]:
    """Return a flag per SLA: 1 if it was met, 0 if it was missed or the stage has not been reached yet."""
    return {
        "met_pickup_sla": to_flag(met_pickup_sla()),
        "met_delivery_sla": to_flag(met_delivery_sla()),
    }


def is_delivered() -> Column:
    return col("order_status") == OrderStatus.DELIVERED


def is_cancelled() -> Column:
    return col("order_status") == OrderStatus.CANCELLED


def is_paid_in_cash() -> Column:
    return col("payment_mode") == CASH_PAYMENT


def is_regular_order() -> Column:
    """Check that the order is not in an exception status and is not an e-commerce parcel order."""
    return (col("order_status") < OrderStatus.FIRST_EXCEPTION) & (
        col("order_source") != ECOM_SOURCE
    )


def is_updated_on_same_day(time_column: str) -> Column:
    """Check that the order version was written on the date of `time_column`, so it was visible to that day's board."""
    return date_of("last_updated") == date_of(time_column)


def stage_minutes(stage: str) -> Column:
    """Return the whole minutes from the scheduled time to the given stage."""
    return elapsed_whole_units(MINUTE, "scheduled_time", f"{stage}_time")


def has_plausible_durations(stage_ranges: StageRanges, *stages: str) -> Column:
    """Check that each of the given stages was reached within its range in `stage_ranges`."""
    condition = lit(True)
    for stage in stages:
        condition &= stage_minutes(stage).between(*stage_ranges[stage])
    return condition


def delivery_slot_label(local_time: Column, with_caption: bool = False) -> Column:
    """Return the label of the delivery slot that contains `local_time`, or 'other' if there is none."""
    time_since_midnight = time_of_day(local_time)
    labels = [
        when(
            time_since_midnight.between(slot.first, slot.last),
            f"{slot.name} ({slot.caption})" if with_caption else slot.name,
        )
        for slot in DELIVERY_SLOTS
    ]
    return coalesce(*labels, lit("other"))


def normalized_call_to() -> Column:
    """Return `call_to` in lowercase with trailing spaces trimmed."""
    return lower(rtrim("call_to"))


def callee_type() -> Column:
    """Classify the call recipient as 'rider', 'seller', 'customer' or 'other'."""
    callee = normalized_call_to()
    return when(callee.isin("rider", "seller", "customer"), callee).otherwise("other")


def call_aggregates() -> list[Column]:
    """Return the `rider_calls`, `seller_calls` and `last_called_at` aggregates over call records."""
    callee = callee_type()
    return [
        count_if(callee == "rider").alias("rider_calls"),
        count_if(callee == "seller").alias("seller_calls"),
        F.max("created").alias("last_called_at"),
    ]


def open_verification_reason(day: date) -> Column:
    """Return the reason OTP verification is still open for an order placed on `day`, or null if it is not open."""
    app_version = col("app_version")
    is_unverified = app_version.between(
        MIN_APP_VERSION_WITH_CODE, MIN_APP_VERSION_ENFORCING_CODE - 1
    ) & (col("is_verified") == 0)
    is_in_progress = (app_version >= MIN_APP_VERSION_ENFORCING_CODE) & col(
        "order_status"
    ).isin(*OrderStatus.OPEN)
    return when(
        is_on_day("order_time", day),
        when(is_unverified, "unverified").when(is_in_progress, "in_progress"),
    )
