"""Audit of orders with inconsistent fields."""

import operator
from datetime import datetime, timedelta
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, when

from kerbside.clock import AS_OF
from kerbside.functions.codes import OrderStatus
from kerbside.functions.orders import STAGES, is_delivered
from kerbside.functions.times import to_time_column
from kerbside.sources.tables import SourceTables


def order_consistency_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    max_open: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return one row per current order and violated consistency rule.

    The slot board uses an order's flags, service levels use its timestamps and billing uses its status,
    so any mismatch produces conflicting reports for the same order. A null flag or status is treated as
    unknown and does not count as a violation.
    """
    stage_times = [col(f"{stage}_time") for stage in ("order", *STAGES)]
    is_open = col("order_status").isin(*OrderStatus.OPEN)
    rules = {
        "times_out_of_order": reduce(
            operator.or_,
            [earlier > later for earlier, later in combinations(stage_times, 2)],
        ),
        **_flag_rules(
            "accepted_flag", "accept_time", _has_reached(OrderStatus.ACCEPTED)
        ),
        **_flag_rules(
            "pickup_flag", "pickup_time", _has_reached(OrderStatus.COLLECTED)
        ),
        **_flag_rules("delivered_flag", "delivered_time", is_delivered()),
        "delivered_without_time": is_delivered() & col("delivered_time").isNull(),
        "delivered_without_rider": is_delivered() & col("rider_id").isNull(),
        "never_closed": is_open
        & (coalesce("scheduled_time", "order_time") < to_time_column(now - max_open)),
        "negative_amount": col("amount") < 0,
    }
    findings = explode(
        array(*[when(is_violated, name) for name, is_violated in rules.items()])
    )
    return (
        SourceTables(spark, data_dir)
        .current_orders()
        .select(
            "order_id",
            findings.alias("finding"),
            "order_status",
            "cluster_id",
            "rider_id",
            "last_updated",
        )
        .dropna(subset=["finding"])
    )


def _flag_rules(
    flag_column: str, time_column: str, status_reached: Column
) -> dict[str, Column]:
    is_set = col(flag_column) != 0
    return {
        f"{flag_column}_contradicts_status": is_set != status_reached,
        f"{flag_column}_contradicts_time": is_set != col(time_column).isNotNull(),
    }


def _has_reached(status: int) -> Column:
    """Check whether an order has reached `status`; null if it left the normal lifecycle, which can happen at any stage."""
    status_index = OrderStatus.COURSE.index(status)
    current_status = col("order_status")
    return when(
        current_status.isin(*OrderStatus.COURSE),
        current_status.isin(*OrderStatus.COURSE[status_index:]),
    )
