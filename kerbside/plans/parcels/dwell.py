"""Parcel dwell time by hub and state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from kerbside.clock import AS_OF
from kerbside.functions.codes import RequestState
from kerbside.functions.times import HOUR, elapsed_fractional_units, to_time_column
from kerbside.operators.timelines import following
from kerbside.plans.parcels.stays import get_state_transitions
from kerbside.sources.tables import SourceTables


def request_state_dwell(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    stuck_after: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Compute dwell time per hub and state, with counts of the parcels still in the state and those stuck in it.

    Consecutive scans of the same state form one interval. A parcel in a final state is never considered stuck.
    """
    tables = SourceTables(spark, data_dir)
    state_intervals = (
        get_state_transitions(tables)
        .with_columns(left_at=following("action_time"))
        .rows()
    )
    state = col("new_state")
    entered_at = col("action_time")
    dwell_hours = elapsed_fractional_units(HOUR, entered_at, "left_at")
    is_open = col("left_at").isNull()
    is_stuck = (
        is_open
        & (entered_at < to_time_column(now - stuck_after))
        & ~state.isin(*RequestState.FINAL)
    )
    # Pre-aggregate by parcel and state so that a parcel with a very long log does not skew the join.
    parcel_totals = state_intervals.groupBy("request_id", "new_state").agg(
        count_if(~is_open).alias("finished"),
        F.sum(dwell_hours).alias("hours"),
        F.max(dwell_hours).alias("max_hours"),
        count_if(is_open).alias("unfinished"),
        count_if(is_stuck).alias("stuck"),
    )
    return (
        parcel_totals.join(
            tables.current_requests().dropna(subset=["hub_id"]), "request_id"
        )
        .groupBy("hub_id", "new_state")
        .agg(
            F.sum("finished").alias("finished"),
            try_divide(F.sum("hours"), F.sum("finished")).alias("mean_hours"),
            F.max("max_hours").alias("max_hours"),
            F.sum("unfinished").alias("unfinished"),
            F.sum("stuck").alias("stuck"),
        )
    )
