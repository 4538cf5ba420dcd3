"""Parcel state transitions in chronological order."""

from pyspark.sql.functions import col

from kerbside.operators.timelines import Timelines, by_time, previous
from kerbside.sources.tables import SourceTables


def get_state_transitions(tables: SourceTables) -> Timelines:
    """Return each parcel's scans with the previous state as `old_state`, dropping consecutive duplicate states."""
    order_by = ["action_time", "log_id"]
    return (
        Timelines.of(tables.scans(), "request_id", order_by, by_time(*order_by))
        .with_columns(old_state=previous("new_state"))
        .where(~col("old_state").eqNullSafe(col("new_state")))
    )
