"""Parcel state timeline expressions, shared by the parcel board and its streaming job."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from kerbside.functions.codes import CODE_LABELS

# One column per known state, whether or not it occurs, so the schema never depends on the data.
STATE_TIME_COLUMNS = {
    code: f"{name.lower()}_at" for code, name in CODE_LABELS["request_status"].items()
}
STATE_TIME_COLUMNS_DDL = ", ".join(
    f"{name} timestamp_ntz" for name in STATE_TIME_COLUMNS.values()
)


def is_complete_scan() -> Column:
    """Check that a state log row has a non-null `request_id`, `new_state` and `action_time`."""
    return (
        col("request_id").isNotNull()
        & col("new_state").isNotNull()
        & col("action_time").isNotNull()
    )


def state_time_aggregates() -> list[Column]:
    """Return aggregates for the latest time each state was entered. Pivots the state log in a single shuffle."""
    sql_template = "max(action_time) FILTER (WHERE new_state = {}) AS {}"
    return [
        expr(sql_template.format(code, name))
        for code, name in STATE_TIME_COLUMNS.items()
    ]
