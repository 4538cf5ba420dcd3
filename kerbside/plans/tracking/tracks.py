"""Per-rider GPS tracks, ordered by timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from kerbside.functions.geo import COORDINATE_COLUMNS
from kerbside.operators.timelines import Timelines, by_time
from kerbside.sources.tables import SourceTables

TIME_COLUMN = "update_timestamp"


def build_rider_tracks(
    tables: SourceTables,
    events_df: DataFrame | None = None,
    event_key: Sequence[str] = (),
) -> Timelines:
    """Build GPS tracks from valid pings, keeping the last ping to arrive for each rider and timestamp.

    `events_df` holds order events to interleave with the GPS fixes and needs `rider_id` and `update_timestamp`.
    Each event sorts after the fix with the same timestamp. Cost scales with fixes plus events, not their product.
    """
    points_df = tables.usable_pings()
    source_dfs = [tables.read("rider_locations")]
    if events_df is not None:
        points_df = points_df.unionByName(events_df, allowMissingColumns=True)
        source_dfs.append(tables.read("delivery_orders").dropna(subset=["rider_id"]))
    return Timelines.of(
        points_df,
        "rider_id",
        [TIME_COLUMN, *event_key],
        by_time(TIME_COLUMN),
        winner="location_id",
        sources=source_dfs,
    )


def gps_fix_struct(*extra_columns: str) -> Column:
    """Return a struct of a GPS fix's coordinates and `extra_columns`, or null for an event row."""
    return when(
        col("location_id").isNotNull(), struct(*COORDINATE_COLUMNS, *extra_columns)
    )
