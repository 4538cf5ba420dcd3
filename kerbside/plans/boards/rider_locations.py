"""Rider location board: the last known location of each rider."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from kerbside.clock import AS_OF
from kerbside.functions.riders import has_rider_and_timestamp
from kerbside.functions.text import concat_or_null
from kerbside.functions.times import to_time_column
from kerbside.functions.values import to_flag, nan_to_null
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.tables import SourceTables

BOARD = Board(
    name="rider_location_board",
    key=["rider_id"],
    lookups=["rider_locations", "riders", "service_clusters", "rider_sessions"],
    schema="""
        rider_id bigint NOT NULL, curr_time timestamp_ntz, update_timestamp timestamp_ntz, latitude double,
        longitude double, rider_location string, cluster_id bigint, cluster_name string, city string,
        city_id bigint, rider_name string, allotted_phone string, rider_status int, app_version int,
        in_time timestamp_ntz, out_time timestamp_ntz, session_open int, location_id bigint
    """,
)


def rider_location_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    locations_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Refresh the board of each rider's latest ping, regardless of age, with cluster, phone and session details.

    If the rider, profile, cluster or sessions are unknown, the ping is kept and these details are null.
    """
    tables = SourceTables(spark, data_dir, rider_locations=locations_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now)
    locations = (
        _get_latest_pings(cycle)
        .withColumns(
            {"latitude": nan_to_null("latitude"), "longitude": nan_to_null("longitude")}
        )
        .withColumns(
            {
                "rider_location": concat_or_null("latitude", ",", "longitude"),
                "curr_time": to_time_column(now),
            }
        )
    )
    return cycle.publish(
        locations.join(_get_rider_details(tables), "rider_id", "left")
    ).drop("location_id")


def _get_latest_pings(cycle: RefreshCycle) -> DataFrame:
    """Return each rider's latest ping, using the stored board instead of rereading processed files."""
    source_files = cycle.take("rider_locations")
    if source_files.from_start:
        pings = cycle.pings()
    else:
        pings = source_files.new().where(has_rider_and_timestamp())
        pings = pings.union(cycle.stored().select(*pings.columns))
    return latest_per_key(pings, ["rider_id"], ["update_timestamp", "location_id"])


def _get_rider_details(tables: SourceTables) -> DataFrame:
    is_last_session_open = max_by(
        to_flag(col("out_time").isNull()), struct("in_time", "session_id")
    )
    session_summary = (
        tables.read("rider_sessions")
        .groupBy("rider_id")
        .agg(
            F.max("in_time").alias("in_time"),
            F.max("out_time").alias("out_time"),
            is_last_session_open.alias("session_open"),
        )
        .dropna(subset=["in_time"])
    )
    clusters = tables.clusters().select("cluster_id", "cluster_name", "city", "city_id")
    riders = tables.riders().where("has_profile")
    return lookup(riders, clusters, "cluster_id", "inner").join(
        session_summary, "rider_id"
    )
