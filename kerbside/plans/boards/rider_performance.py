"""Rider performance board: daily order counts for a city's riders, compared with targets and cluster averages."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from kerbside.clock import AS_OF, midnight
from kerbside.functions.codes import code_to_label, label_columns
from kerbside.functions.geo import COORDINATE_COLUMNS, GEO_POINT_TYPE, Point, distance_m
from kerbside.functions.riders import (
    NON_SERVICE_CLUSTER_PATTERNS,
    ORDER_TARGETS,
    OrderTargets,
    is_active_rider,
    performance_band,
    workload_aggregates,
)
from kerbside.functions.text import matches_none
from kerbside.functions.times import to_time_column, is_on_day
from kerbside.functions.values import nan_to_null
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.plans.riders.productivity import compute_productivity
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize

# Stored for map display and to track row freshness, but dropped from the returned report.
MAP_COLUMNS = ("rider_location", "cluster_location", "board_date", "curr_time")

BOARD = Board(
    name="rider_performance_board",
    key=["rider_id"],
    lookups=[
        "riders",
        "service_clusters",
        "delivery_orders",
        "sellers",
        "rider_attendance",
        "rider_sessions",
        "rider_locations",
    ],
    schema=f"""
        rider_id bigint NOT NULL, rider_name string, rider_role string, date_of_join date, shift_type_str string,
        allotted_phone string, cluster_id bigint, cluster_name string, area_lead string, city string,
        cluster_latitude double, cluster_longitude double, order_count bigint, cancelled_orders bigint,
        performance string, session_state string, attendance_str string, total_working_hours double,
        ping_latitude double, ping_longitude double, distance_m double,
        cluster_orders bigint, cluster_riders bigint, cluster_avg double,
        rider_location {GEO_POINT_TYPE}, cluster_location {GEO_POINT_TYPE}, board_date date, curr_time timestamp_ntz
    """,
)


def rider_performance_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    locations_dir: str | None = None,
    now: datetime = AS_OF,
    day: date | None = None,
    city: str = "KVR",
    targets: OrderTargets = ORDER_TARGETS,
) -> DataFrame:
    """Refresh the board for one city's active riders on `day`, which defaults to the date of `now`.

    Each row has the rider's performance band and factors that may explain it: attendance, session
    state, distance from the cluster centre and the cluster's average orders per rider.
    Riders no longer active in the city are deleted from the board; other cities' rows remain in the store.
    """
    day = day or now.date()
    tables = SourceTables(spark, data_dir, rider_locations=locations_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now)
    orders = tables.current_orders_on("scheduled_time", day, day)
    # Materialize so that the per-rider and per-cluster aggregations do not each rescan the whole feed.
    orders = materialize(
        orders.select(
            "rider_id", "cluster_id", "seller_id", "order_status", "order_source"
        ),
        "orders",
    )
    riders = (
        tables.riders()
        .where(is_active_rider())
        .transform(lookup, _get_city_clusters(tables, city), "cluster_id", "inner")
        .transform(
            lookup, compute_productivity(orders, tables.sellers()), "cluster_id", "left"
        )
        .join(
            orders.groupBy("rider_id").agg(*workload_aggregates()), "rider_id", "left"
        )
        .join(_get_attendance(tables, day), "rider_id", "left")
        .join(_get_open_sessions(tables, day), "rider_id", "left")
        .join(_get_last_received_pings(cycle, day), "rider_id", "left")
        .fillna(
            {"order_count": 0, "cancelled_orders": 0, "session_state": "Session_OFF"}
        )
    )
    ping_point = Point(col("ping_latitude"), col("ping_longitude"))
    cluster_centre = Point(col("cluster_latitude"), col("cluster_longitude"))
    derived_columns = {
        "performance": performance_band(targets),
        "distance_m": distance_m(ping_point, cluster_centre),
        "rider_location": ping_point.geo_point(),
        "cluster_location": cluster_centre.geo_point(),
        "board_date": lit(day),
        "curr_time": to_time_column(now),
    }
    board_rows = riders.withColumns(derived_columns | label_columns("shift_type"))
    in_city = lower("city") == city.lower()
    return (
        cycle.publish(board_rows, replacing=cycle.stored().where(in_city))
        .where(in_city)
        .drop(*MAP_COLUMNS)
    )


def _get_city_clusters(tables: SourceTables, city: str) -> DataFrame:
    serves_city = (lower("city") == city.lower()) & matches_none(
        "cluster_name", NON_SERVICE_CLUSTER_PATTERNS
    )
    centre_columns = [
        nan_to_null(name).alias(f"cluster_{name}") for name in COORDINATE_COLUMNS
    ]
    return (
        tables.clusters()
        .where(serves_city)
        .select("cluster_id", "cluster_name", "area_lead", "city", *centre_columns)
    )


def _get_attendance(tables: SourceTables, day: date) -> DataFrame:
    attendance = tables.rider_days().where(col("attendance_date") == day)
    status_label = code_to_label("attendance_status", "-").alias("attendance_str")
    return attendance.select(
        "rider_id",
        status_label,
        nan_to_null("total_working_hours").alias("total_working_hours"),
    )


def _get_open_sessions(tables: SourceTables, day: date) -> DataFrame:
    open_sessions = tables.sessions().where(
        is_on_day("in_time", day) & col("out_time").isNull()
    )
    return (
        open_sessions.select("rider_id")
        .distinct()
        .withColumn("session_state", lit("Session_ON"))
    )


def _get_last_received_pings(cycle: RefreshCycle, day: date) -> DataFrame:
    pings = cycle.pings(midnight(day), day).where(is_on_day("update_timestamp", day))
    location_columns = [
        nan_to_null(name).alias(f"ping_{name}") for name in COORDINATE_COLUMNS
    ]
    return latest_per_key(pings, ["rider_id"], ["location_id"]).select(
        "rider_id", *location_columns
    )
