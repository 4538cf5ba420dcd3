"""Attendance board: daily attendance, punctuality and order issues for each rider."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from kerbside.clock import AS_OF
from kerbside.functions.codes import CODE_LABELS, code_to_label
from kerbside.functions.riders import (
    DUMMY_NAME_PATTERNS,
    PUNCTUALITY_MARGIN,
    RIDER_DAY_KEYS,
    is_active_rider,
    is_early,
    is_late,
)
from kerbside.functions.text import matches_none
from kerbside.functions.times import date_of, to_time_column, is_in_date_range
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.tables import SourceTables

ISSUE_TYPES = list(CODE_LABELS["issue"])

BOARD = Board(
    name="rider_attendance_board",
    key=RIDER_DAY_KEYS,
    id_separator="",
    lookups=[
        "rider_attendance",
        "riders",
        "service_clusters",
        "rider_sessions",
        "delivery_orders",
    ],
    schema=f"""
        rider_id bigint NOT NULL, attendance_date date NOT NULL, curr_time timestamp_ntz, operational_city string,
        city string, cluster_name string, rider_name string, allotted_phone string, app_version int,
        expected_intime timestamp_ntz, actual_intime timestamp_ntz, in_time timestamp_ntz,
        expected_outtime timestamp_ntz, actual_outtime timestamp_ntz, out_time timestamp_ntz,
        timestamp_updated timestamp_ntz, geofence_flag int, attendance_str string, intime_adherence string,
        outtime_adherence string, intime_not_marked string, outtime_not_marked string,
        {", ".join(f"issue_{code}_count bigint, issue_{code}_time date" for code in ISSUE_TYPES)}
    """,
)


def rider_attendance_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_day: date | None = None,
    last_day: date | None = None,
    excluded_names: Sequence[str] = DUMMY_NAME_PATTERNS,
    excluded_clusters: Sequence[str] = ("%hub%",),
    internal_cluster_ids: Sequence[int] = (1, 19),
    margin: timedelta = PUNCTUALITY_MARGIN,
    marking_grace: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Upsert daily attendance for active riders, optionally within a date range; other dates are left unchanged.

    Punctuality compares the day's latest duty session with the roster. A clock-in or clock-out is flagged as
    missing once it is overdue by more than `marking_grace`.
    """
    tables = SourceTables(spark, data_dir)
    clusters = (
        tables.clusters()
        .where(
            matches_none("cluster_name", excluded_clusters)
            & ~col("cluster_id").isin(*internal_cluster_ids)
        )
        .select("cluster_id", "cluster_name", "city", "operational_city")
    )
    riders = (
        tables.riders()
        .where(is_active_rider(excluded_names))
        .transform(lookup, clusters, "cluster_id", "inner")
    )
    sessions = tables.sessions().where(is_in_date_range("in_time", first_day, last_day))
    rider_days = (
        tables.rider_days()
        .where(is_in_date_range("attendance_date", first_day, last_day))
        .join(
            latest_per_key(sessions, RIDER_DAY_KEYS, ["in_time", "session_id"]),
            RIDER_DAY_KEYS,
            "left",
        )
        .join(
            _aggregate_daily_issues(
                tables.current_orders_on("scheduled_time", first_day, last_day)
            ),
            RIDER_DAY_KEYS,
            "left",
        )
        .join(riders, "rider_id")
    )
    display_columns = {
        "curr_time": to_time_column(now),
        "attendance_str": code_to_label("attendance_status", "Not Marked"),
        "intime_adherence": _adherence_label(
            "in_time", "expected_intime", margin, "Intime"
        ),
        "outtime_adherence": _adherence_label(
            "out_time", "expected_outtime", margin, "outtime"
        ),
        "intime_not_marked": _missing_attendance_label(
            "in_time", "expected_intime", now - marking_grace
        ),
        "outtime_not_marked": _missing_attendance_label(
            "out_time", "expected_outtime", now - marking_grace
        ),
    }
    return RefreshCycle(BOARD, tables, store_dir, now).publish(
        rider_days.withColumns(display_columns)
    )


def _aggregate_daily_issues(orders: DataFrame) -> DataFrame:
    """Return a count and date for each issue type per rider and day; both are null if the issue did not occur."""
    agg_exprs = [
        expr(sql_expr)
        for code in ISSUE_TYPES
        for sql_expr in (
            f"sum(1) FILTER (WHERE issue = {code}) AS issue_{code}_count",
            f"max(attendance_date) FILTER (WHERE issue = {code}) AS issue_{code}_time",
        )
    ]
    return (
        orders.withColumn("attendance_date", date_of("scheduled_time"))
        .groupBy(*RIDER_DAY_KEYS)
        .agg(*agg_exprs)
    )


def _adherence_label(
    actual: str, expected: str, margin: timedelta, label_suffix: str
) -> Column:
    return (
        when(is_early(actual, expected, margin), f"Early {label_suffix}")
        .when(is_late(actual, expected, margin), f"Late {label_suffix}")
        .otherwise("")
    )


def _missing_attendance_label(actual: str, expected: str, cutoff: datetime) -> Column:
    return when(
        col(actual).isNull() & (col(expected) < to_time_column(cutoff)),
        "Not marked yet",
    ).otherwise("")
