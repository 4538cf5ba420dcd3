"""Weekly rider attendance and punctuality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from kerbside.functions.codes import AttendanceStatus
from kerbside.functions.riders import (
    PUNCTUALITY_MARGIN,
    RIDER_DAY_KEYS,
    is_early,
    is_late,
    is_present,
)
from kerbside.functions.times import week_start
from kerbside.operators.ranking import top_per_key
from kerbside.sources.tables import SourceTables


def attendance_adherence_summary(
    spark: SparkSession, data_dir: str, *, margin: timedelta = PUNCTUALITY_MARGIN
) -> DataFrame:
    """Count rider days per cluster and week by attendance status and, for present riders, by check-in outcome.

    The check-in is the day's earliest session, which may be late, early, outside the geofence or missing.
    """
    tables = SourceTables(spark, data_dir)
    first_sessions = top_per_key(
        tables.sessions(), RIDER_DAY_KEYS, ["in_time", "session_id"], 1
    )
    status = col("attendance_status")
    present = is_present()
    approved_off = status.isin(*AttendanceStatus.APPROVED_OFF)
    unapproved_off = status.isin(*AttendanceStatus.UNAPPROVED_OFF)
    conditions = {
        "present": present,
        "approved_off": approved_off,
        "unapproved_off": unapproved_off,
        "not_marked": status.isNull() | ~(present | approved_off | unapproved_off),
        "late_starts": present & is_late("in_time", "expected_intime", margin),
        "early_starts": present & is_early("in_time", "expected_intime", margin),
        "outside_geofence": present & (col("geofence_flag") == 0),
        "no_session": present & col("in_time").isNull(),
    }
    return (
        tables.rider_days()
        .join(first_sessions, RIDER_DAY_KEYS, "left")
        .join(tables.riders().dropna(subset=["cluster_id"]), "rider_id")
        .groupBy("cluster_id", week_start("attendance_date").alias("week_start"))
        .agg(
            count("*").alias("rider_days"),
            *[count_if(cond).alias(name) for name, cond in conditions.items()]
        )
    )
