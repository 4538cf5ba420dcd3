"""Reconciliation of parcel requests against the scan log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbside.operators.ranking import latest_per_key
from kerbside.sources.tables import SourceTables


def request_status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose request status differs from their latest scan, or that have no request or no log entry."""
    tables = SourceTables(spark, data_dir)
    latest_scans = latest_per_key(
        tables.scans(), ["request_id"], ["action_time", "log_id"]
    ).selectExpr("request_id", "new_state AS log_state", "action_time AS log_time")
    finding = (
        when(col("log_time").isNull(), "no_log")
        .when(col("last_updated").isNull(), "no_request")
        .when(~col("request_status").eqNullSafe(col("log_state")), "differs")
    )
    return (
        tables.current_requests()
        .join(latest_scans, "request_id", "full")
        .select(
            "request_id",
            finding.alias("finding"),
            "request_status",
            "last_updated",
            "log_state",
            "log_time",
        )
        .dropna(subset=["finding"])
    )
