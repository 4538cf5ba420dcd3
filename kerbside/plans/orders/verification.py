"""Verification of deliveries with one-time passwords (OTPs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from kerbside.functions.geo import COORDINATE_COLUMNS
from kerbside.functions.orders import is_delivered
from kerbside.operators.joins import KeySet, lookup
from kerbside.sources.tables import SourceTables


def get_current_verifications(
    tables: SourceTables, ids: KeySet | None = None
) -> DataFrame:
    """Join current verifications to their current order and rider. The coordinates are where the OTP was entered."""
    return (
        tables.current_verifications(ids)
        .join(tables.current_orders(ids).drop(*COORDINATE_COLUMNS), "order_id")
        .transform(lookup, tables.riders().drop("cluster_id"), "rider_id", "inner")
    )


def verification_by_app_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that had an OTP and those verified with it, per rider app version.

    A low verification rate with few missing SMS messages suggests an app problem rather than a network problem.
    """
    tables = SourceTables(spark, data_dir)
    app_versions = tables.riders().select("rider_id", "app_version").dropna()
    has_code = col("timestamp_updated").isNotNull()
    is_verified = col("is_verified") == 1
    return (
        tables.current_orders()
        .where(is_delivered())
        .select("order_id", "rider_id")
        .join(tables.current_verifications(), "order_id", "left")
        .transform(lookup, app_versions, "rider_id", "inner")
        .groupBy("app_version")
        .agg(
            count("*").alias("deliveries"),
            count_if(has_code).alias("with_code"),
            count_if(is_verified).alias("verified"),
            count_if(has_code & ~col("is_sms_sent").eqNullSafe(1)).alias("sms_missing"),
            try_divide(count_if(is_verified), count_if(has_code)).alias(
                "verified_rate"
            ),
            avg(when(is_verified, col("attempts_total"))).alias("mean_attempts"),
        )
    )
