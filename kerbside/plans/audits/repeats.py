"""Audits of duplicate records and duplicate rider accounts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_replace,
    struct,
)

from kerbside.functions.codes import ACTIVE
from kerbside.functions.orders import normalized_call_to
from kerbside.operators.components import connected_components
from kerbside.operators.joins import lookup
from kerbside.sources.tables import SourceTables
from kerbside.workspace import materialize


def repeated_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets, calls, scans and parcels that duplicate an earlier record under a new id, with the original id.

    The boards count every id, so these charges, calls and parcels are double-counted.
    """
    tables = SourceTables(spark, data_dir)
    # Per table: the rows complete enough to compare, the id column and the natural key columns.
    duplicate_checks = {
        "tickets": (
            tables.read("tickets").dropna(subset=["date_raised"]),
            "ticket_id",
            ["date_raised", "rider_id", "seller_id", "category_id", "amount"],
        ),
        "order_calls": (
            tables.read("order_calls")
            .dropna(subset=["order_id", "created"])
            .withColumn("call_to", normalized_call_to()),
            "call_id",
            ["order_id", "created", "call_to"],
        ),
        "request_state_log": (
            tables.scans(),
            "log_id",
            ["request_id", "new_state", "action_time"],
        ),
        "delivery_requests": (
            tables.current_requests().where(col("awb_number") != ""),
            "request_id",
            ["awb_number"],
        ),
    }
    duplicate_dfs = [
        _find_duplicates(*check).select(lit(table).alias("source_table"), "*")
        for table, check in duplicate_checks.items()
    ]
    return reduce(DataFrame.union, duplicate_dfs)


def shared_phone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rider accounts that share a work or personal phone number, directly or transitively.

    `group_id` is the lowest rider id in the group. Multiple active accounts in a group may indicate one person
    whose orders and hours are split across accounts, or a phone that was reassigned without updating the record.
    """
    riders = SourceTables(spark, data_dir).riders()
    normalized_phones = [
        regexp_replace(name, "[^0-9]", "")
        for name in ("allotted_phone", "personal_phone")
    ]
    phones = riders.select(
        "rider_id", explode(array(*normalized_phones)).alias("phone")
    ).where(col("phone") != "")
    edges = materialize(
        _find_duplicates(phones, "rider_id", ["phone"]).toDF("node", "other"),
        "phone-links",
    )
    group_members = (
        connected_components(edges)
        .selectExpr("explode(array(node, root)) AS rider_id", "root AS group_id")
        .distinct()
        .join(riders.select("rider_id", "cluster_id", "rider_status"), "rider_id")
    )
    group_sizes = group_members.groupBy("group_id").agg(
        count("*").alias("accounts"),
        count_if(col("rider_status") == ACTIVE).alias("active_accounts"),
    )
    return lookup(group_members, group_sizes, "group_id", "inner")


def _find_duplicates(
    df: DataFrame, id_column: str, key_columns: list[str]
) -> DataFrame:
    """Return each `record_id` that duplicates a lower id on `key_columns`, with the lowest id as `original_id`.

    Each duplicate is paired only with the original, so the cost is linear in the group size.
    """
    records = df.select(
        struct(*key_columns).alias("content"), col(id_column).alias("record_id")
    )
    groups = records.groupBy("content").agg(
        F.min("record_id").alias("original_id"), count("*").alias("size")
    )
    matched_df = lookup(records, groups.where("size > 1"), "content", "inner")
    return matched_df.where("record_id > original_id").select(
        "record_id", "original_id"
    )
