"""Order history as a slowly changing dimension (SCD Type 2) table with validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, max_by, struct, when

from kerbside.operators.joins import KeySet
from kerbside.operators.timelines import following, previous
from kerbside.plans.orders.lifecycle import build_version_timelines
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store

TRACKED_COLUMNS = ("order_status", "rider_id", "cluster_id")

HISTORY = TableSpec(
    name="order_version_history",
    key=["order_id", "valid_from"],
    schema="""
        order_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, order_status int, rider_id bigint,
        cluster_id bigint, versions bigint, is_current boolean
    """,
)


def order_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 table that tracks each order's status, rider and cluster.

    Progress is tracked by file rather than by watermark, so late-arriving versions are picked up too.
    Affected orders are rebuilt from all their versions, which may close, split or shift stored periods.
    """
    table = KeyedTable(open_store(spark, store_dir), HISTORY)
    tables = SourceTables(spark, data_dir)
    increment = tables.arrivals(
        ORDER_FEED.table, FileListing.from_json(table.notes.get("read"))
    )
    if increment.listing != increment.since:
        changed_ids = (
            KeySet(increment.new(), "order_id") if table.commit_number else None
        )
        superseded = None if changed_ids is None else table.read(changed_ids)
        table.upsert(
            _build_validity_periods(tables.feed(ORDER_FEED, changed_ids)),
            {"read": increment.listing},
            deleted=superseded,
        )
    return table.read()


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse an order's consecutive versions with identical tracked columns into one validity period."""
    state = struct(*TRACKED_COLUMNS)
    period_start = when(~state.eqNullSafe(col("state_before")), col("last_updated"))
    return (
        build_version_timelines(versions)
        .with_columns(
            state_before=previous(state), replaced_at=following("last_updated")
        )
        .with_columns(begun=previous(period_start))
        .rows()
        .groupBy(
            "order_id",
            coalesce(period_start, "begun").alias("valid_from"),
            *TRACKED_COLUMNS
        )
        .agg(
            max_by("replaced_at", "last_updated").alias("valid_to"),
            count("*").alias("versions"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
