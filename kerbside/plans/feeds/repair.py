"""Reconciliation of stale rows in an upsert-only board."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kerbside.clock import AS_OF
from kerbside.functions.orders import is_regular_order, is_updated_on_same_day
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables, latest_order_versions
from kerbside.workspace import materialize, open_store

BOARD = Board(
    name="regular_order_board",
    key=["order_id"],
    feeds=[ORDER_FEED],
    lookups=[],
    schema="order_id bigint NOT NULL, last_updated timestamp_ntz, order_status int",
)


def stale_board_repair(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF
) -> DataFrame:
    """Refresh the same-day board of regular orders, repair its stale rows in one commit, and return the repairs.

    The board's filter excludes cancellations and edits made on a later day, which leaves those rows stale.
    The repair action is 'update' if the order is still a regular order, and 'delete' otherwise.
    """
    tables = SourceTables(spark, data_dir)
    store = open_store(spark, store_dir)
    cycle = RefreshCycle(BOARD, tables, store.path, now)
    same_day_changes = cycle.changes(ORDER_FEED).where(
        is_regular_order() & is_updated_on_same_day("scheduled_time")
    )
    cycle.publish(latest_order_versions(same_day_changes))

    board = KeyedTable(store, BOARD)
    stale_rows = materialize(
        find_stale_rows(board.read(), tables.current_orders()), "stale-rows"
    )
    repairs = stale_rows.withColumnsRenamed(
        {"current_updated": "last_updated", "current_status": "order_status"}
    )
    board.upsert(repairs, deleted=col("repair") == "delete")
    return stale_rows


def find_stale_rows(board: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Return the board rows whose order has a newer version, with the repair action for each."""
    board_rows = board.selectExpr(
        "order_id", "last_updated AS board_updated", "order_status AS board_status"
    )
    current_rows = current_orders.select(
        "order_id",
        col("last_updated").alias("current_updated"),
        col("order_status").alias("current_status"),
        when(is_regular_order(), "update").otherwise("delete").alias("repair"),
    )
    return board_rows.join(current_rows, "order_id").where(
        "current_updated > board_updated"
    )
