"""Ticket board: recently closed rider and seller charges and complaints."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.clock import AS_OF, schedule_cycles, midnight
from kerbside.functions.codes import TICKET_CODE_COLUMNS, label_columns
from kerbside.functions.times import to_time_column
from kerbside.operators.joins import lookup
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store

BOARD = Board(
    name="ticket_board",
    key=["ticket_id"],
    lookups=["tickets", "sellers", "riders", "service_clusters"],
    interval=timedelta(seconds=180),
    schema="""
        ticket_id bigint NOT NULL, date_raised timestamp_ntz, order_date timestamp_ntz,
        approved_date timestamp_ntz, closed_date timestamp_ntz, ticket_status int, type_ticket int, flag int,
        ticket_status_str string, type_ticket_str string, flag_str string, expired_str string, rider_id bigint,
        rider_name string, seller_id bigint, outlet_name string, amount decimal(12,2), cluster_id bigint,
        cluster_name string, city string, category_id bigint, description string
    """,
)


def ticket_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    window_days: int = 7,
    cycles: int | None = 1,
    interval: timedelta = BOARD.interval,
) -> DataFrame:
    """Refresh the board of tickets closed in the last `window_days` days, `cycles` times (indefinitely if None).

    Tickets have no update timestamp, so each cycle publishes the whole window. Tickets that age out of the
    window stay on the board with their last published values.
    """
    store = open_store(spark, store_dir)
    for cycle_time in schedule_cycles(now, interval, cycles):
        tables = SourceTables(spark, data_dir)
        closed_tickets = _get_tickets_closed_after(
            tables, midnight(cycle_time) - timedelta(days=window_days)
        )
        board = RefreshCycle(BOARD, tables, store.path, cycle_time).publish(
            closed_tickets
        )
    return board


def _get_tickets_closed_after(tables: SourceTables, start: datetime) -> DataFrame:
    riders = tables.riders().select("rider_id", "rider_name")
    outlets = tables.sellers().select("seller_id", "outlet_name")
    clusters = tables.clusters().select("cluster_id", "cluster_name", "city")
    return (
        tables.read("tickets")
        .where(col("closed_date") > to_time_column(start))
        .transform(lookup, riders, "rider_id", "left")
        .transform(lookup, outlets, "seller_id", "left")
        .transform(lookup, clusters, "cluster_id", "left")
        .withColumn("order_date", col("date_raised"))
        .withColumns(label_columns(*TICKET_CODE_COLUMNS))
    )
