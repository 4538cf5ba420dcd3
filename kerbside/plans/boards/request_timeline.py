"""Request timeline board: each parcel's current status and the time it entered each state."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.clock import AS_OF
from kerbside.functions.codes import REQUEST_CODE_COLUMNS, label_columns
from kerbside.functions.parcels import STATE_TIME_COLUMNS_DDL, state_time_aggregates
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import latest_per_key
from kerbside.plans.boards.cycle import Board, RefreshCycle
from kerbside.sources.schemas import REQUEST_FEED, STATE_LOG
from kerbside.sources.tables import SourceTables

BOARD = Board(
    name="request_timeline_board",
    key=["request_id"],
    feeds=[REQUEST_FEED, STATE_LOG],
    look_back=lambda start: start - timedelta(days=1),
    lookups=["riders", "service_clusters"],
    schema=f"""
        request_id bigint NOT NULL, client_order_id string, awb_number string, customer_city string,
        customer_state string, cluster_id bigint, order_date date, scheduled_date date, request_status int,
        request_status_str string, request_source int, request_source_str string, creation_date timestamp_ntz,
        last_updated timestamp_ntz, client_id bigint, dispatch_center_id bigint, rider_id bigint,
        runsheet_id bigint, hub_name string, dispatch_center_name string, {STATE_TIME_COLUMNS_DDL}
    """,
)


def request_timeline_board(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = AS_OF,
    first_position: datetime | None = None,
) -> DataFrame:
    """Refresh the parcel board with the latest time each parcel entered each of the twenty states.

    A parcel is included once it has a known hub, dispatch centre and rider. Parcels that changed or were
    scanned are recomputed from their full state log, since request updates often lag behind scan events.
    """
    tables = SourceTables(spark, data_dir)
    cycle = RefreshCycle(BOARD, tables, store_dir, now, first_position)
    changed_ids = cycle.changed_ids()
    clusters = tables.clusters().select("cluster_id", "cluster_name")
    hubs = clusters.toDF("hub_id", "hub_name")
    dispatch_centers = clusters.toDF("dispatch_center_id", "dispatch_center_name")
    timelines = (
        tables.feed(STATE_LOG, changed_ids)
        .groupBy("request_id")
        .agg(*state_time_aggregates())
    )
    return cycle.publish(
        tables.feed(REQUEST_FEED, changed_ids)
        .transform(lookup, hubs, "hub_id", "inner")
        .transform(lookup, dispatch_centers, "dispatch_center_id", "inner")
        .transform(lookup, tables.riders().select("rider_id"), "rider_id", "left_semi")
        .transform(latest_per_key, [REQUEST_FEED.key], [REQUEST_FEED.stamp])
        .join(timelines, "request_id", "left")
        .withColumns(label_columns(*REQUEST_CODE_COLUMNS))
    )
