"""Incremental sync of a stored board to the dashboards' search index."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kerbside.files import HadoopPath
from kerbside.plans.boards.refresh import BOARDS
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sinks.publishing import publish_changes
from kerbside.sinks.search_index import HttpTransport, SearchIndex


def publish_board(
    spark: SparkSession,
    store_dir: str,
    *,
    board: str,
    url: str,
    index: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish a board's rows that changed since the last call to `index` (default: the board name) at `url`."""
    table = KeyedTable(HadoopPath(spark, store_dir), BOARDS[board])
    return publish_changes(
        table, SearchIndex(index or board, HttpTransport(url, headers or {}))
    )
