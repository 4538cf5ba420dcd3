"""Incrementally sync a keyed table to a search index."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kerbside.functions.times import EPOCH, MICROSECOND
from kerbside.sinks import heartbeats
from kerbside.sinks.documents import document, document_id
from kerbside.sinks.keyed_table import COMMIT_COLUMN, PRESENT, KeyedTable, TableSpec
from kerbside.sinks.search_index import RECEIPT_SCHEMA, Document, SearchIndex, Transport
from kerbside.sources.schemas import parsed

HEARTBEAT_INDEX = "heartbeats"


def publish_changes(table: KeyedTable, index: SearchIndex) -> DataFrame:
    """Send unpublished upserts and deletes to the index, using the key as document ID, and return a receipt for each.

    The receipts are committed atomically with the source table's commit number, which acts as the checkpoint.
    On failure the checkpoint does not advance, so the next call resends the same rows.
    """
    receipts_table = KeyedTable(
        table.folder / "published",
        TableSpec(name=index.name, key=["doc_id"], schema=RECEIPT_SCHEMA),
    )
    documents_df = table.changes_since(receipts_table.notes.get("commit", 0)).select(
        document_id(table.layout.key, table.layout.id_separator).alias("doc_id"),
        col(COMMIT_COLUMN).alias("version"),
        when(col(PRESENT), document(table.schema)).alias("document"),
    )
    index.declare_fields(table.schema)
    receipts_table.replace(index.publish(documents_df), {"commit": table.commit_number})
    return receipts_table.read()


def publish_heartbeat(
    table: KeyedTable, cycle_time: datetime, transport: Transport
) -> None:
    """Publish a heartbeat for the table's last commit to the heartbeat index, using the table name as document ID."""
    heartbeat_json = json.dumps(
        heartbeats.build_heartbeat(table, cycle_time), default=datetime.isoformat
    )
    index = SearchIndex(HEARTBEAT_INDEX, transport)
    index.declare_fields(parsed(heartbeats.SCHEMA))
    index.send(
        [
            Document(
                table.layout.name, (cycle_time - EPOCH) // MICROSECOND, heartbeat_json
            )
        ]
    )
