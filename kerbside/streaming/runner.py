"""Write a stream to a keyed table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.clock import CYCLE_INTERVAL, utc_now
from kerbside.files import HadoopPath
from kerbside.sinks.heartbeats import HeartbeatStore
from kerbside.sinks.keyed_table import KeyedTable, TableSpec, CommitMetadata
from kerbside.sources.streams import stream_backlog
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store


class StreamJob:
    """Runs a streaming query into a keyed table. The checkpoint is stored in the table's directory to keep the two in sync."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        layout: TableSpec,
        live: bool = False,
    ):
        self.store = open_store(spark, store_dir)
        self.table = KeyedTable(self.store, layout)
        self._data_dir = data_dir
        self._live = live

    def tables(self) -> SourceTables:
        """Return a fresh snapshot of the source tables."""
        return SourceTables(self.store.spark, self._data_dir)

    def source(self, name: str) -> DataFrame:
        return stream_backlog(
            self.tables(), name, self.table.folder / "backlog", self._live
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, CommitMetadata], None] | None = None,
        *,
        heartbeat: bool = False,
    ) -> DataFrame:
        """Upsert each micro-batch, or pass it to `process_batch`, and return the table's contents.

        `process_batch` must commit with the given metadata, which holds the batch ID. Spark replays a batch that was
        interrupted just after its commit, and the ID makes the replay idempotent. Replays still emit the `heartbeat`, if enabled.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            if is_batch_applied(self.table, batch_id):
                # Force evaluation, because Spark only commits the state store when the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                (process_batch or self.table.upsert)(batch_df, {"batch": batch_id})
            if heartbeat:
                HeartbeatStore(self.store).beat(self.table, utc_now())

        run_stream(
            stream_df, self.table.folder / "checkpoint", process_batch_once, self._live
        )
        return self.table.read()


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: HadoopPath,
    process_batch: Callable[[DataFrame, int], None],
    live: bool = False,
) -> None:
    """Pass each micro-batch's new or updated rows to `process_batch` until the input is exhausted or, if `live`, until stopped."""
    trigger = (
        {"processingTime": f"{CYCLE_INTERVAL.total_seconds()} seconds"}
        if live
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint_dir.path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    return batch_id <= table.notes.get("batch", -1)
