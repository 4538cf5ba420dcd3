"""Heartbeat table for monitoring when each job last completed a cycle and how much it published."""

from datetime import datetime

from pyspark.sql import DataFrame

from kerbside.files import HadoopPath
from kerbside.sinks.keyed_table import KeyedTable

SCHEMA = "board string, cycle_time timestamp_ntz, row_count bigint, column_count int"


def build_heartbeat(table: KeyedTable, cycle_time: datetime) -> dict[str, object]:
    metrics = {"row_count": table.last_written, "column_count": len(table.schema)}
    return {"board": table.layout.name, "cycle_time": cycle_time, **metrics}


class HeartbeatStore:
    """Stores one heartbeat per board or stream. Each job writes its own file, so jobs never block each other."""

    def __init__(self, store: HadoopPath):
        self._folder = store / "heartbeats"

    def beat(self, table: KeyedTable, cycle_time: datetime) -> None:
        """Write a heartbeat for the table's last commit. This runs after the commit, so a failure loses no data."""
        self._folder.publish_json(
            f"{table.layout.name}.json", build_heartbeat(table, cycle_time)
        )

    def read(self) -> DataFrame:
        self._folder.make_folder()
        return self._folder.spark.read.schema(SCHEMA).json(self._folder.path)
