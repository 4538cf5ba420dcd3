"""Helpers for building source tables row by row in tests."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.files import HadoopPath
from kerbside.sources.schemas import SCHEMAS
from tests.support.compare import assert_same_rows, collect_sorted_rows


class SourceFolder:
    """A directory of initially empty source tables with a sibling store. Each `add` writes a new Parquet file."""

    def __init__(self, root: Path):
        self.data_dir = str(root / "data")
        self.store_dir = str(root / "store")
        self._numbers = count()
        for name in SCHEMAS:
            self.folder_of(name).mkdir(parents=True)
            self.add(name, [])

    def folder_of(self, name: str) -> Path:
        return Path(self.data_dir, f"{name}.parquet")

    def add(self, name: str, rows: Sequence[Mapping], subfolder: str = "") -> None:
        """Append rows to a table, filling omitted columns with nulls."""
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
        temp_path = self.folder_of(name) / subfolder / ".draft"
        temp_path.parent.mkdir(exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"part-{next(self._numbers):05d}.parquet"))

    def add_numbered(self, name: str, rows: Sequence[Mapping], **defaults) -> None:
        """Append rows with sequential IDs from 1 in the first column, using `defaults` for omitted columns."""
        id_column = SCHEMAS[name].split()[0]
        self.add(
            name,
            [
                {id_column: row_id, **defaults, **row}
                for row_id, row in enumerate(rows, start=1)
            ],
        )

    def add_orders(self, *rows: Mapping, **defaults) -> None:
        """Append one order version per row, with sequential IDs from 1. Row values override the default order."""
        base_order = order(0, at("13:00"), **defaults)
        del base_order["order_id"]
        self.add_numbered("delivery_orders", rows, **base_order)

    def add_one_of_each(self, chain_id: int = 1) -> None:
        """Add the seller, rider and cluster dimension rows that `order` and `ping` reference by default."""
        centre = {"latitude": 12.5, "longitude": 77.5}
        profile = {"first_name": "Ana", "last_name": "Lind", "rider_role": "FT"}
        self.add(
            "service_clusters",
            [{"cluster_id": 2, "cluster_name": "Alvora", "city": "KVR"} | centre],
        )
        self.add(
            "sellers",
            [
                {
                    "seller_id": 2,
                    "outlet_name": "Deli",
                    "chain_id": chain_id,
                    "address": centre,
                }
            ],
        )
        self.add(
            "riders",
            [
                {
                    "rider_id": 2,
                    "cluster_id": 2,
                    "rider_status": 1,
                    "app_version": 20,
                    "profile": profile,
                }
            ],
        )

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        """Run a job against these source tables and this store."""
        return job(self.spark, self.data_dir, self.store_dir, **options)

    def expect(self, report: Callable[..., DataFrame], *expected_rows: tuple) -> None:
        """Assert that running the report on these tables returns exactly `expected_rows`, in any order."""
        assert_same_rows(
            collect_sorted_rows(report(self.spark, self.data_dir)), expected_rows
        )

    @property
    def spark(self) -> SparkSession:
        return SparkSession.active()

    @property
    def store(self) -> HadoopPath:
        return HadoopPath(self.spark, self.store_dir)


def at(time_of_day: str, day: int = 17) -> datetime:
    """Build a timestamp from a time such as '09:30' or '09:30:00.5' and a day number, where 1 is 2025-03-01."""
    return datetime.fromisoformat(f"2025-03-01T{time_of_day}") + timedelta(days=day - 1)


def order(order_id: int, last_updated: datetime, **overrides) -> dict:
    """Build an order version for seller, rider and cluster 2, placed and scheduled at 08:00 on the update day."""
    order_time = at("08:00", last_updated.day)
    defaults = {
        "order_status": 1,
        "order_source": 0,
        "order_time": order_time,
        "scheduled_time": order_time,
    }
    foreign_keys = {"seller_id": 2, "rider_id": 2, "cluster_id": 2}
    return (
        {"order_id": order_id, "last_updated": last_updated}
        | defaults
        | foreign_keys
        | overrides
    )


def ping(
    location_id: int,
    time: datetime,
    rider_id: int = 2,
    latitude: float = 12.5,
    longitude: float = 77.5,
) -> dict:
    position = {"latitude": latitude, "longitude": longitude}
    return {
        "location_id": location_id,
        "rider_id": rider_id,
        "update_timestamp": time,
    } | position
