"""Feed archive locations and the state that tracks which extracts have been archived."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbside.files import HadoopPath
from kerbside.sources.schemas import SCHEMAS, Feed, parsed

PARTITION_COLUMN = "stamp_date"

_STATE_FILE = "_archive.json"


@dataclass(frozen=True)
class FeedArchive:
    """A feed's deduplicated record versions in `<parent>/feed_archive/<feed>.parquet`, partitioned by `stamp_date`."""

    parent: HadoopPath
    feed: Feed

    @property
    def root(self) -> HadoopPath:
        return self.parent / "feed_archive"

    @property
    def folder(self) -> HadoopPath:
        return self.root / f"{self.feed.table}.parquet"

    @property
    def schema(self) -> StructType:
        return parsed(f"{SCHEMAS[self.feed.table]}, {PARTITION_COLUMN} date")

    def state(self) -> dict[str, Any]:
        """Return the archive state, in which `archived` is the listing of archived files.

        While partitions are being overwritten, `draft` names a backup of their previous rows.
        """
        state_file = self.folder / _STATE_FILE
        return state_file.read_json() if state_file.exists() else {}

    def note(self, state: dict[str, Any]) -> None:
        self.folder.publish_json(_STATE_FILE, state)

    def read(self) -> DataFrame:
        self.folder.make_folder()
        return self.parent.spark.read.schema(self.schema).parquet(self.folder.path)
