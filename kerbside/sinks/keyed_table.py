"""Merge-on-read upserts for plain Parquet, which has no MERGE support.

Each change is written as a new Parquet folder (a part) under `rows/`, so write cost scales with the change size.
A small manifest under `commits/` then lists the parts that make up the table, together with the job's commit
metadata, such as its feed offset. The manifest is published by a single atomic rename, so readers never see
a partial change and the data and offset always stay consistent.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit, raise_error
from pyspark.sql.types import StructType

from kerbside.files import HadoopPath
from kerbside.operators.joins import KeySet
from kerbside.operators.ranking import latest_per_key
from kerbside.sources.schemas import validate_schema, parsed

# System columns stored with every row: its commit number, and a flag that is false for tombstones (deleted keys).
COMMIT_COLUMN = "_commit"
PRESENT = "_present"

CommitMetadata = Mapping[str, Any]

# Maps each part's folder name to its row count, oldest first.
Parts = Mapping[str, int]


class ConcurrentWriterError(RuntimeError):
    """Another writer has committed to the table since this one opened it."""


class ChangeHistoryExpiredError(LookupError):
    """The requested changes are outside the retention window, so the consumer must reload the full table."""


@dataclass(frozen=True, kw_only=True)
class TableSpec:
    """The name, primary key and schema of a keyed table.

    The last write wins unless `version` names a column. In that case the highest version wins regardless of
    arrival order, and rows cannot be deleted. Writers of an `insert_only` table must never write the same
    key twice. `id_separator` joins the key columns in document IDs.
    """

    name: str
    key: Sequence[str]
    schema: str
    version: str | None = None
    insert_only: bool = False
    id_separator: str = "_"


class KeyedTable:
    """A table with one row per key. An instance sees the snapshot it opened plus its own commits.

    The first commit creates the table. If two instances write concurrently, the second to commit fails.
    """

    max_parts = 16
    # Tombstone retention for change consumers, in commits (about a week of cycles).
    removals_kept = 10_000

    def __init__(self, store: HadoopPath, spec: TableSpec):
        self.layout = spec
        self.folder = store / spec.name
        self.schema = parsed(spec.schema)
        self._precedence = (
            [spec.version, COMMIT_COLUMN] if spec.version else [COMMIT_COLUMN]
        )
        initial_state = {
            "number": 0,
            "parts": {},
            "written": 0,
            "notes": {},
            "schema": self.schema.jsonValue(),
        }
        self._state = _read_latest_commit(self.folder) or initial_state
        validate_schema(
            self.folder.path, StructType.fromJson(self._state["schema"]), self.schema
        )

    @property
    def commit_number(self) -> int:
        """The latest commit number, or 0 if the table does not exist yet."""
        return self._state["number"]

    @property
    def notes(self) -> CommitMetadata:
        """The job's metadata from the last commit, as JSON values."""
        return self._state["notes"]

    @property
    def last_written(self) -> int:
        """The number of keys written by the last commit."""
        return self._state["written"]

    def read(self, ids: KeySet | None = None, where: Column | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to those with one of `ids` in a key column.

        `where` is applied before deduplication, so if it matches a row it must also match all later rows for that key.
        """
        return (
            self._resolve(self._state["parts"], ids, where)
            .where(PRESENT)
            .drop(COMMIT_COLUMN, PRESENT)
        )

    def changes_since(self, commit_number: int) -> DataFrame:
        """Return each key's latest upsert or delete after `commit_number`, including `_commit` and `_present`."""
        if 0 < commit_number < self.commit_number - self.removals_kept:
            raise ChangeHistoryExpiredError(
                f"{self.layout.name} no longer knows all removals after commit {commit_number}"
            )
        is_new = col(COMMIT_COLUMN) > commit_number
        parts = self._state["parts"]
        new_parts = {
            name: row_count
            for name, row_count in parts.items()
            if _parse_commit_number(name) > commit_number
        }
        # Older parts only matter for versioned tables, where an earlier row can have a higher version.
        if new_parts == parts or not self.layout.version:
            return self._resolve(new_parts).where(is_new)
        return self._resolve(
            parts, KeySet(self._scan(new_parts).where(is_new), self.layout.key[0])
        ).where(is_new)

    def history(self, metadata_schema: str) -> DataFrame:
        """Return the commit metadata, one row per commit."""
        commits_folder = self.folder / "commits"
        commits_folder.make_folder()
        reader = commits_folder.spark.read.schema(f"notes struct<{metadata_schema}>")
        return reader.json(commits_folder.path, recursiveFileLookup=True).select(
            "notes.*"
        )

    def upsert(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        deleted: DataFrame | Column | None = None,
    ) -> None:
        """Upsert `df`, which must have one row per key.

        `deleted` is either a predicate marking rows of `df` as deletes, or a DataFrame of keys to delete unless
        they are also in `df`. A type mismatch or a null in a NOT NULL column raises and leaves the table unchanged.
        """
        if deleted is not None and self.layout.version:
            raise ValueError(
                f"{self.layout.name} keeps versions, so its rows cannot be deleted"
            )
        changes_df = self._conform(
            df,
            present=~deleted.eqNullSafe(True) if isinstance(deleted, Column) else True,
        )
        if isinstance(deleted, DataFrame):
            tombstones_df = deleted.select(
                *self.layout.key, *self._marks(present=False)
            )
            changes_df = latest_per_key(
                changes_df.unionByName(tombstones_df, allowMissingColumns=True),
                self.layout.key,
                [PRESENT],
            )
        self._commit(self._compacted(), self._write(changes_df), metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._commit({}, self._write(self._conform(df)), metadata)

    def upsert_in_steps(
        self, df: DataFrame, step: Column, steps: Sequence[tuple[int, CommitMetadata]]
    ) -> None:
        """Write several upserts in one pass, then commit them sequentially.

        `step` is the zero-based index of each row's upsert. `steps` gives each upsert's row count and commit metadata.
        """
        folder_name = (
            (self.folder / "rows").new_folder(f"{self.commit_number + 1:010d}").name
        )
        staged_df = (
            self._conform(df, step)
            .withColumn("commit", col(COMMIT_COLUMN))
            .hint("rebalance", "commit")
        )
        staged_df.write.mode("append").partitionBy("commit").parquet(
            self._part_path(folder_name)
        )
        for row_count, metadata in steps:
            added_parts = (
                {f"{folder_name}/commit={self.commit_number + 1}": row_count}
                if row_count
                else {}
            )
            self._commit(self._compacted(), added_parts, metadata)

    def _conform(
        self, df: DataFrame, step: Column | int = 0, present: Column | bool = True
    ) -> DataFrame:
        validate_schema(self.layout.name, df.schema, self.schema)
        columns = [
            (
                name
                if field.nullable
                else coalesce(name, raise_error(f"{name} must not be null")).alias(name)
            )
            for name, field in zip(self.schema.names, self.schema)
        ]
        return df.select(*columns, *self._marks(step, present))

    def _marks(
        self, step: Column | int = 0, present: Column | bool = True
    ) -> list[Column]:
        commit_number = lit(step + self.commit_number + 1).cast("bigint")
        return [commit_number.alias(COMMIT_COLUMN), lit(present).alias(PRESENT)]

    def _part_path(self, name: str) -> str:
        return (self.folder / "rows" / name).path

    def _scan(
        self,
        parts: Parts | Sequence[str],
        ids: KeySet | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.layout.schema}, {COMMIT_COLUMN} bigint, {PRESENT} boolean"
        )
        df = reader.parquet(*map(self._part_path, parts))
        if not parts:
            return df.where(lit(False))
        if where is not None:
            df = df.where(where | ~col(PRESENT))
        return df if ids is None else ids.restrict(df)

    def _resolve(
        self, parts: Parts, ids: KeySet | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read `parts` and deduplicate them to the latest row per key."""
        if len(parts) <= 1 or self.layout.insert_only:
            return self._scan(parts, ids, where)
        base_part, *delta_parts = parts
        if (
            ids is not None
            or where is not None
            or parts[base_part] < 10 * sum(parts[name] for name in delta_parts)
        ):
            return latest_per_key(
                self._scan(parts, ids, where), self.layout.key, self._precedence
            )
        # Most rows in the base part are unchanged, so only sort and deduplicate keys that appear in the deltas.
        base_df = self._scan([base_part])
        delta_df = self._scan(delta_parts)
        join_condition = reduce(
            operator.and_,
            [base_df[name].eqNullSafe(delta_df[name]) for name in self.layout.key],
        )
        candidates_df = base_df.join(delta_df, join_condition, "left_semi").unionByName(
            delta_df
        )
        latest_df = latest_per_key(candidates_df, self.layout.key, self._precedence)
        return base_df.join(delta_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _write(self, df: DataFrame) -> Parts:
        """Write `df` as a new part, which stays invisible to readers until it is committed."""
        folder = (self.folder / "rows").new_folder(f"{self.commit_number + 1:010d}")
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.mode("append").parquet(
            folder.path
        )
        if row_count := observation.get["rows"]:
            return {folder.name: row_count}
        folder.remove()
        return {}

    def _compacted(self) -> Parts:
        """Return the table's parts, compacting the newest into one at `max_parts`. Much larger parts are left as is."""
        retained_parts = dict(self._state["parts"])
        parts_to_compact = {}
        if len(retained_parts) < self.max_parts:
            return retained_parts
        while retained_parts and (
            len(parts_to_compact) < 2
            or next(reversed(retained_parts.values()))
            <= 2 * sum(parts_to_compact.values())
        ):
            parts_to_compact = dict(
                [retained_parts.popitem(), *parts_to_compact.items()]
            )
        compacted_df = self._resolve(parts_to_compact)
        if not retained_parts:
            compacted_df = compacted_df.where(
                col(PRESENT)
                | (col(COMMIT_COLUMN) > self.commit_number - self.removals_kept)
            )
        return retained_parts | self._write(compacted_df.orderBy(*self.layout.key))

    def _commit(
        self, retained_parts: Parts, added_parts: Parts, metadata: CommitMetadata | None
    ) -> None:
        number = self.commit_number + 1
        state_updates = {
            "number": number,
            "parts": {**retained_parts, **added_parts},
            "written": sum(added_parts.values()),
        }
        staging_folder = (self.folder / "commits").new_folder("_draft")
        (staging_folder / "table.json").write_json(
            self._state
            | state_updates
            | ({} if metadata is None else {"notes": metadata})
        )
        if not staging_folder.rename_to(_commit_folder(self.folder, number)):
            staging_folder.remove()
            raise ConcurrentWriterError(f"{self.folder.path} has another writer")
        self._state = (_commit_folder(self.folder, number) / "table.json").read_json()


def list_unreferenced_folders(table_folder: HadoopPath) -> list[str]:
    """List data folders superseded by later commits. They are safe to delete once no reader uses an older snapshot."""
    state = _read_latest_commit(table_folder) or {"number": 0, "parts": {}}
    referenced_names = {name.partition("/")[0] for name in state["parts"]}
    data_folder = table_folder / "rows"
    candidate_names = [
        name
        for name in data_folder.glob("*")
        if int(name.partition("-")[0]) <= state["number"]
    ]
    return [
        (data_folder / name).path
        for name in candidate_names
        if name not in referenced_names
    ]


def _parse_commit_number(part_name: str) -> int:
    """Return the number of the commit that added a part. No row in the part has a higher commit number."""
    return int(part_name.partition("/commit=")[2] or part_name.partition("-")[0])


def _commit_name(number: int) -> str:
    return f"commits/{number:010d}"


def _commit_folder(table_folder: HadoopPath, number: int) -> HadoopPath:
    return table_folder / _commit_name(number)


def _read_latest_commit(table_folder: HadoopPath) -> dict | None:
    number = table_folder.count_numbered(_commit_name)
    return (
        (_commit_folder(table_folder, number) / "table.json").read_json()
        if number
        else None
    )
