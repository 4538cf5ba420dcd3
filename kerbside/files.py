"""Hadoop FileSystem helpers for directories and small metadata files on shared storage. Not used for row data."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A path resolved through the session's Hadoop configuration, the same way Spark resolves it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus((self / pattern)._handle) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def count_numbered(self, format_name: Callable[[int], str]) -> int:
        """Count entries numbered consecutively from 1, using exponential search to avoid a directory listing."""
        count, step = 0, 1
        while step:
            if (self / format_name(count + step)).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def data_files(self, *excluded_prefixes: str) -> dict[str, str]:
        """Return the size and modification time of each file Spark would read here, keyed by relative path."""
        if self.is_file():
            return {"": _file_signature(self._system.getFileStatus(self._handle))}
        signatures = {}
        for status in self._system.listStatus(self._handle):
            name = status.getPath().getName()
            if name.startswith(("_", ".", *excluded_prefixes)):
                continue
            if status.isFile():
                signatures[name] = _file_signature(status)
            else:
                signatures |= {
                    f"{name}/{subpath}": signature
                    for subpath, signature in (self / name).data_files().items()
                }
        return signatures

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def new_folder(self, prefix: str) -> ManagedDirectory:
        """Create a uniquely named subdirectory."""
        directory = ManagedDirectory(
            self.spark, (self / f"{prefix}-{uuid4().hex}").path
        )
        directory.make_folder()
        return directory

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Write a new single-line JSON file, serializing dates and times as ISO 8601 strings."""
        self.write_bytes(_to_json_bytes(value))

    def publish_json(self, name: str, value: Any) -> None:
        self.publish_bytes(name, _to_json_bytes(value))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create or replace a file in this directory, so readers never see a partial write."""
        temp_path = self / f".{name}.{uuid4().hex}"
        temp_path.write_bytes(content)
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(temp_path._handle, (self / name)._handle, rename_options)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _handle(self):
        return self._hadoop("Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedDirectory(HadoopPath):
    """A directory that this run created with `new_folder`. Only these paths can be renamed or deleted."""

    def rename_to(self, target: HadoopPath) -> bool:
        """Atomically rename the directory to `target`. Return False if another writer created `target` first."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            return False
        # If the target was created concurrently, the rename moves this directory inside it.
        return not (target / self.name).exists()

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


def _to_json_bytes(value: Any) -> bytes:
    return json.dumps(value, default=lambda dt: dt.isoformat()).encode()


def _file_signature(status) -> str:
    return f"{status.getLen()}@{status.getModificationTime()}"
