"""Detect a table's new rows by tracking which files have arrived.

A high-water mark on timestamps or IDs is unreliable: late rows fall below it, and clock skew can advance it
past rows that have not arrived yet.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from kerbside.files import HadoopPath

# Incremental extracts are immutable subfolders with this prefix, numbered consecutively from 1.
EXTRACT_PREFIX = "changes"


def extract_name(number: int, prefix: str = EXTRACT_PREFIX) -> str:
    return f"{prefix}-{number:010d}"


class FileListing(NamedTuple):
    """A JSON-serializable snapshot of a table's files, which a job can checkpoint with its results.

    `extracts` is only a count, so the listing does not grow with each poll. `files` maps every other file to
    its size and modification time.
    """

    extracts: int
    files: Mapping[str, str]

    @classmethod
    def of(cls, table_path: HadoopPath) -> FileListing:
        return cls(
            table_path.count_numbered(extract_name),
            table_path.data_files(f"{EXTRACT_PREFIX}-"),
        )

    @classmethod
    def from_json(cls, serialized: list | None) -> FileListing | None:
        return cls(*serialized) if serialized else None

    def extends(self, previous: FileListing | None) -> bool:
        """Return whether nothing in the `previous` listing has been rewritten. Deleted files are allowed."""
        return (
            previous is not None
            and self.extracts >= previous.extracts
            and all(
                self.files.get(name, fingerprint) == fingerprint
                for name, fingerprint in previous.files.items()
            )
        )

    def beyond(self, previous: FileListing) -> list[str]:
        """Return the extracts and files added since the `previous` listing, as paths relative to the table."""
        new_extracts = [
            extract_name(number + 1)
            for number in range(previous.extracts, self.extracts)
        ]
        return new_extracts + [
            name for name in self.files if name not in previous.files
        ]


EMPTY_LISTING = FileListing(0, {})
