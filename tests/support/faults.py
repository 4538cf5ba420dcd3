"""Fault injection helpers for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kerbside.files import ManagedDirectory, HadoopPath


@contextmanager
def stopped(when: str, target: str) -> Iterator[None]:
    """Inject a failure 'before' or 'after' a directory is renamed to a path ending in `target`.

    Assert that the fault is triggered and that the block raises.
    """
    original_rename = ManagedDirectory.rename_to
    failed_paths = []

    def failing_rename(directory: ManagedDirectory, path: HadoopPath) -> bool:
        if not path.path.endswith(target):
            return original_rename(directory, path)
        if when == "after":
            original_rename(directory, path)
        failed_paths.append(path)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(ManagedDirectory, "rename_to", failing_rename)
        yield
    assert failed_paths, exc_info.value


def commit_path(table_name: str, commit_number: int) -> str:
    return f"{table_name}/commits/{commit_number:010d}"
