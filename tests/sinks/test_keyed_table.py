import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from kerbside.files import HadoopPath
from kerbside.jobs import superseded_folders
from kerbside.operators.joins import KeySet
from kerbside.sinks.keyed_table import (
    ConcurrentWriterError,
    ChangeHistoryExpiredError,
    KeyedTable,
    TableSpec,
)
from kerbside.sources.schemas import SchemaMismatchError
from tests.support.compare import assert_same_rows, collect_sorted_rows

UNVERSIONED_SPEC = TableSpec(
    name="things", key=["id"], schema="id int, stamp int NOT NULL, note string"
)
VERSIONED_SPEC = replace(UNVERSIONED_SPEC, version="stamp")


@pytest.fixture
def store(spark, tmp_path):
    return HadoopPath(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id int, stamp int, note string"
    )


def test_unversioned_upsert_overwrites_entire_row(store, rows):
    table = KeyedTable(store, UNVERSIONED_SPEC)
    table.upsert(rows((1, 5, "old"), (2, 5, "kept"), (None, 5, "old")))
    table.upsert(rows((1, 4, None), (None, 4, "new")), {"position": 7})
    reopened = KeyedTable(store, UNVERSIONED_SPEC)
    assert collect_sorted_rows(reopened.read()) == [
        (1, 4, None),
        (2, 5, "kept"),
        (None, 4, "new"),
    ]
    assert (reopened.notes, reopened.last_written) == ({"position": 7}, 2)


def test_versioned_upsert_ignores_older_versions(store, rows):
    table = KeyedTable(store, VERSIONED_SPEC)
    table.upsert(rows(*[(key, 5, "first") for key in range(30)]))
    table.upsert(rows((1, 4, "late"), (2, 6, "newer")))
    assert collect_sorted_rows(table.read().where("id < 3")) == [
        (0, 5, "first"),
        (1, 5, "first"),
        (2, 6, "newer"),
    ]
    assert collect_sorted_rows(table.changes_since(1)) == [(2, 6, "newer", 2, True)]
    with pytest.raises(ValueError, match="cannot be deleted"):
        table.upsert(rows(), deleted=rows((1, 0, None)))


def test_random_upserts_and_deletes_match_dict_model_across_compactions(
    store, rows, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "max_parts", 3)
    table, rng, expected, last_modified = (
        KeyedTable(store, UNVERSIONED_SPEC),
        random.Random(1),
        {},
        {},
    )
    for batch_id, batch_size in enumerate([60, 2, 1, 3, 0, 2, 30, 1, 2]):
        upserts = {
            key: (key, batch_id, None) for key in rng.sample(range(70), batch_size)
        }
        deleted_keys = rng.sample(range(70), 2)
        table.upsert(
            rows(*upserts.values()),
            deleted=rows(*[(key, 0, None) for key in deleted_keys]),
        )
        expected = {
            key: row for key, row in expected.items() if key not in deleted_keys
        } | upserts
        last_modified |= dict.fromkeys([*upserts, *deleted_keys], batch_id)
        assert_same_rows(collect_sorted_rows(table.read()), expected.values())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    changes_df = table.changes_since(6).select("id", "_present")
    assert dict(changes_df.collect()) == {
        key: key in expected for key, batch_id in last_modified.items() if batch_id >= 6
    }
    key_filter = KeySet(rows(*[(key, 0, None) for key in range(10)]), "id")
    assert_same_rows(
        collect_sorted_rows(table.read(key_filter)),
        [row for key, row in expected.items() if key < 10],
    )


def test_full_compaction_purges_expired_tombstones(store, rows, monkeypatch):
    monkeypatch.setattr(KeyedTable, "max_parts", 2)
    monkeypatch.setattr(KeyedTable, "removals_kept", 1)
    table = KeyedTable(store, UNVERSIONED_SPEC)
    for key in (1, 2, 3):
        table.upsert(
            rows((0, key, "kept"), (key, key, None)), deleted=col("note").isNull()
        )
    assert collect_sorted_rows(table.changes_since(0).select("id", "_present")) == [
        (0, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted_rows(table.changes_since(2).select("id", "_present")) == [
        (0, True),
        (3, False),
    ]
    with pytest.raises(ChangeHistoryExpiredError):
        table.changes_since(1)


def test_changes_since_scans_only_newer_files(store, rows):
    table = KeyedTable(store, UNVERSIONED_SPEC)
    table.upsert(rows((1, 0, "old"), (2, 0, "old")))
    old_files = set(table.read().inputFiles())
    table.upsert_in_steps(
        rows((1, 0, "new"), (3, 1, "newest")), col("stamp"), [(1, {}), (1, {})]
    )
    assert collect_sorted_rows(table.changes_since(1)) == [
        (1, 0, "new", 2, True),
        (3, 1, "newest", 3, True),
    ]
    assert collect_sorted_rows(table.changes_since(2)) == [(3, 1, "newest", 3, True)]
    assert old_files.isdisjoint(table.changes_since(1).inputFiles())


def test_reads_are_snapshot_isolated(store, rows):
    table = KeyedTable(store, UNVERSIONED_SPEC)
    table.upsert(rows((1, 1, "before")))
    snapshot_df = table.read()
    table.replace(rows((2, 1, "after")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1, "before")],
        [(2, 1, "after")],
    )


def test_second_concurrent_writer_fails(store, rows):
    first_writer = KeyedTable(store, UNVERSIONED_SPEC)
    second_writer = KeyedTable(store, UNVERSIONED_SPEC)
    first_writer.upsert(rows((1, 1, "first")))
    with pytest.raises(ConcurrentWriterError):
        second_writer.upsert(rows((1, 1, "second")))
    assert collect_sorted_rows(KeyedTable(store, UNVERSIONED_SPEC).read()) == [
        (1, 1, "first")
    ]


def test_schema_violation_leaves_data_and_metadata_unchanged(spark, store, rows):
    table = KeyedTable(store, UNVERSIONED_SPEC)
    table.upsert(rows((1, 1, "good")), {"position": 1})
    with pytest.raises(PySparkException, match="stamp must not be null"):
        table.upsert(rows((2, 2, "good"), (3, None, "bad")), {"position": 2})
    with pytest.raises(SchemaMismatchError, match="note should be string but is int"):
        table.upsert(
            spark.sql("SELECT 1 AS id, 1 AS stamp, 1 AS note"), {"position": 2}
        )
    reopened = KeyedTable(store, UNVERSIONED_SPEC)
    assert (collect_sorted_rows(reopened.read()), reopened.notes) == (
        [(1, 1, "good")],
        {"position": 1},
    )


def test_empty_first_commit_persists_schema(store, rows):
    KeyedTable(store, UNVERSIONED_SPEC).upsert(rows())
    assert KeyedTable(store, UNVERSIONED_SPEC).read().columns == ["id", "stamp", "note"]
    with pytest.raises(SchemaMismatchError):
        KeyedTable(store, replace(UNVERSIONED_SPEC, schema="id bigint"))


def test_superseded_folders_are_listed_but_not_deleted(spark, store, rows):
    table = KeyedTable(store, UNVERSIONED_SPEC)
    table.upsert(rows((1, 1, "old")))
    old_file = table.read().inputFiles()[0]
    table.replace(rows((1, 2, "new")))
    (table.folder / "rows").new_folder("0000000003")
    ((table_name, folder),) = superseded_folders(spark, store.path).collect()
    assert (
        table_name == "things"
        and folder in old_file
        and HadoopPath(spark, old_file).exists()
    )
