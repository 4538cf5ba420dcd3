from datetime import timedelta
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from kerbside.clock import AS_OF, schedule_cycles
from kerbside.files import HadoopPath
from kerbside.workspace import materialize, create_scratch_folder, scratch_scope


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_df = materialize(spark.range(1), "kept")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "passing")
        assert scoped_folder.exists()
    assert not scoped_folder.exists() and unscoped_df.count() == 1


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(fake_spark, "anything")


def test_publish_json_overwrites_existing_file_and_leaves_no_temp_file(spark, tmp_path):
    folder = HadoopPath(spark, str(tmp_path))
    folder.publish_json("state.json", {"run": 1})
    folder.publish_json("state.json", {"run": 2, "at": AS_OF})
    assert (folder / "state.json").read_json() == {
        "run": 2,
        "at": "2025-03-17T14:00:00",
    }
    assert folder.glob("*") == ["state.json"]


def test_rename_to_fails_when_destination_exists(spark, tmp_path):
    parent = HadoopPath(spark, str(tmp_path))
    first = parent.new_folder("draft")
    second = parent.new_folder("draft")
    assert [first.rename_to(parent / "final"), second.rename_to(parent / "final")] == [
        True,
        False,
    ]
    assert Path(second.path).exists()


def test_schedule_cycles_starts_at_given_time_and_respects_interval():
    interval = timedelta(milliseconds=20)
    first, second, third = schedule_cycles(AS_OF, interval, 3)
    assert first == AS_OF
    assert min(second - first, third - second) >= interval * 0.9


def test_unbounded_schedule_ends_when_stop_event_is_set():
    stop_event = Event()
    cycle_times = schedule_cycles(AS_OF, timedelta(hours=1), None, stop_event)
    next(cycle_times)
    stop_event.set()
    assert list(cycle_times) == []
