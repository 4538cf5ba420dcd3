"""Publishing tests using a file-backed fake index, which Spark tasks can write to without opening a port."""

import io
import json
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib import request
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

import tests
from kerbside.files import HadoopPath
from kerbside.functions.geo import GEO_POINT_TYPE
from kerbside.jobs import publish_board
from kerbside.sinks import search_index
from kerbside.sinks.keyed_table import KeyedTable, TableSpec
from kerbside.sinks.publishing import publish_changes
from kerbside.sinks.search_index import (
    Document,
    HttpTransport,
    PublishError,
    SearchIndex,
)
from tests.support.compare import collect_sorted_rows

cloudpickle.register_pickle_by_value(tests)

DAY = date(2025, 3, 17)
TABLE_SPEC = TableSpec(
    name="map",
    key=["id", "day"],
    schema=f"id bigint, day date, note string, km double, spot {GEO_POINT_TYPE}",
)


@dataclass(frozen=True)
class FakeSearchIndex:
    """Fake index that stores documents as files.

    A document's `note` field can trigger a one-time timeout, 429 or version conflict, or a permanent 400.
    """

    folder: Path

    def __call__(self, method: str, path: str, body: str) -> tuple[int, str]:
        if method == "POST":
            lines = map(json.loads, body.splitlines())
            items = [
                (
                    {"index": self._store(action, next(lines))}
                    if "index" in action
                    else {"delete": self._delete(action)}
                )
                for action in lines
            ]
            return 200, json.dumps({"items": items})
        if not path.endswith("_mapping") and not self._first_time("created"):
            return 400, '{"error": {"type": "resource_already_exists_exception"}}'
        (self.folder / "mapping").write_text(body)
        return 200, "{}"

    def read(self, name: str) -> dict:
        return json.loads((self.folder / name).read_text())

    def _store(self, action: dict, document: dict) -> dict:
        if document["note"] == "slow" and self._first_time("timed-out"):
            raise TimeoutError("timed out")
        if document["note"] == "busy" and self._first_time("turned-away"):
            return {"status": 429}
        if document["note"] == "outdated" and self._first_time("conflict"):
            return {"status": 409, "error": "version conflict"}
        if document["note"] == "bad":
            return {"status": 400, "error": "unreadable"}
        (self.folder / action["index"]["_id"]).write_text(json.dumps(document))
        return {"status": 201}

    def _delete(self, action: dict) -> dict:
        doc_path = self.folder / action["delete"]["_id"]
        status = 200 if doc_path.exists() else 404
        doc_path.write_text("null")
        return {"status": status}

    def _first_time(self, event: str) -> bool:
        seen = (self.folder / event).exists()
        (self.folder / event).touch()
        return not seen


@pytest.fixture
def service(tmp_path):
    (tmp_path / "index").mkdir()
    return FakeSearchIndex(tmp_path / "index")


@pytest.fixture
def publish(spark, tmp_path, service):
    table = KeyedTable(HadoopPath(spark, str(tmp_path)), TABLE_SPEC)

    def upsert_and_publish(*rows):
        table.upsert(
            spark.createDataFrame(list(rows), TABLE_SPEC.schema).coalesce(1),
            deleted=col("note") == "gone",
        )
        return collect_sorted_rows(
            publish_changes(table, SearchIndex("map", service, first_pause_seconds=0))
        )

    return upsert_and_publish


def test_publishes_only_changed_rows_by_key_with_explicit_nulls(publish, service):
    assert (
        len(publish((1, DAY, "one", 1.5, (12.9, 77.6)), (2, DAY, "two", 2.5, None)))
        == 2
    )
    field_types = {
        name: field["type"]
        for name, field in service.read("mapping")["mappings"]["properties"].items()
    }
    assert field_types == {
        "id": "long",
        "day": "date",
        "note": "keyword",
        "km": "double",
        "spot": "geo_point",
    }
    assert publish((2, DAY, None, float("nan"), None)) == [("2_2025-03-17", 2, 201, 1)]
    assert service.read("1_2025-03-17")["spot"] == {"lat": 12.9, "lon": 77.6}
    assert service.read("2_2025-03-17") == {
        "id": 2,
        "day": "2025-03-17",
        "note": None,
        "km": None,
        "spot": None,
    }
    assert publish() == []


def test_deletes_propagate_to_index(publish, service):
    publish((1, DAY, "one", None, None))
    results = publish((1, DAY, "gone", None, None), (2, DAY, "gone", None, None))
    assert [status for _, _, status, _ in results] == [200, 404]
    assert service.read("1_2025-03-17") is None


def test_retries_on_timeout_and_throttling(publish):
    results = publish((1, DAY, "slow", None, None), (2, DAY, "busy", None, None))
    assert [attempts for *_, attempts in results] == [2, 3]


def test_throttled_document_does_not_block_later_requests(spark, service):
    rows = [
        (str(key), 1, json.dumps({"note": "fine" if key else "busy"}))
        for key in range(6)
    ]
    documents_df = spark.createDataFrame(rows, Document._fields).coalesce(1)
    results = (
        SearchIndex("map", service, documents_per_request=2)
        .publish(documents_df)
        .collect()
    )
    assert [(row.doc_id, row.attempts) for row in results] == [
        *[(doc_id, 1) for doc_id in "12345"],
        ("0", 2),
    ]


def test_backs_off_until_overloaded_index_recovers(monkeypatch):
    events = []

    def throttling_transport(method, path, body):
        ids = [json.loads(line)["delete"]["_id"] for line in body.splitlines()]
        events.append("".join(ids))
        return 429 if len(events) < 4 else 200, json.dumps(
            {"items": [{"delete": {"status": 200}}] * len(ids)}
        )

    monkeypatch.setattr(search_index, "time", SimpleNamespace(sleep=events.append))
    SearchIndex("map", throttling_transport, documents_per_request=2).send(
        [Document(doc_id, 1, None) for doc_id in 'ab"d']
    )
    assert events == ["ab", 0.1, "ab", 0.2, "ab", '"d']


def test_rows_are_resent_after_document_rejection(publish):
    with pytest.raises(
        PySparkException, match="refused document 2_2025-03-17: unreadable"
    ):
        publish((1, DAY, "fine", None, None), (2, DAY, "bad", None, None))
    assert [doc_id for doc_id, *_ in publish((2, DAY, "mended", None, None))] == [
        "1_2025-03-17",
        "2_2025-03-17",
    ]


def test_version_conflict_raises_and_leaves_rows_pending(publish):
    with pytest.raises(PySparkException, match="ahead of the store"):
        publish((1, DAY, "outdated", None, None))
    assert [doc_id for doc_id, *_ in publish()] == ["1_2025-03-17"]


def test_unreachable_index_raises_after_max_retries(spark):
    calls = []

    def unreachable_transport(*args):
        calls.append(args)
        raise ConnectionRefusedError

    with pytest.raises(PublishError):
        SearchIndex(
            "map", unreachable_transport, retries=2, first_pause_seconds=0
        ).declare_fields(spark.range(1).schema)
    assert len(calls) == 3


def test_publish_board_sends_create_index_request_and_raises_on_http_error(
    spark, tmp_path, monkeypatch
):
    sent_requests = []

    def fake_urlopen(req, timeout):
        sent_requests.append(
            (req.method, req.full_url, req.get_header("Authorization"), timeout)
        )
        raise HTTPError(req.full_url, 403, "Forbidden", {}, io.BytesIO(b"no access"))

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    # The URL and token are dummy test values.
    url = "https://search.invalid/"
    headers = {"Authorization": "Bearer made-up"}
    with pytest.raises(PublishError, match="no access"):
        publish_board(
            spark, str(tmp_path), board="ticket_board", url=url, headers=headers
        )
    assert sent_requests == [
        ("PUT", f"{url}ticket_board", "Bearer made-up", HttpTransport.timeout_seconds)
    ]
