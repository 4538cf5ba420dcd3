"""Publish documents to a search index through the OpenSearch/Elasticsearch bulk API."""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from itertools import batched, islice
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, StructType

from kerbside.sinks.documents import field_kind

# Sends a request (method, path, body) to the search service and returns the response (status, body).
Transport = Callable[[str, str, str], tuple[int, str]]

RECEIPT_SCHEMA = "doc_id string, version bigint, status int, attempts int"
_RECEIPT = pa.struct(
    {
        "doc_id": pa.string(),
        "version": pa.int64(),
        "status": pa.int32(),
        "attempts": pa.int32(),
    }
)

_RETRYABLE_STATUSES = {
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}


class PublishError(RuntimeError):
    """The index rejected a request or document, or was still unavailable after all retries."""


class Document(NamedTuple):
    """A versioned document. `document` is its JSON body, or None for a delete."""

    doc_id: str
    version: int
    document: str | None


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport for the service at `url`. `headers` may include credentials."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, method: str, path: str, body: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json", **self.headers}
        http_request = request.Request(
            f"{self.url.rstrip('/')}/{path}", body.encode(), headers, method=method
        )
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, error.read().decode()


@dataclass(frozen=True)
class SearchIndex:
    """Client for one index. Retries timeouts and overload errors with exponential backoff, capped at one minute."""

    name: str
    transport: Transport
    retries: int = 10
    first_pause_seconds: float = 0.1
    documents_per_request: int = 500

    def declare_fields(self, schema: StructType) -> None:
        """Create the index with a mapping for every column, or add missing fields to an existing index."""
        mappings = {
            "properties": {
                column.name: {"type": _field_type(column.dataType)} for column in schema
            }
        }
        status, response_body = self._put(self.name, {"mappings": mappings})
        if "resource_already_exists_exception" in response_body:
            status, response_body = self._put(f"{self.name}/_mapping", mappings)
        if status != HTTPStatus.OK:
            raise PublishError(
                f"{self.name} did not take its fields ({status}): {response_body}"
            )

    def publish(self, documents: DataFrame) -> DataFrame:
        """Return a lazy DataFrame of receipts; computing it sends the `doc_id`, `version` and `document` rows.

        A null document is a delete. The index keeps the highest version of each document, so task retries are
        idempotent. A version conflict raises, because it means the index was populated from a different store,
        for example one that has since been rebuilt.
        """

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for receipts in self._deliver(
                row for batch in batches for row in _iter_documents(batch)
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(receipts, _RECEIPT))

        return documents.select(*Document._fields).mapInArrow(
            send_partition, RECEIPT_SCHEMA
        )

    def send(self, documents: list[Document]) -> list[tuple]:
        """Send documents, retrying transient failures, and return their receipts."""
        return [
            receipt for receipts in self._deliver(documents) for receipt in receipts
        ]

    def _deliver(self, documents: Iterable[Document]) -> Iterator[list[tuple]]:
        """Send documents in bulk requests and yield the receipts of each request.

        Retryable failures are buffered until they fill a request, so that a few of them do not block the rest.
        New documents then wait until the buffered ones have been accepted.
        """
        retry_buffer: list[Document] = []
        for chunk in batched(documents, self.documents_per_request):
            receipts, retryable_docs = self._post(chunk, attempt=1)
            yield receipts
            retry_buffer += retryable_docs
            if len(retry_buffer) >= self.documents_per_request:
                yield from self._retry(retry_buffer)
                retry_buffer = []
        if retry_buffer:
            yield from self._retry(retry_buffer)

    def _retry(self, pending: list[Document]) -> Iterator[list[tuple]]:
        for attempt in islice(self._attempts(), 1, None):
            to_send, pending = pending, []
            for chunk in batched(to_send, self.documents_per_request):
                receipts, retryable_docs = self._post(chunk, attempt)
                yield receipts
                pending += retryable_docs
            if not pending:
                return
        raise PublishError(
            f"{self.name} did not take {len(pending)} documents in {self.retries + 1} attempts"
        )

    def _post(
        self, documents: Sequence[Document], attempt: int
    ) -> tuple[list[tuple], list[Document]]:
        """Send one bulk request and return its receipts and the documents to retry."""
        status, response_body = self._request(
            "POST", f"{self.name}/_bulk", "".join(map(_format_bulk_lines, documents))
        )
        if status == HTTPStatus.OK:
            results = [
                result
                for item in json.loads(response_body)["items"]
                for result in item.values()
            ]
        else:
            results = [{"status": status, "error": response_body}] * len(documents)
        receipts, retryable_docs = [], []
        for row, result in zip(documents, results, strict=True):
            if result["status"] in _RETRYABLE_STATUSES:
                retryable_docs.append(row)
            elif result["status"] == HTTPStatus.CONFLICT:
                raise PublishError(
                    f"{self.name} is ahead of the store at {row.doc_id}; publish to a new index"
                )
            elif "error" not in result:
                receipts.append((row.doc_id, row.version, result["status"], attempt))
            else:
                raise PublishError(
                    f"{self.name} refused document {row.doc_id}: {result['error']}"
                )
        return receipts, retryable_docs

    def _put(self, path: str, body: dict) -> tuple[int, str]:
        for _ in self._attempts():
            status, response_body = self._request("PUT", path, json.dumps(body))
            if status not in _RETRYABLE_STATUSES:
                break
        return status, response_body

    def _request(self, method: str, path: str, body: str) -> tuple[int, str]:
        try:
            return self.transport(method, path, body)
        except OSError as error:
            return HTTPStatus.GATEWAY_TIMEOUT, str(error)

    def _attempts(self) -> Iterator[int]:
        yield 1
        for retry in range(self.retries):
            time.sleep(min(self.first_pause_seconds * 2**retry, 60))
            yield retry + 2


def _iter_documents(batch: pa.RecordBatch) -> Iterator[Document]:
    return map(
        Document,
        *[column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns],
    )


def _format_bulk_lines(row: Document) -> str:
    action_metadata = f'{{"_id": {json.dumps(row.doc_id)}, "version": {row.version}, "version_type": "external_gte"}}'
    if row.document is None:
        return f'{{"delete": {action_metadata}}}\n'
    return f'{{"index": {action_metadata}}}\n{row.document}\n'


def _field_type(data_type: DataType) -> str:
    kind = field_kind(data_type)
    if kind != "number":
        return kind
    return "long" if isinstance(data_type, IntegralType) else "double"
