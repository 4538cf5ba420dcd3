"""Serialize rows as JSON documents for a search index."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, to_json
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from kerbside.functions.geo import GEO_POINT_TYPE
from kerbside.sources.schemas import SchemaMismatchError

_FIELD_KINDS = {
    StringType: "keyword",
    NumericType: "number",
    BooleanType: "boolean",
    DateType: "date",
    TimestampNTZType: "date",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Escape non-ASCII characters, because some readers treat Unicode line separators as document delimiters.
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def document(schema: StructType) -> Column:
    """Serialize the schema's columns as single-line JSON. Missing values and non-finite doubles are explicit nulls."""
    field_exprs = [
        (
            f"if(abs({field.name}) < double('inf'), {field.name}, NULL) AS {field.name}"
            if field.dataType.typeName() == "double"
            else field.name
        )
        for field in schema
    ]
    return to_json(expr(f"struct({', '.join(field_exprs)})"), _JSON_OPTIONS)


def document_id(key_columns: Sequence[str], separator: str = "_") -> Column:
    """Concatenate the key columns into a document ID. The separator prevents collisions between composite keys."""
    return concat_ws(separator, *[col(name).cast("string") for name in key_columns])


def field_kind(data_type: DataType) -> str:
    """Map a Spark type to a dashboard field kind: 'keyword', 'number', 'boolean', 'date' or 'geo_point'."""
    if data_type.simpleString() == GEO_POINT_TYPE:
        return "geo_point"
    for spark_type, kind in _FIELD_KINDS.items():
        if isinstance(data_type, spark_type):
            return kind
    raise SchemaMismatchError(f"A document cannot hold {data_type.simpleString()}")


def validate_fields(schema: StructType, expected_kinds: Mapping[str, str]) -> None:
    """Raise SchemaMismatchError unless the schema's field names and kinds exactly match `expected_kinds`."""
    actual_kinds = {field.name: field_kind(field.dataType) for field in schema}
    if mismatched_fields := sorted(
        {name for name, _ in actual_kinds.items() ^ expected_kinds.items()}
    ):
        raise SchemaMismatchError(
            f"These fields are not as declared: {', '.join(mismatched_fields)}"
        )
