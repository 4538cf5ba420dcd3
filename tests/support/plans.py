"""Helpers for inspecting physical plans and temporarily overriding Spark configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# stdout is shared by all threads, so only one may redirect it at a time.
_STDOUT_LOCK = Lock()


def get_query_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def changed_settings(spark: SparkSession, settings: Mapping) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
