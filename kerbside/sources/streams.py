"""Structured Streaming file sources for source tables and text exports."""

from collections.abc import Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kerbside.files import HadoopPath
from kerbside.sources.arrivals import FileListing
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.tables import SourceTables

# Process a backlog in at least this many micro-batches, so that an interruption loses only part of the work.
CATCH_UP_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

RAW_RECORD = "raw_record"

_ORIGIN_FILE = "_origin.json"


class RewrittenSourceError(RuntimeError):
    """A source file has changed since the stream ingested it."""


def stream_table(
    tables: SourceTables, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and new rows with its declared schema. By default a micro-batch reads all new files."""
    location = tables.locate(name)
    # The file source requires a directory or a glob, so express a single file's path as a glob.
    path = (
        f"{location.path[:-1]}[{location.path[-1]}]"
        if location.is_file()
        else location.path
    )
    return (
        _build_stream_reader(tables.spark, SCHEMAS[name], files_per_batch)
        .options(**tables.read_options(name))
        .parquet(path)
    )


def stream_backlog(
    tables: SourceTables, name: str, work_folder: HadoopPath, live: bool
) -> DataFrame:
    """Like `stream_table`, but spread existing rows over several micro-batches unless the stream is `live`.

    A single-file table is first split into chunks in arrival order. The chunks are persisted in `work_folder`
    so that a restarted stream reads the same files. Raises RewrittenSourceError if the source file has changed
    since the split, because new rows can no longer be distinguished from those already processed.
    """
    if tables.locate(name).is_file():
        chunks_folder = work_folder / f"{name}.parquet"
        listing = tables.listing(name)
        if not chunks_folder.exists():
            source_df = tables.read(name)
            staging_folder = work_folder.new_folder("_draft")
            # Small row groups let several tasks read one chunk in parallel.
            write_options = {
                "maxRecordsPerFile": ceil(source_df.count() / CATCH_UP_BATCHES),
                "parquet.block.size": 4 * 2**20,
            }
            source_df.write.mode("append").options(**write_options).parquet(
                staging_folder.path
            )
            (staging_folder / _ORIGIN_FILE).write_json(listing)
            staging_folder.rename_to(chunks_folder)
        if FileListing.from_json((chunks_folder / _ORIGIN_FILE).read_json()) != listing:
            raise RewrittenSourceError(
                f"{name} has been rewritten; use a new store, and a folder that gains files"
            )
        tables = SourceTables(tables.spark, work_folder.path)
    if live:
        return stream_table(tables, name, MAX_FILES_PER_BATCH)
    files_per_batch = len(tables.read(name).inputFiles()) // CATCH_UP_BATCHES
    return stream_table(tables, name, min(max(files_per_batch, 1), MAX_FILES_PER_BATCH))


def stream_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], line_separator: str = "\n"
) -> DataFrame:
    """Stream RFC 4180 CSV files whose header matches `columns`, reading every field as an unmodified string.

    A header mismatch fails the stream. Empty fields are null unless quoted. Malformed records with too few
    or too many fields are also preserved in full in `raw_record`. Fields may contain line breaks, so files
    are not splittable: deliver large exports as multiple files.
    """
    schema = ", ".join(f"{name} string" for name in (*columns, RAW_RECORD))
    return _build_stream_reader(spark, schema, MAX_FILES_PER_BATCH).csv(
        folder,
        recursiveFileLookup=True,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_separator,
        escape='"',
        # The default would also read a quoted empty string as null, so use a sentinel that matches no field.
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord=RAW_RECORD,
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
