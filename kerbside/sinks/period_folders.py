"""Tables partitioned by day or week, where rerunning a period overwrites only that period's partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbside.files import HadoopPath
from kerbside.workspace import create_scratch_folder


def overwrite_period_partitions(
    rows: DataFrame,
    folder: HadoopPath,
    partition_by: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the periods from `start_date` to `end_date` (inclusive) with `rows` and return the stored table.

    The first `partition_by` column is the period. Dynamic partition overwrite only replaces partitions that receive
    rows, so stale data files in the range are replaced with zero-row files and every reader sees them as empty.
    """
    data_file_glob = f"{_partition_glob(partition_by)}/part-*"
    existing_files = set(folder.glob(data_file_glob))
    write_partitions(
        rows.hint("rebalance", *partition_by), folder, partition_by, file_format
    )
    stale_files = [
        name
        for name in folder.glob(data_file_glob)
        if name in existing_files and _is_partition_in_range(name, start_date, end_date)
    ]
    if stale_files:
        empty_file_bytes = _build_empty_file(rows.drop(*partition_by), file_format)
        for parent, _, name in (path.rpartition("/") for path in stale_files):
            (folder / parent).publish_bytes(name, empty_file_bytes)
    return read_period_partitions(folder, rows.schema, partition_by, file_format)


def write_partitions(
    rows: DataFrame,
    folder: HadoopPath,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Write `rows` with dynamic partition overwrite, leaving partitions that receive no rows unchanged.

    Rebalance by `partition_by` first, so that large partitions are split across tasks and small ones
    are written as a single file.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).format(file_format).save(folder.path)


def read_period_partitions(
    folder: HadoopPath,
    schema: StructType,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `overwrite_period_partitions`."""
    if not folder.glob(_partition_glob(partition_by)):
        return folder.spark.createDataFrame([], schema)
    return (
        folder.spark.read.schema(schema)
        .format(file_format)
        .load(folder.path)
        .select(*schema.names)
    )


def _partition_glob(partition_by: Sequence[str]) -> str:
    return "/".join(f"{name}=*" for name in partition_by)


def _is_partition_in_range(
    relative_path: str, start_date: date | None, end_date: date | None
) -> bool:
    period = relative_path.partition("/")[0].partition("=")[2]
    return (not start_date or period >= str(start_date)) and (
        not end_date or period <= str(end_date)
    )


def _build_empty_file(rows: DataFrame, file_format: str) -> bytes:
    scratch_folder = create_scratch_folder(rows.sparkSession, "no-rows")
    rows.limit(0).write.mode("append").format(file_format).save(scratch_folder.path)
    return (scratch_folder / scratch_folder.glob("part-*")[0]).read_bytes()
