"""Where jobs keep things: a store that the caller names, and working space in `spark.checkpoint.dir`.

Both are shared by the whole cluster, so nothing is lost with an executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbside.files import HadoopPath

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def open_store(spark: SparkSession, store_dir: str | None) -> HadoopPath:
    """Return the directory for a job's tables, offsets and models, or a new scratch directory if `store_dir` is unset."""
    return (
        HadoopPath(spark, store_dir)
        if store_dir
        else create_scratch_folder(spark, "store")
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    """Create an empty scratch directory, deleted when the enclosing `scratch_scope` ends, or otherwise at application exit."""
    scratch_dir = HadoopPath(spark, _get_shared_root(spark)).new_folder(
        f"kerbside-{purpose}"
    )
    if stack := _cleanup_stack.get():
        stack.callback(scratch_dir.remove)
    else:
        scratch_dir.remove_at_exit()
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block, such as one cycle of a long-running job."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a scratch Parquet directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing broadcast joins.
    """
    return _round_trip_parquet(create_scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a streaming micro-batch for the duration of the block.

    Otherwise, reusing the batch would recompute the stream's stateful operators. The data is read back with
    `spark` because adaptive query execution is disabled in a stateful stream's own session.
    """
    with scratch_scope():
        yield _round_trip_parquet(create_scratch_folder(spark, "batch"), rows)


def _round_trip_parquet(output_dir: HadoopPath, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(output_dir.path)
    return output_dir.spark.read.schema(rows.schema).parquet(output_dir.path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
    return sc.getCheckpointDir()
