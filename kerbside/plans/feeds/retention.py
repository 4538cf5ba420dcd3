"""Find data that can be deleted from a store. The jobs themselves never delete the output of earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.files import HadoopPath
from kerbside.sinks.keyed_table import list_unreferenced_folders
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.tables import SNAPSHOT_PREFIX


def superseded_folders(
    spark: SparkSession, store_dir: str, *, data_dir: str | None = None
) -> DataFrame:
    """List the keyed-table data folders superseded by later commits, for a retention job to delete.

    If `data_dir` is given, also list the full-table snapshots superseded by later extracts.
    """
    store = HadoopPath(spark, store_dir)
    tables = [
        name.removesuffix("/commits")
        for pattern in ("*", "*/*/*")
        for name in store.glob(f"{pattern}/commits")
    ]
    superseded = [
        (table, folder)
        for table in tables
        for folder in list_unreferenced_folders(store / table)
    ]
    for table in SCHEMAS if data_dir else []:
        table_dir = HadoopPath(spark, data_dir) / f"{table}.parquet"
        superseded += [
            (table, (table_dir / name).path)
            for name in table_dir.glob(f"{SNAPSHOT_PREFIX}-*")[:-1]
        ]
    return spark.createDataFrame(superseded, "keyed_table string, folder string")
