"""Ingestion of CSV exports of the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbside.files import HadoopPath
from kerbside.functions.times import date_of
from kerbside.sinks.period_folders import write_partitions
from kerbside.sources.streams import RAW_RECORD, stream_csv
from kerbside.streaming.runner import run_stream
from kerbside.workspace import open_store, staged

# Export columns and their types, in header order.
EXPORT_COLUMNS = {
    "order_id": "bigint",
    "last_updated": "timestamp_ntz",
    "order_status": "int",
    "scheduled_time": "timestamp_ntz",
    "amount": "decimal(12,2)",
    "locality": "string",
}
ACCEPTED = "accepted"


def load_order_files(
    spark: SparkSession,
    export_dir: str,
    store_dir: str | None = None,
    *,
    line_separator: str = "\n",
) -> DataFrame:
    """Load new CSV files from `export_dir`, and return every record loaded so far with its `outcome`.

    Accepted records go to a typed table partitioned by day. Rejected records are quarantined as raw text
    with the reason: 'bad_record', 'bad_time', 'bad_amount' or 'bad_key'. A checkpoint tracks processed
    files, and a batch that is replayed after an interruption overwrites only its own partitions.
    """
    output_dir = open_store(spark, store_dir) / "order_files"
    accepted_dir = output_dir / "accepted"
    quarantine_dir = output_dir / "quarantine"
    typed_columns = {
        name: col(name).try_cast(data_type)
        for name, data_type in EXPORT_COLUMNS.items()
    }
    outcome = (
        when(col(RAW_RECORD).isNotNull(), "bad_record")
        .when(typed_columns["scheduled_time"].isNull(), "bad_time")
        .when(typed_columns["amount"].isNull(), "bad_amount")
        .when(
            typed_columns["order_id"].isNull() | typed_columns["last_updated"].isNull(),
            "bad_key",
        )
        .otherwise(ACCEPTED)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(
            spark, batch.withColumns({"outcome": outcome, "load": lit(batch_id)})
        ) as records:
            accepted = (
                records.where(col("outcome") == ACCEPTED)
                .withColumns(typed_columns)
                .drop("outcome", RAW_RECORD)
            )
            by_day = accepted.withColumn("updated_date", date_of("last_updated")).hint(
                "rebalance", "updated_date"
            )
            write_partitions(by_day, accepted_dir, ["updated_date", "load"])
            write_partitions(
                records.where(col("outcome") != ACCEPTED), quarantine_dir, ["load"]
            )

    run_stream(
        stream_csv(spark, export_dir, list(EXPORT_COLUMNS), line_separator),
        output_dir / "checkpoint",
        process_batch,
    )
    rejected = _read(
        quarantine_dir, dict.fromkeys([*EXPORT_COLUMNS, "outcome"], "string")
    ).withColumns(typed_columns)
    return (
        _read(accepted_dir, EXPORT_COLUMNS)
        .withColumn("outcome", lit(ACCEPTED))
        .unionByName(rejected)
    )


def _read(folder: HadoopPath, columns: dict[str, str]) -> DataFrame:
    folder.make_folder()
    schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return folder.spark.read.schema(schema).parquet(folder.path).select(*columns)
