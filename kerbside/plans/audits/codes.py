"""Audit of code values that have no label mapping."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from kerbside.functions.codes import (
    ORDER_CODE_COLUMNS,
    REQUEST_CODE_COLUMNS,
    TICKET_CODE_COLUMNS,
    code_to_label,
)
from kerbside.sources.tables import SourceTables


def code_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code used in orders, parcels, tickets and attendance, with its label and share of records.

    A null label indicates an unmapped code, which the boards display as blank.
    """
    tables = SourceTables(spark, data_dir)
    sources = [
        (tables.current_orders(), ORDER_CODE_COLUMNS),
        (tables.current_requests(), REQUEST_CODE_COLUMNS),
        (tables.read("tickets"), TICKET_CODE_COLUMNS),
        (tables.read("rider_attendance"), ("attendance_status",)),
    ]
    codes_df = reduce(
        DataFrame.union,
        [df.unpivot([], columns, "code_column", "code") for df, columns in sources],
    )
    code_column = col("code_column")
    labels = [
        when(code_column == name, code_to_label(name, held_in="code"))
        for _, columns in sources
        for name in columns
    ]
    return (
        codes_df.groupBy("code_column", "code")
        .agg(coalesce(*labels).alias("label"), count("*").alias("records"))
        .withColumn(
            "share",
            col("records") / F.sum("records").over(Window.partitionBy(code_column)),
        )
        .dropna(subset=["code"])
    )
