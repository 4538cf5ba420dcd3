"""Referential integrity audit of foreign keys."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from kerbside.sources.tables import SourceTables

# The parent table of each referenced key.
PARENT_TABLES = {
    "order_id": "delivery_orders",
    "request_id": "delivery_requests",
    "seller_id": "sellers",
    "rider_id": "riders",
    "cluster_id": "service_clusters",
    "city_id": "service_clusters",
}

# Foreign key columns per table. REFERENCED_KEYS maps those whose name differs from the key they reference.
FOREIGN_KEYS = {
    "delivery_orders": ["seller_id", "rider_id", "cluster_id"],
    "tickets": ["seller_id", "rider_id", "cluster_id"],
    "delivery_requests": ["hub_id", "dispatch_center_id", "cluster_id", "rider_id"],
    "rider_locations": ["rider_id"],
    "rider_attendance": ["rider_id"],
    "rider_sessions": ["rider_id"],
    "order_calls": ["order_id"],
    "order_verifications": ["order_id"],
    "request_state_log": ["request_id"],
    "riders": ["cluster_id"],
    "sellers": ["city_id"],
}
REFERENCED_KEYS = {"hub_id": "cluster_id", "dispatch_center_id": "cluster_id"}


def broken_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows whose id is null or missing from the parent table.

    Inner joins drop these rows from the boards and outer joins leave them blank. Each table is scanned
    once and aggregated to a count per id before the join to the parent keys.
    """
    tables = SourceTables(spark, data_dir)
    references_df = reduce(
        DataFrame.union,
        [
            _unpivot_ids(tables, table, columns)
            for table, columns in FOREIGN_KEYS.items()
        ],
    )
    parent_key_dfs = [
        tables.read(table).select(lit(key), key).toDF("kind", "id")
        for key, table in PARENT_TABLES.items()
    ]
    parent_keys_df = (
        reduce(DataFrame.union, parent_key_dfs)
        .distinct()
        .withColumn("known", lit(True))
    )
    row_count = col("count")
    is_null = col("id").isNull()
    is_orphan = ~is_null & col("known").isNull()
    # Emit a row for every foreign key, even if its table is empty.
    foreign_key_names = [
        f"{table}.{name}" for table, columns in FOREIGN_KEYS.items() for name in columns
    ]
    foreign_keys_df = spark.tvf.explode(lit(foreign_key_names)).toDF("link")
    return (
        references_df.groupBy("link", "kind", "id")
        .count()
        .join(parent_keys_df, ["kind", "id"], "left")
        .unionByName(foreign_keys_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(is_null, row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("unknown_rows"),
            count_if(is_orphan).alias("unknown_ids"),
        )
        .fillna(0)
    )


def _unpivot_ids(tables: SourceTables, table: str, columns: list[str]) -> DataFrame:
    """Unpivot a table's foreign key columns into rows of `link`, `kind` and `id`."""
    stack_args = ", ".join(
        f"'{table}.{name}', '{REFERENCED_KEYS.get(name, name)}', {name}"
        for name in columns
    )
    return tables.read(table).selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (link, kind, id)"
    )
