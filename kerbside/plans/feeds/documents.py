"""Export of orders as JSON documents for bulk loading into a search index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, map_values, size, when

from kerbside.functions.geo import Point
from kerbside.functions.times import date_of
from kerbside.operators.joins import lookup
from kerbside.sinks.documents import validate_fields, document
from kerbside.sinks.period_folders import overwrite_period_partitions
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store

ORDER_FIELDS = {
    "order_id": "number",
    "order_status": "number",
    "rider_id": "number",
    "amount": "number",
    "order_time": "date",
    "last_updated": "date",
    "locality": "keyword",
    "cluster_name": "keyword",
    "location": "geo_point",
}
FIELDS_FILE = "_fields.json"


def order_document_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Export all current orders, or re-export a single `day`, and return the export as read back from storage.

    The output is JSON Lines, one document per order, partitioned by order date, with a field mapping file
    alongside. Missing values are written as explicit nulls, so that indexing a document clears stale values.
    """
    tables = SourceTables(spark, data_dir)
    orders = (
        tables.current_orders_on("order_time", day, day)
        if day
        else tables.current_orders()
    )
    clusters = tables.clusters().select("cluster_id", "cluster_name")
    records = (
        lookup(orders, clusters, "cluster_id", "left")
        .withColumn("location", when(Point.of().usable(), Point.of().geo_point()))
        .select(*ORDER_FIELDS)
    )
    validate_fields(records.schema, ORDER_FIELDS)
    day_tag = coalesce(date_of("order_time").cast("string"), lit("unknown")).alias(
        "day_tag"
    )
    json_lines = records.select(document(records.schema).alias("document"), day_tag)
    output_dir = open_store(spark, store_dir) / "order_documents"
    exported = overwrite_period_partitions(
        json_lines, output_dir, ["day_tag"], day, day, "text"
    )
    output_dir.publish_json(FIELDS_FILE, ORDER_FIELDS)
    return exported.withColumn(
        "members", from_json("document", "map<string, string>")
    ).select(
        col("members")["order_id"].alias("doc_id"),
        "day_tag",
        "document",
        size(F.filter(map_values("members"), lambda value: value.isNull())).alias(
            "null_members"
        ),
    )
