"""Weekly billing statements for chains."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from kerbside.functions.orders import is_delivered, is_paid_in_cash
from kerbside.functions.times import week_start
from kerbside.functions.values import MONEY_TOTAL_TYPE, money_sum
from kerbside.operators.joins import lookup
from kerbside.sinks.period_folders import overwrite_period_partitions
from kerbside.sources.tables import SourceTables
from kerbside.workspace import open_store


def chain_billing_statement(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    week_of: date | None = None
) -> DataFrame:
    """Write each chain's weekly statement: deliveries, fees, cash collected for it and the balance due to it.

    Statements use the latest version of each order, so rerunning a week (`week_of` is any day in it) picks
    up corrections and cancellations, and overwrites only that week's partition.
    """
    monday = week_of - timedelta(days=week_of.weekday()) if week_of else None
    sunday = monday + timedelta(days=6) if monday else None
    tables = SourceTables(spark, data_dir)
    chains = tables.sellers().select("seller_id", "chain_id").dropna()
    fee = col("invoice.final_charge")
    statements = (
        tables.current_orders_on("delivered_time", monday, sunday)
        .where(is_delivered())
        .transform(lookup, chains, "seller_id", "inner")
        .groupBy("chain_id", week_start("delivered_time").alias("week_start"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("seller_id").alias("outlets"),
            count_if(fee.isNull()).alias("uninvoiced"),
            money_sum(fee).alias("fees"),
            money_sum("amount").alias("goods_value"),
            money_sum(when(is_paid_in_cash(), col("amount"))).alias("cash_collected"),
        )
        .withColumn(
            "net_due", (col("cash_collected") - col("fees")).cast(MONEY_TOTAL_TYPE)
        )
    )
    output_dir = open_store(spark, store_dir) / "chain_billing_statement"
    return overwrite_period_partitions(
        statements, output_dir, ["week_start"], monday, monday
    )
