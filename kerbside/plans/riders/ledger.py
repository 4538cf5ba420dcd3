"""Ledger of riders' cash collections and ticket charges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from kerbside.functions.codes import APPROVED_TICKET, RIDER_TICKET
from kerbside.functions.orders import is_delivered, is_paid_in_cash
from kerbside.functions.times import date_of
from kerbside.functions.values import MONEY_TOTAL_TYPE, money_sum
from kerbside.sources.tables import SourceTables


def rider_cash_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cash collected on delivery and approved ticket charges per rider and day, with a running total of both."""
    tables = SourceTables(spark, data_dir)
    cash_orders = tables.current_orders().where(is_delivered() & is_paid_in_cash())
    charges = tables.read("tickets").where(
        (col("type_ticket") == RIDER_TICKET) & (col("ticket_status") == APPROVED_TICKET)
    )
    is_cash = col("is_cash")
    amount = col("amount")
    cumulative_window = Window.partitionBy("rider_id").orderBy("entry_date")
    running_total = F.sum(col("cash_amount") + col("ticket_amount")).over(
        cumulative_window
    )
    return (
        _to_ledger_entries(cash_orders, "delivered_time", is_cash=True)
        .unionByName(_to_ledger_entries(charges, "approved_date", is_cash=False))
        .groupBy("rider_id", "entry_date")
        .agg(
            count_if(is_cash).alias("cash_orders"),
            count_if(~is_cash).alias("ticket_count"),
            money_sum(when(is_cash, amount)).alias("cash_amount"),
            money_sum(when(~is_cash, amount)).alias("ticket_amount"),
        )
        .withColumn("running_total", running_total.cast(MONEY_TOTAL_TYPE))
    )


def _to_ledger_entries(df: DataFrame, time_col: str, is_cash: bool) -> DataFrame:
    valid_df = df.dropna(subset=["rider_id", time_col])
    return valid_df.select(
        "rider_id",
        date_of(time_col).alias("entry_date"),
        "amount",
        lit(is_cash).alias("is_cash"),
    )
