"""Pickup and delivery SLA compliance, and duration percentiles for setting SLA targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, grouping, percentile_approx, when

from kerbside.functions.orders import (
    DEFAULT_SERVICE_LEVELS,
    ServiceLevels,
    is_delivered,
    met_delivery_sla,
    met_pickup_sla,
)
from kerbside.functions.times import MINUTE, date_of, elapsed_fractional_units
from kerbside.functions.values import null_to_zero
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import top_per_key
from kerbside.sources.tables import SourceTables


def sla_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    default_slas: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Compute the share of orders that met both SLAs, per cluster and day, per cluster, per city and overall.

    `grain` distinguishes subtotal rows from clusters with a null city. An order that never reached a stage
    counts as missing that stage's SLA.
    """
    tables = SourceTables(spark, data_dir)
    seller_slas = tables.sellers().select("seller_id", *default_slas.of_seller())
    counts = {
        "order_count": F.count("*"),
        "pickup_met": count_if("met_pickup"),
        "delivery_met": count_if("met_delivery"),
        "both_met": count_if(col("met_pickup") & col("met_delivery")),
    }
    grain = (
        when(grouping("city") == 1, "total")
        .when(grouping("cluster_id") == 1, "city")
        .when(grouping("order_date") == 1, "cluster")
        .otherwise("day")
    )
    return (
        tables.current_orders()
        .dropna(subset=["order_time"])
        .transform(lookup, seller_slas, "seller_id", "inner")
        .withColumns(
            {"met_pickup": met_pickup_sla(), "met_delivery": met_delivery_sla()}
        )
        .groupBy("cluster_id", date_of("order_time").alias("order_date"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .join(tables.clusters(), "cluster_id")
        .rollup("city", "cluster_id", "order_date")
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in counts])
        .select("grain", "city", "cluster_id", "order_date", *counts)
        .withColumn("met_rate", col("both_met") / col("order_count"))
    )


def worst_sla_outlets(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 10,
    default_slas: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Return each city's outlets with the most late deliveries, and the number of calls for those deliveries.

    On a tie, the outlet with fewer total deliveries ranks worse.
    """
    tables = SourceTables(spark, data_dir)
    outlets = tables.sellers().dropna(subset=["city_id"])
    seller_slas = outlets.select("seller_id", *default_slas.of_seller())
    call_counts = (
        tables.read("order_calls").groupBy("order_id").agg(F.count("*").alias("calls"))
    )
    is_late = ~met_delivery_sla()
    return (
        tables.current_orders()
        .where(is_delivered())
        .dropna(subset=["order_time", "delivered_time"])
        .join(call_counts, "order_id", "left")
        .transform(lookup, seller_slas, "seller_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("deliveries"),
            count_if(is_late).alias("late_deliveries"),
            null_to_zero(F.sum(when(is_late, col("calls")))).alias("late_calls"),
        )
        .where(col("late_deliveries") > 0)
        .join(outlets, "seller_id")
        .transform(
            top_per_key,
            ["city_id"],
            [desc("late_deliveries"), "deliveries", "seller_id"],
            places,
        )
        .withColumn("late_rate", col("late_deliveries") / col("deliveries"))
        .select(
            "city_id",
            "place",
            "seller_id",
            "outlet_name",
            "deliveries",
            "late_deliveries",
            "late_rate",
            "late_calls",
        )
    )


def approx_delivery_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each chain's p50, p90 and p99 of the minutes from order to pickup and to delivery.

    The estimates come from mergeable, bounded-size sketches with a relative rank error of at most `rank_error`.
    """
    tables = SourceTables(spark, data_dir)
    chains = tables.sellers().select("seller_id", "chain_id").dropna()
    stage_durations = [
        elapsed_fractional_units(MINUTE, "order_time", "pickup_time").alias("pickup"),
        elapsed_fractional_units(MINUTE, "order_time", "delivered_time").alias(
            "delivery"
        ),
    ]
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "minutes",
        [percentile / 100 for percentile in percentiles],
        round(1 / rank_error),
    )
    return (
        tables.current_orders()
        .where(is_delivered())
        .transform(lookup, chains, "seller_id", "inner")
        .unpivot("chain_id", stage_durations, "stage", "minutes")
        .where(col("minutes") >= 0)
        .groupBy("chain_id", "stage")
        .agg(
            F.count("*").alias("order_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
