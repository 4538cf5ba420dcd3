"""Change volume, watermark and lag metrics for the order feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from kerbside.clock import AS_OF, CYCLE_INTERVAL, PERIOD_START
from kerbside.functions.times import (
    SECOND,
    elapsed_fractional_units,
    ceil_tick_index,
    to_time_column,
    tick_time,
)
from kerbside.functions.values import null_to_zero, integer_divide
from kerbside.sources.schemas import ORDER_FEED
from kerbside.sources.tables import SourceTables

_CYCLES_PER_BLOCK = 1440


def feed_position_history(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = PERIOD_START,
    now: datetime = AS_OF,
    interval: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Return the changed order count, high-water mark and lag for every cycle after `start` up to `now`.

    Cycles without changes are included, so a stall shows as a growing lag and a burst as a spike.
    """
    first_cycle_time = start + interval
    num_cycles = (now - start) // interval
    updated_at = col("last_updated")
    changed_count = count_distinct(
        when(updated_at > to_time_column(start), col("order_id"))
    ).alias("changed_orders")
    active_cycles = (
        SourceTables(spark, data_dir)
        .feed(ORDER_FEED)
        .groupBy(ceil_tick_index(updated_at, first_cycle_time, interval).alias("tick"))
        .agg(changed_count, F.max(updated_at).alias("newest"))
    )
    # Carry each block's max timestamp to the start of all later blocks, so blocks can be forward-filled in parallel.
    block = integer_divide("tick", _CYCLES_PER_BLOCK)
    later_blocks = sequence(col("block") + 1, lit(num_cycles // _CYCLES_PER_BLOCK + 1))
    block_start_watermarks = (
        active_cycles.where(col("tick") < num_cycles)
        .groupBy(block.alias("block"))
        .agg(F.max("newest").alias("newest"))
        .withColumn("block", explode(later_blocks))
        .groupBy((col("block") * _CYCLES_PER_BLOCK).alias("tick"))
        .agg(F.max("newest").alias("earlier"))
    )
    watermark = F.max(greatest("newest", "earlier")).over(
        Window.partitionBy(block).orderBy("tick")
    )
    return (
        spark.range(num_cycles)
        .toDF("tick")
        .join(active_cycles, "tick", "left")
        .join(block_start_watermarks, "tick", "left")
        .select(
            tick_time("tick", first_cycle_time, interval).alias("cycle_time"),
            null_to_zero("changed_orders").alias("changed_orders"),
            watermark.alias("high_water_mark"),
        )
        .withColumn(
            "lag_seconds",
            elapsed_fractional_units(SECOND, "high_water_mark", "cycle_time"),
        )
    )
