"""Compare Timelines with a pure-Python reference, using data with both dense and empty blocks."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from kerbside.operators.timelines import (
    MIN_HOT_KEY_ROWS_SETTING,
    Timelines,
    by_id,
    by_time,
    following,
    max_before,
    previous,
    sum_before,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan
from tests.support.tables import at

SCHEMA = "key int, time timestamp_ntz, id bigint, value int"


def generate_skewed_rows() -> list[Row]:
    """Generate rows grouped by key, with many tied timestamps, null values and two hot keys (one of them null)."""
    rng, rows = random.Random(1), []
    ids = iter(rng.sample(range(-20_000, 20_000), 700))
    for key, row_count in [(1, 400), (None, 200), (2, 30), (3, 2), (4, 1)]:
        time = at("00:00")
        for _ in range(row_count):
            time += timedelta(
                seconds=rng.choice(
                    [0, 0, 0, 0, 0, 0.000001, 1, 20, 59, 60, 3600, 90_000]
                )
            )
            value = rng.choice([None, None, rng.randrange(-99, 99)])
            rows.append(
                Row(
                    key=key,
                    time=time,
                    id=next(ids) + rng.choice([0, 10**8]),
                    value=value,
                )
            )
    return rows


def expected_window_aggregates(rows: list[Row], order_cols: list[str]) -> list[tuple]:
    expected = []
    for _, group in groupby(rows, lambda row: row.key):
        deduplicated = {
            tuple(row[name] for name in order_cols): row
            for row in sorted(group, key=lambda row: row.id)
        }
        timeline = [row for _, row in sorted(deduplicated.items())]
        for index, row in enumerate(timeline):
            earlier = [
                other.value for other in timeline[:index] if other.value is not None
            ]
            later = [
                other.value
                for other in timeline[index + 1 :]
                if other.value is not None
            ]
            expected.append(
                (
                    row.id,
                    [None, *earlier][-1],
                    [*later, None][0],
                    sum(earlier),
                    max(earlier, default=None),
                )
            )
    return expected


@pytest.mark.parametrize("min_crowded_rows", [100, 1000], ids=["crowded", "ordinary"])
@pytest.mark.parametrize(
    "order, blocks", [(["time"], by_time), (["time", "id"], by_time), (["id"], by_id)]
)
def test_window_aggregates_match_python_reference(
    spark, configure, min_crowded_rows, order, blocks
):
    configure(MIN_HOT_KEY_ROWS_SETTING, min_crowded_rows)
    rows = generate_skewed_rows()
    tiebreaker = None if "id" in order else "id"
    timelines = Timelines.of(
        spark.createDataFrame(rows[::-1], SCHEMA),
        "key",
        order,
        blocks(*order),
        winner=tiebreaker,
    )
    aggregates = {
        window_fn.__name__: window_fn("value")
        for window_fn in (previous, following, sum_before, max_before)
    }
    assert (timelines.crowded is not None) == (min_crowded_rows == 100)
    assert_same_rows(
        collect_sorted_rows(
            timelines.with_columns(**aggregates).rows().select("id", *aggregates)
        ),
        expected_window_aggregates(rows, order),
    )


def test_chained_steps_share_one_shuffle_and_sort_without_hot_keys(spark):
    df = spark.createDataFrame(generate_skewed_rows(), SCHEMA)
    timelines = Timelines.of(df, "key", ["time"], by_time("time"), winner="id")
    chained = timelines.with_columns(last=previous("value")).with_columns(
        total=sum_before("last")
    )
    plan = get_query_plan(
        chained.apply(lambda part_df: part_df.groupBy("key").max("total")).rows()
    )
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


@pytest.mark.parametrize("seconds_apart", [1, 0])
def test_hot_key_is_split_across_tasks_even_with_identical_timestamps(
    spark, configure, seconds_apart
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    time_expr = f"timestamp_ntz '2025-03-17' + make_dt_interval(0, 0, 0, id * {seconds_apart}) AS time"
    df = spark.range(60_000).selectExpr("1 AS key", time_expr, "id")
    timelines = Timelines.of(
        df, "key", ["time", "id"], by_time("time", "id")
    ).with_columns(last=previous("id"))
    partition_counts_df = (
        timelines.rows().where("last = id - 1").groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 59_999 and max_partition_rows < total_rows / 3
