import random
from datetime import timedelta

import pytest

from kerbside.functions.times import DAY
from kerbside.operators.intervals import merge_intervals, split_intervals
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import at

SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz, parts bigint"


@pytest.mark.parametrize(
    "gap", [timedelta(0), timedelta(seconds=20), timedelta(minutes=2)]
)
def test_merge_intervals_matches_sweep_line_reference(spark, gap):
    rng = random.Random(1)
    intervals = []
    expected = []
    for _ in range(500):
        start = at("00:00") + timedelta(seconds=10 * rng.randrange(2000))
        intervals.append(
            (
                rng.choice([1, 1, 2]),
                start,
                start + timedelta(seconds=rng.choice([0, 10, 30, 200])),
                1,
            )
        )
    for key, start, end, _ in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, end, 1))
    merged_df = merge_intervals(
        spark.createDataFrame(intervals, SCHEMA), ["key"], gap, sums=["parts"]
    )
    assert_same_rows(collect_sorted_rows(merged_df), expected)


def test_interval_ending_at_midnight_excludes_next_day(spark):
    intervals_df = spark.createDataFrame(
        [(1, at("22:00", 15), at("00:00", 17), 1)], SCHEMA
    )
    assert collect_sorted_rows(
        split_intervals(intervals_df, DAY).select("start", "end")
    ) == [
        (at("22:00", 15), at("00:00", 16)),
        (at("00:00", 16), at("00:00", 17)),
    ]
