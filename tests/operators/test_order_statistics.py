import random
from math import ceil
from statistics import mean, median

import pytest

from kerbside.operators.percentiles import discrete_percentiles, exact_median
from kerbside.operators.ranking import latest_per_key, with_rank
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_query_plan

VALUES = {
    size: sorted(random.Random(size).choices(range(-50, 200), k=size))
    for size in (1, 2, 5, 100, 301)
}


@pytest.fixture
def rows(spark):
    records = [
        (key, value) for key, values in VALUES.items() for value in (*values, None)
    ]
    return spark.createDataFrame(records, "key int, value bigint")


def test_discrete_percentiles(rows):
    expected = [
        (
            size,
            size,
            float(mean(values)),
            values[ceil(size / 2) - 1],
            values[ceil(size * 99 / 100) - 1],
        )
        for size, values in VALUES.items()
    ]
    assert_same_rows(
        collect_sorted_rows(discrete_percentiles(rows, ["key"], "value", [50, 99])),
        expected,
    )


@pytest.mark.parametrize("bin_width", [1, 16, 1000])
def test_exact_median_is_independent_of_bin_width(rows, bin_width):
    expected = [(key, float(median(values))) for key, values in VALUES.items()]
    assert_same_rows(
        collect_sorted_rows(exact_median(rows, ["key"], "value", bin_width)), expected
    )


def test_ties_share_rank_and_null_scores_get_null_rank(rows):
    for key, value, rank in with_rank(rows, "key", "value", "rank").collect():
        assert rank == (
            None if value is None else 1 + sum(other > value for other in VALUES[key])
        )


def test_latest_per_key_deduplicates_before_shuffle(rows):
    latest_df = latest_per_key(rows, ["key"], ["value"])
    assert "row_number(), 1, Partial" in get_query_plan(latest_df)
    assert_same_rows(
        collect_sorted_rows(latest_df),
        [(key, values[-1]) for key, values in VALUES.items()],
    )
