import math
from collections import Counter

import pytest

from kerbside.llm.mixing import (
    MixtureConfig,
    mix_sources,
    mixture_report,
    compute_sampling_rates,
    weights_by_name,
)
from kerbside.llm.queries import MIXTURE, source_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    table,
    reference_tokenize,
)
from tests.support.compare import collect_sorted_rows


def targets(sizes: dict, mixture: MixtureConfig = MIXTURE) -> dict:
    rates_df = compute_sampling_rates(
        table("source string, size bigint", sizes.items()), mixture
    )
    return {row.source: row.target for row in rates_df.collect()}


def test_weights_are_assigned_in_code_point_order_with_nulls_last():
    sizes = dict.fromkeys(["b", None, "😀", "￮", "Z"], 90)
    assert targets(sizes) == pytest.approx(
        {"Z": 50, "b": 100, "￮": 150, "😀": 50, None: 100}
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert targets({"a": 840, "b": 150, "c": 10}) == pytest.approx(
        {"a": 520, "b": 450, "c": 30}
    )
    assert targets(
        {"a": 10, "b": 0, "c": 5}, MixtureConfig(MIXTURE.weight, budget=9)
    ) == {"a": 30, "b": 0, "c": 15}
    mixture = MixtureConfig(weights_by_name({"a": 1, None: 3}))
    assert targets({"a": 40, "b": 40, None: 40}, mixture) == pytest.approx(
        {"a": 30, "b": 0, None: 90}
    )


def test_mix_approximates_targets_and_matches_report_regardless_of_partitioning(
    nothing_broadcast,
):
    sources = ["hot"] * 6 + ["a", "a", "b", None]
    docs_df = table(
        "documents",
        [(n, "word " * (n % 7 + 1), None, sources[n % 10]) for n in range(10_000)],
    )
    report_rows = mixture_report(docs_df, MIXTURE).collect()
    mixed_df = mix_sources(docs_df.repartition(5), MIXTURE)
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in report_rows}
    )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in report_rows
    )
    for source, target in {row.source: row.target for row in report_rows}.items():
        assert sum(
            row.taken for row in report_rows if row.source == source
        ) == pytest.approx(target, rel=0.05)
    assert_native_plan(mixed_df)


def test_edge_case_rows(odd):
    report_df = mixture_report(odd, MIXTURE)
    assert set(collect_sorted_rows(report_df.select("doc_id", "size"))) == {
        (row[0], len(reference_tokenize(row[1]))) for row in EDGE_CASE_ROWS
    }
    mixed_df = mix_sources(odd, MIXTURE)
    assert mixed_df.columns == odd.columns and mixed_df.subtract(odd).isEmpty()
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert [copies[doc_id] for doc_id in range(1, 7)] == [0, 3, 0, 3, 3, 9]


def test_duplicate_rows_are_reported_separately_and_respect_cap():
    docs_df = table(
        "documents",
        [(1, "two words", None, "small")] * 2 + [(2, "word " * 96, None, "large")],
    )
    report_df = mixture_report(docs_df, MIXTURE).where("source = 'small'")
    assert (
        collect_sorted_rows(
            report_df.select("doc_id", "size", "source_size", "target", "taken")
        )
        == [(1, 2, 4, 12.0, 6)] * 2
    )


def test_empty_tables(empty):
    assert (
        mix_sources(empty, MIXTURE).isEmpty()
        and mixture_report(empty, MIXTURE).isEmpty()
    )


def test_sample_targets_sum_to_word_count_and_every_source_is_within_tolerance(
    spark, sample_dir
):
    report_rows = source_mixture(spark, sample_dir).collect()
    assert len(report_rows) == 1000 and all(
        row.taken <= 3 * row.size for row in report_rows
    )
    assert sum(
        {row.source: row.target for row in report_rows}.values()
    ) == pytest.approx(sum(row.size for row in report_rows))
    for source, target in {row.source: row.target for row in report_rows}.items():
        assert sum(
            row.taken for row in report_rows if row.source == source
        ) == pytest.approx(target, rel=0.1)
