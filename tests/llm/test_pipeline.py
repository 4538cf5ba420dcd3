from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from kerbside.workspace import materialize
from tests.llm.corpus import generate_text, table

BENCHMARK_TEXT = generate_text(30, 99)


@pytest.fixture
def folder(tmp_path) -> str:
    table("benchmark", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    clean_rows = [
        (doc_id, generate_text(1000, doc_id), "en", "small" if doc_id < 4 else "large")
        for doc_id in range(12)
    ]
    bad_rows = [
        (20, "1 2 3"),
        (21, clean_rows[0][1]),
        (22, f"{clean_rows[5][1]} more"),
        (23, f"{generate_text(500, 50)} {BENCHMARK_TEXT}"),
    ]
    table(
        "documents", clean_rows + [(*row, "en", "large") for row in bad_rows]
    ).write.parquet(f"{folder}/documents.parquet")
    result = run(spark, folder).collect()
    copies = Counter(row.doc_id for row in result)
    assert [copies[doc_id] for doc_id in range(4)] == [2] * 4
    assert {copies[doc_id] for doc_id in range(4, 12)} == {0, 1} and max(copies) < 12
    assert len({(row.doc_id, row.shard) for row in result}) == len(copies)


@pytest.mark.parametrize("rows, surviving", [("odd", {4, 5, 6}), ("empty", set())])
def test_stages_preserve_schema_for_edge_case_and_empty_tables(
    spark, folder, request, rows, surviving
):
    docs_df = input_df = request.getfixturevalue(rows)
    for name, stage in STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
    assert docs_df.drop("slot", "shard").subtract(input_df).isEmpty()
    assert {row.doc_id for row in docs_df.where("source != 'c'").collect()} == surviving
