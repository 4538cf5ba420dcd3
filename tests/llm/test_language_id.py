import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from kerbside.llm.language_id import (
    SLOT_BITS,
    LanguageBloomFilters,
    fit_language_filters,
    filter_by_language,
)
from kerbside.llm.queries import language_predictions
from kerbside.llm.tables import read_table
from tests.llm.corpus import make_documents, generate_text, table
from tests.support.compare import collect_sorted_rows

# Ten synthetic languages, so each slot's bitmask needs more than one byte. Adjacent languages share half their letters.
LETTERS = "abcdefghijklmnopqrstuvwxyzαβγδεжзиклмнопр你好世界"
ALPHABETS = {f"l{i}": LETTERS[4 * i : 4 * i + 8] for i in range(10)}


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    rows = [
        (0, generate_text(3000, 0, letters), language)
        for language, letters in ALPHABETS.items()
    ]
    mislabelled = [(0, generate_text(100, 1, ALPHABETS["l9"]), "l0")]
    return fit_language_filters(table("documents", rows + mislabelled))


def identify_languages(filters: LanguageBloomFilters, texts) -> list[tuple[str, float]]:
    return [
        row[0]
        for row in make_documents(texts)
        .orderBy("doc_id")
        .select(filters.identify("text"))
        .collect()
    ]


def test_identifies_unseen_documents_using_full_text(filters):
    texts = [generate_text(30, 2, letters).upper() for letters in ALPHABETS.values()]
    mixed_language_text = f"{generate_text(20_000, 3, ALPHABETS['l1'])} {generate_text(30_000, 3, ALPHABETS['l5'])}"
    assert [
        prediction.lang_pred
        for prediction in identify_languages(filters, [*texts, mixed_language_text])
    ] == [*ALPHABETS, "l5"]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_known_language(
    filters,
):
    *no_letter_predictions, unknown_script_prediction = identify_languages(
        filters, [None, "", "12 + 3 😀", "\u0301", "שלום"]
    )
    assert (
        no_letter_predictions == [("und", 0.0)] * 4
        and unknown_script_prediction.lang_pred in ALPHABETS
        and unknown_script_prediction.score == 0
    )


def test_prediction_corrects_for_false_positives_of_saturated_filter(filters):
    noise = (np.random.default_rng(0).random(2**SLOT_BITS) < 0.9).astype(np.uint8)
    slots = (filters.slots[:, :1] & 1) | (noise[:, None] << 1)
    language = filters.languages[0]
    saturated_filters = LanguageBloomFilters(
        [language, "noise"], slots, np.array([0, 0.9**3])
    )
    half_known_text = f"{generate_text(2000, 4, ALPHABETS[language])} {generate_text(2000, 4, 'אבגדהוזחטי')}"
    assert (
        identify_languages(saturated_filters, [half_known_text])[0].lang_pred
        == language
    )


def test_drops_documents_not_in_target_languages(filters):
    docs_df = make_documents(
        [
            generate_text(30, 5, ALPHABETS["l0"]),
            generate_text(30, 5, ALPHABETS["l7"]),
            "שלום עולם",
            "42",
        ]
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, filters).select("doc_id")
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        filter_by_language(docs_df, filters, languages=["l7"]).select("doc_id")
    ) == [(1,)]


def test_edge_case_rows(odd):
    filtered_df = filter_by_language(odd, fit_language_filters(odd))
    assert filtered_df.columns == odd.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        odd.where("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 9)")
    )


def test_untrained_filters_only_drop_texts_without_letters(empty):
    untrained_filters = fit_language_filters(empty)
    assert (
        identify_languages(untrained_filters, ["word"]) == [("und", 0.0)]
        and filter_by_language(empty, untrained_filters).isEmpty()
    )
    assert collect_sorted_rows(
        filter_by_language(
            make_documents(["word", "42", None]), untrained_filters
        ).select("doc_id")
    ) == [(0,)]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions_df = language_predictions(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    metrics = F.count("*"), avg(is_correct), F.min("score"), F.max("score")
    count, accuracy, min_score, max_score = (
        predictions_df.where("held_out").agg(*metrics).first()
    )
    assert count == sum(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(1000)
    )
    assert accuracy >= 0.98 and 0.2 <= min_score <= max_score <= 1
