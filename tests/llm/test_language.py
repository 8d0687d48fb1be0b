"""Test language identification on two synthetic languages and on held-out sample documents."""

from statistics import mean

import pyarrow as pa
import pytest

from tapledger.llm import queries
from tapledger.llm.language import identify_language, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
    words,
)

FOREIGN_SYLLABLES = "krz tsch brr zwü pfö gn".split()


@pytest.fixture(scope="module")
def training(spark):
    soft_text = " ".join(words(900, 1)) + " krzbrrgnkrzbrrgn" * 9
    harsh_text = " ".join(words(600, 2, FOREIGN_SYLLABLES))
    rows = [
        (1, soft_text, "soft"),
        (2, harsh_text, "harsh"),
        (3, "qqq " * 50, None),
        (4, None, "mute"),
        (5, "1 2", "sum"),
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_entries=600)


def predict_languages(model, *texts):
    return [
        tuple(prediction.values())
        for prediction in model.predict(pa.array(texts, pa.large_string())).to_pylist()
    ]


def test_model_excludes_languages_without_words_and_respects_max_entries(model):
    assert model.languages == ["soft", "harsh"]
    assert all(0 < len(table.gains) <= 600 for table in model.tables)


def test_known_words_take_precedence_and_unseen_words_back_off_to_ngrams(model):
    by_word, by_long_ngrams, by_characters = predict_languages(
        model, "KRZBRRGNKRZBRRGN!", "krzbrrgnkrzbrr", "üöüöüö"
    )
    assert [by_word[0], by_long_ngrams[0], by_characters[0]] == [
        "soft",
        "harsh",
        "harsh",
    ]


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(model):
    assert predict_languages(model, "", "12 + 3 😀", "́ 1́", "日本語") == [
        ("und", 0)
    ] * 3 + [("soft", 0.5)]


def test_prediction_uses_full_text(model):
    [(language, score)] = predict_languages(
        model, " ".join(words(3000, 3) + words(9000, 4, FOREIGN_SYLLABLES))
    )
    assert language == "harsh" and 0.99 < score <= 1


def test_predicts_language_for_every_edge_case_row(spark, model):
    rows = identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert [row.lang_pred for row in rows] == [
        "soft" if (text or "").strip() else "und" for _, text in EDGE_CASE_ROWS
    ]
    assert_extra_columns_preserved(rows[0], "score")


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    assert predict_languages(train_language_model(documents(spark, [])), "kalo") == [
        ("und", 0)
    ]


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        queries.table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.document_languages(spark, data_dir).collect()
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(labels) and 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert mean(held_out_correct) >= 0.95
