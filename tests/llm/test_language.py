"""Tests for mixed-language identification on synthetic languages and held-out documents."""

import zlib

import pytest
from pyspark.sql import functions as F

from rollbook.llm import jobs, language
from rollbook.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    collect_ids,
    make_numbered_documents,
    generate_text,
)

SYLLABLES = {
    "ka": "ka lo mi ne su ta ri vo de ba",
    "öz": "öz gül ış ne ta yor çe ler",
    "ру": "ра бо ти ко сме ну ля",
}


def generate_language_text(lang, num_words, seed=0):
    return generate_text((lang, seed), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_language_text(lang, 2000, "training"), lang) for lang in SYLLABLES
    ]
    return train_language_model(
        documents(spark, [*rows, (1, "123", "digits"), (2, "unlabelled", None)])
    )


def test_detects_languages_and_proportions(spark, model):
    texts = [
        generate_language_text("öz", 6),
        f"{generate_language_text('ka', 70)} {generate_language_text('öz', 30)}",
        f"{generate_language_text('ka', 20)} {generate_language_text('ру', 50)} {generate_language_text('öz', 30)}",
        f"{generate_language_text('ka', 200)} yor",
    ]
    result = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    assert model.languages == ("ka", "öz", "ру")
    assert [result[id].languages for id in range(4)] == [
        ["öz"],
        ["ka", "öz"],
        ["ру", "öz", "ka"],
        ["ka"],
    ]
    assert result[1].proportions == pytest.approx([0.7, 0.3], abs=0.02)
    assert result[2].proportions == pytest.approx([0.5, 0.3, 0.2], abs=0.02)
    assert [result[id].score for id in range(4)] == pytest.approx(
        [1, 0.7, 0.5, 1], abs=0.02
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    even_mix = f"{generate_language_text('ka', 50)} {generate_language_text('ру', 50)}"
    docs = make_numbered_documents(
        spark,
        [
            generate_language_text("ka", 9),
            even_mix,
            generate_text(0, 60, "αβ γδ εζ ηθ"),
            "12 + 3 ́",
        ],
    )
    result = collect_by_id(identify_languages(docs, model))
    assert result[2].lang_pred in SYLLABLES and result[2].score < 0.1
    assert result[3][1:] == ("und", 0.0, [], [])
    assert collect_ids(filter_identified_documents(docs, model)) == [0, 1]


def test_breaks_ties_by_language_order(spark):
    tied_docs = documents(spark, [(0, "same words", "b"), (1, "same words", "a")])
    result = identify_languages(tied_docs, train_language_model(tied_docs)).first()
    assert (result.lang_pred, result.score) == ("a", pytest.approx(0.5))


def test_held_out_accuracy_without_label_leakage(spark, school_year, tmp_path):
    docs = jobs.read(spark, school_year)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {id for id in true_labels if zlib.crc32(str(id).encode()) % 4 == 2}
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_by_id(jobs.language_mixtures(spark, str(tmp_path)))
    assert {id for id, row in result.items() if row.held_out} == held_out_ids
    assert sum(
        result[id].lang_pred == true_labels[id] for id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert all(
        0 <= row.score <= 1 and row.lang_pred != "wrong" for row in result.values()
    )


def test_handles_edge_case_rows(odd_docs):
    model = train_language_model(odd_docs)
    result = identify_languages(odd_docs, model).collect()
    assert collect_ids(result) == collect_ids(EDGE_CASE_ROWS)
    assert collect_ids([row for row in result if row.lang_pred == "und"]) == [
        3,
        4,
        5,
        None,
    ]
    identified_df = filter_identified_documents(odd_docs, model)
    assert identified_df.dtypes == odd_docs.dtypes
    assert collect_ids(identified_df) == collect_ids(
        [row for row in result if row.lang_pred == "ka"]
    )
    assert identified_df.first()["score"] == "my score"


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs, model):
    assert identify_languages(no_docs, model).collect() == []
    result = identify_languages(odd_docs, train_language_model(no_docs)).collect()
    assert {row[1:3] for row in result} == {("und", 0.0)}


def test_too_many_languages_raises_error(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(documents(spark, [(0, "one", "a"), (1, "two", "b")]))
