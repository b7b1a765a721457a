"""Test language identification on held-out documents."""

import zlib
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhound.llm.corpus import read_documents
from ledgerhound.llm.language import (
    LanguageModel,
    LetterSpace,
    filter_identified_languages,
    extract_trigrams,
)
from ledgerhound.llm.queries import language_predictions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_folder

TRAINING_TEXTS = {
    "en": "the weather was mild and the children went walking through the northern woods with their father",
    "de": "das wetter war schön und die kinder gingen mit ihrem vater durch die nördlichen wälder spazieren",
    "ru": "погода была мягкой и дети пошли гулять по северному лесу вместе со своим отцом",
}


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_documents_df(
            spark,
            [*TRAINING_TEXTS.values(), "skip me", "12"],
            lang=[*TRAINING_TEXTS, None, "digits"],
        )
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    rows = sorted(language_predictions(spark, data_folder("sf0.01")).collect())
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )

    corrupted_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]), "xx"
    ).otherwise(F.col("lang"))
    documents = read_documents(spark, data_folder("sf0.01")).withColumn(
        "lang", corrupted_lang
    )
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(language_predictions(spark, str(tmp_path)).collect()) == rows


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("de", "en", "ru")
    texts = [*EDGE_CASE_TEXTS, "7 " * 500_000 + "дети пошли гулять"]
    rows = (
        model.identify(
            add_conflicting_columns(make_documents_df(spark, texts), "Score")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred == "und" for row in rows] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row.score <= 1 and row.row == "extra" for row in rows)
    assert rows[-1].lang_pred == "ru"


def test_filter_drops_unknown_scripts_and_relabels_remaining_rows(spark, model):
    texts = [
        "THEIR CHILDREN WENT",
        "die wälder",
        "die wälder",
        "ο καιρός ήταν ήπιος",
        None,
    ]
    documents = add_conflicting_columns(
        make_documents_df(
            spark, texts, [1, 2, 2, 3, 4], lang=["ru", None, None, "en", "en"]
        ),
        "score",
    )
    filtered_df = filter_identified_languages(documents, model)
    assert filtered_df.columns == documents.columns
    assert sorted(filtered_df.select("doc_id", "lang", "score").collect()) == [
        (1, "en", "extra"),
        *[(2, "de", "extra")] * 2,
    ]


def test_breaks_ties_alphabetically(spark):
    documents = make_documents_df(spark, ["same words"] * 2, lang=["b", "a"])
    assert {
        row.lang_pred
        for row in LanguageModel.fit(documents).identify(documents).collect()
    } == {"a"}


def test_empty_model_predicts_undetermined_and_keeps_all_rows(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    documents = make_documents_df(spark, ["words"], lang=[None])
    model = LanguageModel.fit(empty_df)
    assert model.identify(empty_df).collect() == []
    assert model.identify(documents).select("lang_pred", "score").collect() == [
        ("und", 0)
    ]
    assert filter_identified_languages(documents, model).count() == 1


def test_binding_is_order_sensitive_and_bundling_is_linear():
    space = LetterSpace(2048)
    trigrams = np.array([extract_trigrams("abc")[1], extract_trigrams("cba")[1]])
    forward, backward = (
        space.bundle(trigrams[[index]], np.ones(1)) for index in (0, 1)
    )
    assert set(forward) == {-1, 1} and abs(forward @ backward) < 0.1 * 2048
    assert (
        space.bundle(trigrams, np.array([2.0, 3.0])) == 2 * forward + 3 * backward
    ).all()
