"""Test quality metrics against a pure-Python reference, and filter decisions against labeled data."""

import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerhound.llm.corpus import read_documents
from ledgerhound.llm.quality import (
    References,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from ledgerhound.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    read_sample_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import data_folder, get_executed_plan

BASE_QUALITY_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_basics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return References.fit(read_documents(spark, data_folder("sf0.01")))


@pytest.fixture(scope="module")
def prose():
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows("labels") if row["quality"]
    }
    english_texts = (
        row["text"]
        for row in read_sample_rows("documents")
        if row["lang"] == "en" and row["doc_id"] in high_quality_ids
    )
    return next(text for text in english_texts if len(split_words(text)) > 300)


def test_base_metrics_match_python_reference(spark, references):
    two_letter_texts = [
        " ".join(random.Random(size).choices("ab", k=size)) for size in range(5, 80)
    ]
    borderline = [
        " ".join(random_words(1, 15) + random_words(2, count) + random_words(1, 15))
        for count in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *two_letter_texts,
        *borderline,
        "a " * 8,
        "a " * 9,
        "#*$%&|<>^[]\\-",
    ]
    texts.append(" ".join(random_words(3, 100_000)))
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts, lang=["en"] * len(texts)),
        "KEPT",
        "words",
        "n_words",
    )
    evaluated_df = evaluate_quality(documents_df, references)
    assert evaluated_df.orderBy("doc_id").select(
        *BASE_QUALITY_COLUMNS
    ).collect() == list(map(plain_basics, texts))
    assert evaluated_df.where("base_failed AND kept").isEmpty()
    assert evaluated_df.select("words", "row").distinct().collect() == [
        ("extra", "extra")
    ]


def test_verdicts_match_labels_without_python_udfs(spark):
    verdicts_df = quality_verdicts(spark, data_folder("sf0.01"))
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
    kept_by_id = {
        row.doc_id: row.kept for row in verdicts_df.collect() if not row.base_failed
    }
    labels = [
        (row["quality"], kept_by_id[row["doc_id"]])
        for row in read_sample_rows("labels")
        if row["doc_id"] in kept_by_id
    ]
    assert mean(is_kept for quality, is_kept in labels if quality) >= 0.99
    assert mean(is_kept for quality, is_kept in labels if not quality) <= 0.1


def test_each_histogram_filters_its_type_of_low_quality_text(spark, references, prose):
    # The low-quality texts are synthetic.
    numbers = " ".join(map(str, range(1_000, 1_300)))
    keywords = " ".join(random_words(4, 400))
    texts = [
        prose,
        prose.upper(),
        numbers,
        keywords,
        " ".join(random_words(4, 30)),
        prose,
        prose.upper(),
        keywords,
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts, lang=["en"] * 5 + [None, None, "unknown"]),
        "kept",
    )
    filtered_df = filter_by_quality(documents_df, references)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 4, 5, 7]


def test_keeps_prose_that_mostly_quotes_another_language(spark, references, prose):
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows("labels") if row["quality"]
    }
    french_text = " ".join(
        row["text"]
        for row in read_sample_rows("documents")
        if row["lang"] == "fr" and row["doc_id"] in high_quality_ids
    )
    mixed_text = " ".join(split_words(french_text)[:60] + split_words(prose)[:240])
    assert (
        filter_by_quality(
            make_documents_df(spark, [mixed_text], lang=["fr"]), references
        ).count()
        == 1
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_applies_only_base_rules_when_references_are_empty(spark, prose):
    empty_df = make_documents_df(spark, [], lang=[])
    references = References.fit(empty_df)
    assert evaluate_quality(empty_df, references).collect() == []
    evaluated_df = evaluate_quality(
        make_documents_df(spark, [prose, prose, None], [1, 1, None], lang=["en"] * 3),
        references,
    )
    assert Counter(evaluated_df.select("kept", "class_distance").collect()) == {
        (True, None): 2,
        (False, None): 1,
    }
