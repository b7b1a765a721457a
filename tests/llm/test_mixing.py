"""Test per-source word budgets against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pytest import approx

from ledgerhound.llm.mixing import Mixture, mix_documents, plan_mix
from ledgerhound.llm.queries import TRAINING_MIXTURE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    add_conflicting_columns,
    split_words,
)

TEXTS = (
    [" \n".join(random_words(seed, 1 + seed % 70)) for seed in range(300)]
    + EDGE_CASE_TEXTS
    + ["long " * 9_000, ""]
)
SOURCES = [
    *random.Random(1).choices(
        ["hot", "B", "a", "", "～", "😀", None],
        [20, 1, 6, 3, 2, 9, 4],
        k=len(TEXTS) - 2,
    ),
    *("hot", "wordless"),
]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def documents(spark):
    return add_conflicting_columns(
        make_documents_df(spark, TEXTS, source=SOURCES),
        "size",
        "key",
        "epoch",
        "origin",
        "taken",
    )


@pytest.fixture(scope="module")
def plan(documents):
    return sorted(plan_mix(documents, TRAINING_MIXTURE).collect())


def test_each_source_contributes_its_target_word_count(plan):
    assert [row.size for row in plan] == [len(split_words(text)) for text in TEXTS]
    sizes, sampled_counts = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = reference_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], approx(targets[row.source]))
        for row in plan
    )
    assert dict(sampled_counts) == approx(targets, abs=0.5)
    assert all(0 <= row.taken <= 2 * row.size for row in plan)
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_plan_is_independent_of_partitioning(
    documents, plan, uncoalesced, without_broadcast
):
    assert (
        sorted(plan_mix(documents.repartition(5), TRAINING_MIXTURE).collect()) == plan
    )


def test_mixed_word_counts_match_plan(documents, plan):
    mixed_df = mix_documents(documents, TRAINING_MIXTURE)
    assert sorted(mixed_df.columns) == sorted(documents.columns)
    sampled_counts = Counter()
    for row in mixed_df.collect():
        assert (
            TEXTS[row.doc_id].startswith(row.text)
            and row.epoch in (0, 1)
            and row["size"] == "extra"
        )
        sampled_counts[row.doc_id] += len(split_words(row.text))
    assert sampled_counts == Counter({row.doc_id: row.taken for row in plan})


def test_plan_handles_named_weights_duplicate_rows_and_unreachable_budget(spark):
    documents_df = make_documents_df(
        spark, ["a b c d"] * 4, [1, 1, None, 2], source=["x", "x", None, "unnamed"]
    )
    for mixture, expected in [
        (Mixture({"x": 3, None: 1}, scale=0.5), [3, 3, 2, 0]),
        (Mixture({"x": 3, None: 1}, scale=9, max_epochs=3), [12, 12, 12, 0]),
    ]:
        assert (
            sorted(
                (row.taken for row in plan_mix(documents_df, mixture).collect()),
                reverse=True,
            )
            == expected
        )


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_documents(
            make_documents_df(spark, [], source=[]), TRAINING_MIXTURE
        ).collect()
        == []
    )
