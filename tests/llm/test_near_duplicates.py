"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from ledgerhound.llm import near_duplicates
from ledgerhound.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ledgerhound.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from ledgerhound.llm.set_sketch import Comparison, SetSketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_documents_df,
    random_words,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, data_folder

SKETCH = SetSketch()


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    component_ids = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"edit{rng.randrange(3)}" if i in positions else word
        for i, word in enumerate(words)
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Build texts that cover the near-duplicate edge cases.

    Includes variants near the similarity threshold (with the original omitted), a transitive chain,
    texts sharing a passage, and pairs right at the threshold boundary.
    """
    rng = random.Random(7)
    long_doc_words = random_words(1, 40_000)
    return [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(random_words(2, 90), rng.randint(1, 3), rng)
            for _ in range(120)
        ),
        *(
            " ".join(random_words(3, 700)[start : start + 100])
            for start in range(0, 400, 8)
        ),
        *(
            " ".join(random_words(4, 60) + random_words(100 + i, 3 + i // 2))
            for i in range(80)
        ),
        *(" ".join(random_words(5, 200)[:count]) for count in (103, 83, 66)),
        *["The Same Hot Text", "the same  hot\ntext"] * 60,
        *(
            " ".join(long_doc_words),
            apply_random_edits(long_doc_words, 500, rng),
            "ÉCOLE",
            "école",
        ),
    ]


@pytest.mark.parametrize(
    "tile_shingles, settings", [(200_000, "uncoalesced"), (6_000, "without_broadcast")]
)
def test_groups_match_brute_force(spark, request, tile_shingles, settings):
    request.getfixturevalue(settings)
    texts = make_near_duplicate_texts()
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts), "kept", "bucket", "n_shingles"
    )
    groups_df = group_near_duplicates(
        documents_df, SimilarityConfig(shingle_words=4), tile_shingles
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 4)


@pytest.fixture
def searches(monkeypatch):
    """Record the bucket members passed to each ``_links_within`` call."""
    calls = []
    original_search = near_duplicates._links_within

    def record_search(members_df, *args):
        calls.append(members_df.collect())
        return original_search(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", record_search)
    return calls


def test_avoids_repeating_search_for_each_shared_band(spark, searches):
    rng = random.Random(3)
    texts = [
        apply_random_edits(random_words(2, 90), rng.randint(1, 3), rng)
        for _ in range(200)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 4)
    assert 0 < len(searches[1]) < 3 * len(texts)


def test_skips_pairwise_comparison_for_boilerplate_below_threshold(spark, searches):
    texts = [
        " ".join(random_words(6, 88) + random_words(200 + i, 15)) for i in range(100)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts, 4)
    assert searches[0] and not searches[1]


def test_merges_only_overlapping_buckets(spark):
    identical = [
        (bucket, doc_id, 50, doc_id, 1, doc_id != 1)
        for bucket in (101, 102)
        for doc_id in (1, 2)
    ]
    chain = [
        (103, 3, 50, 3, 3, False),
        (103, 4, 50, 4, 3, True),
        (104, 5, 50, 3, 3, False),
        (104, 6, 50, 6, 3, True),
    ]
    schema = "bucket long, doc_id long, n_shingles long, group long, largest long, is_probe boolean"
    merged_df = near_duplicates._merge_overlapping_buckets(
        spark.createDataFrame(identical + chain, schema)
    )
    assignments = sorted(merged_df.select("bucket", "doc_id").collect())
    assert assignments == [(1, 1), (1, 2), (103, 3), (103, 4), (104, 5), (104, 6)]


def test_groups_edge_case_rows_and_threshold_pairs_among_near_misses(spark):
    boilerplate = random_words(6, 150)
    near_misses = [" ".join(boilerplate + random_words(300 + i, 1)) for i in range(9)]
    # Each pair shares 184 of 230 shingles (exactly 80%), but is below the threshold against the boilerplate alone.
    text_a1, text_a2, text_b1, text_b2 = (
        " ".join(boilerplate + random_words(7 + i // 2, 37) + random_words(400 + i, 23))
        for i in range(4)
    )
    rows = [
        (1, text_a1),
        (2, text_a2),
        (3, text_b1),
        (4, text_b2),
        (4, "another text under the same id"),
    ]
    rows += [
        (5, None),
        (6, ""),
        (None, text_a1),
        (10, near_misses[0]),
        *enumerate(near_misses, 10),
    ]
    ids, texts = zip(*rows)
    single_bucket_config = SimilarityConfig(
        shingle_words=4, sketch=SetSketch(bands=1, band_registers=1)
    )
    actual = group_near_duplicates(
        make_documents_df(spark, texts, ids), single_bucket_config
    ).collect()
    assert len(actual) == len(rows)
    expected = {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, None: None} | dict.fromkeys(
        range(10, 19), 10
    )
    assert {(row.doc_id, row.component_id) for row in actual} == set(expected.items())


def test_share_band_requires_all_band_registers_to_match():
    candidates = np.array([[1, 2, 0, 0], [0, 2, 3, 0], [0, 0, 3, 4]])
    sketch = SetSketch(bands=2, band_registers=2)
    assert sketch.share_band(np.array([1, 2, 3, 4]), candidates).tolist() == [
        True,
        False,
        True,
    ]


def test_sample_corpus_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_same_table(
        near_duplicate_groups(spark, folder).toArrow(),
        run_corpus_sql(NEAR_DUPLICATE_GROUPS_SQL, folder),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "A B", "a b", "c", "c", None, None, "a b"]
    ids = [4, 2, 7, 9, 9, 5, 6, None]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts, ids).select("text", "doc_id"), "kept", "rows"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        2,
        5,
        6,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.mark.parametrize("sizes", [(1, 1), (0, 30), (3, 5_000), (700, 900)])
def test_sketches_merge_by_elementwise_maximum(sizes):
    left = hashes(1, sizes[0])
    right = hashes(2, sizes[1])
    merged = np.maximum(SKETCH.registers(left), SKETCH.registers(right))
    assert merged.tolist() == SKETCH.registers(np.concatenate([right, left])).tolist()


@pytest.mark.parametrize(
    "common, only_left, only_right", [(800, 100, 100), (8, 0, 2), (300, 500, 200)]
)
def test_estimate_maximizes_likelihood_and_approximates_jaccard_similarity(
    common, only_left, only_right
):
    union_size = common + only_left + only_right
    sizes = np.array([common + only_left]), np.array([common + only_right])
    left = np.array(
        [
            SKETCH.registers(hashes(seed, union_size)[: common + only_left])
            for seed in range(200)
        ]
    )
    right = np.array(
        [SKETCH.registers(hashes(seed, union_size)[only_left:]) for seed in range(200)]
    )
    comparison = Comparison(left, sizes[0], right, sizes[1])
    estimates = comparison.estimate()
    grid = np.linspace(0, min(sizes) / max(sizes), 1_000)
    assert estimates == approx(
        grid.ravel()[comparison.log_likelihood(grid).argmax(axis=0)], abs=0.002
    )
    assert (
        estimates.mean() == approx(common / union_size, abs=0.01)
        and estimates.std() < 0.04
    )
    assert SKETCH.may_reach(0.8, comparison).mean() == (common / union_size >= 0.8)
