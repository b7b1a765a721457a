from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from ledgerhound.models.cart import LEAF, NODE_DTYPE, TreeLimits
from ledgerhound.models.forest import Forest
from ledgerhound.models.forest_model import ForestModel, StoredForest
from ledgerhound.models.parts import (
    PART_SCHEMA,
    TreeTrainer,
    build_part_table,
    compute_votes,
    vote_on_pairs,
)
from ledgerhound.models.stands import SubforestData
from ledgerhound.models.tree import DecisionTree
from ledgerhound.operators.sampling import undersample
from ledgerhound.operators.split import count_classes
from ledgerhound.workspace import materialize
from tests.support import (
    auc,
    measure_peak_memory,
    measure_shuffle_bytes,
    make_training_df,
)

FEATURE_NAMES = ["x", "y", "noise", "constant"]


def make_ring_dataset(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and points, where points beyond radius 2 in the first two features (about 1 in 7) are positive."""
    points = np.random.default_rng(seed).normal(size=(size, 4)) * [1, 1, 1, 0]
    return np.hypot(points[:, 0], points[:, 1]) > 2, points


@pytest.fixture(scope="module")
def train(spark):
    return materialize(make_training_df(spark, *make_ring_dataset(1, 1_500)))


@pytest.fixture(scope="module")
def unseen(spark):
    return materialize(make_training_df(spark, *make_ring_dataset(2, 500)))


def scores(model, df) -> list[float]:
    return [row.score for row in sorted(model.score(df).collect())]


def compute_model_auc(model, df) -> float:
    return auc(*zip(*model.score(df).select("label", "score").collect()))


def assert_fits_ring_dataset(model, holdout_df) -> None:
    assert compute_model_auc(model, holdout_df) > 0.98
    importances = model.importances(FEATURE_NAMES)
    assert sum(importances.values()) == approx(1)
    assert (
        min(importances["x"], importances["y"])
        > 3 * importances["noise"]
        > importances["constant"]
        == 0
    )


@pytest.mark.parametrize(
    "max_rows", [10_000, 300], ids=["within the bound", "beyond the bound"]
)
@pytest.mark.parametrize(
    "settings", [{"sample": "balanced"}, {"class_weight": "per_tree"}], ids=str
)
def test_forest_fits_ring_dataset(train, unseen, settings, max_rows):
    assert_fits_ring_dataset(
        Forest(trees=24, max_rows=max_rows, **settings).fit(train), unseen
    )


@pytest.mark.parametrize("sample", ["bootstrap", "balanced"])
def test_subforests_respect_max_rows_and_cover_training_set(train, sample):
    assigned_df = Forest(trees=80, sample=sample, max_rows=380).assign_to_groves(
        train, count_classes(train)
    )
    assert {size for _, size in assigned_df.groupBy("grove").count().collect()} == {380}
    assert assigned_df.select("features").distinct().count() == 1_500


def test_subforests_share_shuffled_training_rows(spark, train):
    repartition_bytes = measure_shuffle_bytes(spark, train.repartition(2).collect)
    assert (
        measure_shuffle_bytes(
            spark, lambda: Forest(trees=200, sample="balanced", max_rows=500).fit(train)
        )
        < 5 * repartition_bytes
    )


@pytest.mark.parametrize("seed", [42, -7, 2**40])
def test_subforest_rows_match_undersample_output(train, seed):
    assigned_df = Forest(trees=20, sample="balanced", seed=seed).assign_to_groves(
        train, count_classes(train)
    )
    sampled_df = undersample(train, 20, seed).selectExpr(
        "(bag - 1) % 8", "label", "CAST(features AS array<float>)"
    )
    assert sorted(assigned_df.select("grove", "label", "features").collect()) == sorted(
        sampled_df.distinct().collect()
    )


def test_subforest_peak_memory_does_not_scale_with_tree_count():
    keys = np.arange(60_000)
    subforest = SubforestData(
        0,
        np.uint32(keys[:, None] % 2),
        keys % 2 == 1,
        keys,
        np.ones((1, len(keys)), bool),
    )
    small_trainer, large_trainer = (
        TreeTrainer(num_trees, 1, True, None, TreeLimits(1, 9, 1), 0)
        for num_trees in (3, 60)
    )
    assert measure_peak_memory(
        lambda: large_trainer.grow_grove(subforest)
    ) < 1.2 * measure_peak_memory(lambda: small_trainer.grow_grove(subforest))


def test_voting_peak_memory_does_not_scale_with_tree_count():
    rows = pa.table(
        {
            "id": np.arange(40_000),
            "features": pa.array([[0]] * 40_000, pa.list_(pa.float32())),
        }
    )
    nodes = np.array(
        [(0, 0.5, 1, 0, 0.5), (-1, 0, 0, 1, 0), (-1, 0, 0, 1, 1)], NODE_DTYPE
    ).tobytes()
    small_forest, large_forest = (
        [{"nodes": nodes, "trees": list(range(num_trees)), "roots": [0] * num_trees}]
        for num_trees in (2, 40)
    )
    assert measure_peak_memory(
        lambda: compute_votes(rows, large_forest)
    ) < 1.2 * measure_peak_memory(lambda: compute_votes(rows, small_forest))


def test_voting_receives_one_large_subforest_per_arrow_batch(
    spark, unseen, monkeypatch
):
    nodes = np.array([(LEAF, 0, 0, 0, 0.25)], NODE_DTYPE).repeat(100_000)
    subforests = pa.concat_tables(
        build_part_table(i, [i], [0], nodes, np.zeros(4)) for i in range(6)
    )
    model = ForestModel(
        spark,
        6,
        [materialize(spark.createDataFrame(subforests, PART_SCHEMA))],
        max_broadcast_bytes=0,
    )
    batch_count, pair_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def count_batches(batches):
        for batch in batches:
            batch_count.add(1)
            pair_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        "ledgerhound.models.forest_model.vote_on_pairs",
        lambda pairs: vote_on_pairs(count_batches(pairs)),
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert scores(model, unseen) == [0.25] * 500
    assert batch_count.value == pair_count.value >= 6


def test_batching_candidate_features_bounds_memory_without_changing_tree(monkeypatch):
    keys = np.arange(250_000)
    rng = np.random.default_rng(5)
    codes = np.tile(rng.integers(0, 9, (len(keys), 3), np.uint32), 2) | np.float32(
        -1
    ).view(np.uint32)
    subforest = SubforestData(
        0, codes, rng.random(len(keys)) < 0.3, keys, np.ones((1, len(keys)), bool)
    )
    small_trainer, large_trainer = (
        TreeTrainer(1, 1, True, None, TreeLimits(num_candidates, 4, 1), 0)
        for num_candidates in (1, 6)
    )
    small_trainer.grow_grove(subforest)
    assert measure_peak_memory(
        lambda: large_trainer.grow_grove(subforest)
    ) < 1.2 * measure_peak_memory(lambda: small_trainer.grow_grove(subforest))
    batched_result = large_trainer.grow_grove(subforest)
    monkeypatch.setattr("ledgerhound.models.cart._VALUES_AT_ONCE", 10**9)
    assert large_trainer.grow_grove(subforest) == batched_result


def test_subtree_groups_respect_row_limit(train):
    for tree, max_rows in ((DecisionTree(), 750), (DecisionTree(group_rows=100), 100)):
        _, assigned_df = tree.grow_crown(
            train, count_classes(train), len(FEATURE_NAMES)
        )
        assert (
            max(size for _, size in assigned_df.groupBy("node").count().collect())
            <= max_rows
        )


def test_distributed_splits_match_single_task_splits(train):
    top_nodes = np.frombuffer(
        DecisionTree().fit(train).levels[0].first().nodes, NODE_DTYPE
    )
    rows = train.selectExpr(
        "0 AS node", "0 AS depth", "label", "CAST(features AS array<float>)"
    ).toArrow()
    local_tree = TreeTrainer(1, 1, False, (1, 1), TreeLimits(4, 3, 1), 0).grow_subtree(
        rows
    )
    local_tree = np.frombuffer(local_tree["nodes"][0].as_py(), NODE_DTYPE)
    assert set(
        local_tree[local_tree["feature"] >= 0][
            ["feature", "threshold", "depth"]
        ].tolist()
    ) >= {
        split
        for split in top_nodes[["feature", "threshold", "depth"]].tolist()
        if split[0] >= 0 and split[2] < 3
    }


def test_distributed_tree_fits_all_training_rows(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([np.zeros((600, 3)), rng.uniform(1, 5, size=(1_200, 3))])
    labels = np.concatenate(
        [
            np.arange(600) < 150,
            rng.random(1_200) < 0.2 + 0.6 * (points[600:, 0] % 2 >= 1),
        ]
    )
    train_df = materialize(make_training_df(spark, labels, points))
    assert scores(DecisionTree(group_rows=500).fit(train_df), train_df) == approx(
        [0.25] * 600 + list(labels[600:] * 1.0)
    )


def test_rejects_invalid_sampling_strategy():
    with pytest.raises(ValueError, match="'balance' is not one of"):
        Forest(sample="balance")


def test_forest_respects_max_depth(train):
    parts = Forest(trees=3, max_depth=4).fit(train).levels[0].collect()
    assert (
        max(np.frombuffer(part.nodes, NODE_DTYPE)["depth"].max() for part in parts) == 4
    )


def test_balanced_tree_trains_on_undersample_output(spark):
    rng = np.random.default_rng(4)
    train_df = make_training_df(spark, rng.random(400) < 0.2, rng.normal(size=(400, 2)))
    in_bag = {row.acct for row in undersample(train_df, 1).collect()}
    misclassified = {
        row.acct
        for row in Forest(1, "balanced").fit(train_df).score(train_df).collect()
        if row.score != row.label
    }
    assert misclassified and not misclassified & in_bag


@pytest.mark.parametrize(
    "classifier, expected",
    [
        (DecisionTree(), approx(0.1)),
        (Forest(200), approx(0.1, abs=0.01)),
        (Forest(200, max_rows=40), approx(0.1, abs=0.01)),
        (Forest(9, class_weight="per_tree"), approx(0.5)),
    ],
    ids=["tree", "forest", "bounded forest", "weighted forest"],
)
def test_class_weights_determine_scores_of_inseparable_rows(
    spark, classifier, expected
):
    train_df = make_training_df(spark, [1] * 20 + [0] * 180, np.zeros((200, 2)))
    assert scores(classifier.fit(train_df), train_df) == [expected] * 200


def test_scores_are_deterministic_for_a_given_seed(train, unseen):
    forest = Forest(trees=20, min_leaf_rows=5)
    model = forest.fit(train)
    expected = scores(model, unseen)
    assert (
        scores(
            forest.fit(train.repartition(3).sortWithinPartitions("features")), unseen
        )
        == expected
    )
    assert scores(replace(model, max_broadcast_bytes=0), unseen) == expected
    assert scores(replace(forest, seed=1).fit(train), unseen) != expected


def test_large_forest_scoring_does_not_shuffle_rows_per_subforest(spark, train, unseen):
    model = replace(
        Forest(trees=64, sample="balanced", max_rows=300).fit(train),
        max_broadcast_bytes=0,
    )
    assert model.levels[0].count() == 64
    repartition_bytes = measure_shuffle_bytes(spark, unseen.repartition(2).collect)
    assert (
        measure_shuffle_bytes(spark, lambda: scores(model, unseen))
        < 3 * repartition_bytes
    )


def test_tree_scores_match_with_and_without_broadcast(train, unseen):
    model = DecisionTree(group_share=1).fit(train)
    assert scores(replace(model, max_broadcast_bytes=0), unseen) == scores(
        model, unseen
    )


def test_saved_model_resolves_features_by_name(spark, train, unseen, tmp_path):
    Forest(trees=1).fit(train.filter("label = 0")).save(str(tmp_path), FEATURE_NAMES)
    model = Forest(trees=10).fit(train)
    model.save(str(tmp_path), FEATURE_NAMES)
    features_df = unseen.select(
        *(
            F.col("features")[FEATURE_NAMES.index(name)].alias(name)
            for name in sorted(FEATURE_NAMES)
        ),
        "acct",
    )
    rescored_df = StoredForest.load(spark, str(tmp_path)).score_table(features_df)
    assert [row.score for row in sorted(rescored_df.collect())] == scores(model, unseen)
