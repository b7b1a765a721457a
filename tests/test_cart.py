"""Test the task-local CART tree builder against an exhaustive split search at every node."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from ledgerhound.models.cart import (
    LEAF,
    Draws,
    TreeLimits,
    find_leaves,
    grow,
    encode_sortable,
)
from ledgerhound.models.parts import draw_bootstrap_counts


def grow_trees(features, labels, bootstrap_counts, class_weights, limits):
    tree_ids, row_ids = bootstrap_counts.nonzero()
    counts = bootstrap_counts[tree_ids, row_ids].astype(np.uint8)
    draws = Draws(
        row_ids, tree_ids, counts * ~labels[row_ids], counts * labels[row_ids]
    )
    return grow(
        encode_sortable(features),
        draws,
        class_weights,
        0,
        limits,
        np.random.default_rng(0),
    )


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 4), st.sampled_from([2, math.inf]))
def test_every_node_uses_best_valid_split(seed, min_leaf_rows, max_depth):
    rng = np.random.default_rng(seed)
    features = (rng.integers(-3, 4, (40, 3)) * [1, 0.1, 1e9]).astype(np.float32)
    labels = rng.random(40) < 0.4
    bootstrap_counts = rng.poisson(1, (3, 40))
    class_weights = rng.uniform(0.5, 3, (3, 2))
    nodes, gains = grow_trees(
        features,
        labels,
        bootstrap_counts,
        class_weights,
        TreeLimits(3, max_depth, min_leaf_rows),
    )

    def verify_subtree(node, mask, weights, depth):
        """Verify a subtree and return its impurity decrease."""

        def impurity(subset):
            return (
                2
                * weights[subset & labels].sum()
                * weights[subset & ~labels].sum()
                / weights[subset].sum()
            )

        left_masks = [
            mask & (column <= threshold)
            for column in features.T
            for threshold in set(column)
        ]
        valid_splits = [
            left
            for left in left_masks
            if min(left.sum(), (mask & ~left).sum()) >= min_leaf_rows
        ]
        assert node["share"] == approx(
            weights[mask & labels].sum() / weights[mask].sum()
        )
        assert (node["feature"] == LEAF) == (
            not valid_splits or impurity(mask) == 0 or depth == max_depth
        )
        if node["feature"] == LEAF:
            return 0
        left = mask & (features[:, node["feature"]] <= node["threshold"])
        split_impurity = impurity(left) + impurity(mask & ~left)
        assert split_impurity == approx(
            min(impurity(split) + impurity(mask & ~split) for split in valid_splits)
        )
        children = zip(nodes[node["left"] :], (left, mask & ~left))
        return (
            impurity(mask)
            - split_impurity
            + sum(
                verify_subtree(child, subset, weights, depth + 1)
                for child, subset in children
            )
        )

    for tree in range(3):
        weights = bootstrap_counts[tree] * class_weights[tree, labels.astype(int)]
        assert gains[tree].sum() == approx(
            verify_subtree(nodes[tree], bootstrap_counts[tree] > 0, weights, 0),
            abs=1e-9,
        )


def test_tree_grows_to_required_depth_and_skips_constant_features():
    features = np.zeros((200, 5), np.float32)
    features[:, 3] = (
        np.arange(200, dtype=np.uint32) + np.float32(1).view(np.uint32)
    ).view(np.float32)
    labels = np.arange(200) % 2 == 1
    nodes, _ = grow_trees(
        features,
        labels,
        np.ones((1, 200), int),
        np.ones((1, 2)),
        TreeLimits(1, math.inf, 1),
    )
    assert nodes["depth"].max() > 30
    assert list(
        nodes["share"][find_leaves(nodes, features, np.arange(200), np.zeros(200, int))]
    ) == list(labels)


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    first, second = (draw_bootstrap_counts(np.arange(100_000), tree) for tree in (0, 1))
    assert list(np.bincount(first)[:4] / len(first)) == approx(
        [0.368, 0.368, 0.184, 0.061], abs=0.005
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
