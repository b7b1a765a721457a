"""Task-local CART training: finds Gini splits over a bounded block of rows.

Several trees are grown together, level by level, so that numpy always operates on large arrays.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.random import Generator

# Rows above the threshold go to node ``left + 1``. ``share`` is the weighted fraction of positives.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("threshold", "<f4"),
        ("left", "<i4"),
        ("depth", "<i4"),
        ("share", "<f8"),
    ]
)
# Sentinel values of ``feature``: a terminal leaf, and a leaf whose subtree is in another model part.
LEAF = -1
OPEN_LEAF = -2
MAX_COPIES = 15
# Expands a byte of negative and positive sample counts so that one cumulative sum counts both classes.
_PACKED_CLASS_COUNTS = np.arange(256) >> 4 << 32 | np.arange(256) & MAX_COPIES
# Candidate features are evaluated in batches of about this many values.
_VALUES_AT_ONCE = 100_000


class TreeLimits(NamedTuple):
    """Hyperparameters that limit tree growth."""

    split_features: int
    max_depth: float
    min_leaf_rows: int


class Draws(NamedTuple):
    """Sampled training rows, each with its current node and its sample count per class."""

    row: np.ndarray
    node: np.ndarray
    negatives: np.ndarray
    positives: np.ndarray

    def within(self, node_mask: np.ndarray) -> "Draws":
        """Filter to the rows in the nodes selected by ``node_mask`` and renumber those nodes from zero."""
        indices = np.flatnonzero(node_mask[self.node])
        return Draws(
            self.row[indices],
            (node_mask.cumsum() - 1)[self.node[indices]],
            self.negatives[indices],
            self.positives[indices],
        )


def encode_sortable(values: np.ndarray) -> np.ndarray:
    """Encode 32-bit floats as unsigned integers with the same sort order."""
    bits = (values + np.float32(0)).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))


def decode_sortable(codes: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode_sortable` back to 32-bit floats."""
    bits = codes.astype(np.uint32)
    return np.where(bits >> 31, bits ^ np.uint32(1 << 31), ~bits).view(np.float32)


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the midpoint of two 32-bit floats, or the lower one if no float lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where((lower <= midpoint) & (midpoint < upper), midpoint, lower)


def grow(
    codes: np.ndarray,
    draws: Draws,
    weights: np.ndarray,
    depth: int,
    limits: TreeLimits,
    rng: Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow one tree per row of class ``weights``, starting at ``depth``, on :func:`encode_sortable` features.

    Returns the nodes, roots first, and each tree's impurity decrease per feature.
    """
    num_features = codes.shape[1]
    tree_ids = np.arange(len(weights))
    gains = np.zeros((len(tree_ids), num_features))
    levels, node_count = [], 0
    while level_size := len(tree_ids):
        neg_weight = (
            np.bincount(draws.node, draws.negatives, level_size) * weights[tree_ids, 0]
        )
        pos_weight = (
            np.bincount(draws.node, draws.positives, level_size) * weights[tree_ids, 1]
        )
        level = np.zeros(level_size, NODE_DTYPE)
        level["feature"], level["depth"] = LEAF, depth + len(levels)
        level["share"] = pos_weight / np.where(
            pos_weight > 0, pos_weight + neg_weight, 1
        )
        splittable = (
            (neg_weight > 0)
            & (pos_weight > 0)
            & (
                np.bincount(draws.node, minlength=level_size)
                >= 2 * limits.min_leaf_rows
            )
        )
        splittable &= level["depth"] < limits.max_depth

        for nodes, feature, threshold, gain in _find_splits(
            codes, draws, splittable, weights[tree_ids], limits, rng
        ):
            level["feature"][nodes], level["threshold"][nodes] = feature, threshold
            np.add.at(gains, (tree_ids[nodes], feature), gain)

        is_split = level["feature"] >= 0
        node_count += level_size
        level["left"][is_split] = node_count + 2 * np.arange(np.count_nonzero(is_split))
        levels.append(level)
        draws = draws.within(is_split)
        feature = level["feature"][is_split]
        threshold = encode_sortable(level["threshold"][is_split])
        goes_right = (
            codes.take(draws.row * num_features + feature[draws.node])
            > threshold[draws.node]
        )
        draws = draws._replace(node=2 * draws.node + goes_right)
        tree_ids = tree_ids[is_split].repeat(2)
    return np.concatenate(levels), gains


def _find_splits(
    codes: np.ndarray,
    draws: Draws,
    splittable: np.ndarray,
    weights: np.ndarray,
    limits: TreeLimits,
    rng: Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield nodes with their split feature, threshold and gain, retrying unsplit nodes on the next candidate features."""
    num_features = codes.shape[1]
    pending = splittable.copy()
    feature_order = rng.permuted(
        np.broadcast_to(
            np.arange(num_features), (np.count_nonzero(pending), num_features)
        ),
        axis=1,
    )
    while feature_order.size:
        nodes = np.flatnonzero(pending)
        candidates = feature_order[:, : limits.split_features]
        has_split, *splits = _select_best_splits(
            codes,
            draws.within(pending),
            candidates,
            weights[nodes],
            limits.min_leaf_rows,
        )
        yield nodes[has_split], *splits
        pending[nodes[has_split]] = False
        feature_order = feature_order[~has_split, limits.split_features :]


def _select_best_splits(
    codes: np.ndarray,
    draws: Draws,
    candidates: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the nodes with a valid split on their candidates, and their best feature, threshold and gain."""
    batch_size = 1 + _VALUES_AT_ONCE // len(draws.row)
    batches = np.split(
        candidates, range(batch_size, candidates.shape[1], batch_size), axis=1
    )
    impurity, *splits = map(
        np.array,
        zip(
            *(
                _evaluate_splits(codes, draws, batch, weights, min_leaf_rows)
                for batch in batches
            )
        ),
    )
    has_split = impurity.min(axis=0) < np.inf
    # Ties go to the first candidate, as they do within a batch.
    best_batch = impurity.argmin(axis=0)[has_split]
    return has_split, *(values[best_batch, has_split] for values in splits)


def _evaluate_splits(
    codes: np.ndarray,
    draws: Draws,
    candidates: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split: child impurity (infinite if there is no valid split), feature, threshold and gain."""
    # Pack node, value and sample counts into one integer so that a single sort orders every node's rows.
    values = codes.take(
        draws.row * codes.shape[1] + candidates.T.take(draws.node, axis=1)
    )
    keys = np.left_shift(values, 8, dtype=np.int64)
    keys |= draws.node << 40 | draws.negatives << 4 | draws.positives
    keys.sort(axis=1)
    sample_counts = keys.astype(np.uint8)
    keys >>= 8

    node_sizes = np.bincount(draws.node)
    split_indices = _find_candidate_splits(
        keys, sample_counts > MAX_COPIES, node_sizes, min_leaf_rows
    )
    node_ids = keys.take(split_indices) >> 32
    cumulative_counts = _PACKED_CLASS_COUNTS.take(sample_counts).cumsum(axis=1)
    boundary_counts = np.append(0, cumulative_counts[0, node_sizes.cumsum() - 1])
    split_counts = cumulative_counts.take(split_indices)
    split_weights = weights.take(node_ids, axis=0)
    impurity = _weighted_gini(split_counts - boundary_counts[node_ids], split_weights)
    impurity += _weighted_gini(
        boundary_counts[node_ids + 1] - split_counts, split_weights
    )

    min_impurity = np.full(len(node_sizes), np.inf)
    np.minimum.at(min_impurity, node_ids, impurity)
    has_split = min_impurity < np.inf
    is_best = impurity == min_impurity[node_ids]
    best_indices = split_indices[is_best][
        np.unique(node_ids[is_best], return_index=True)[1]
    ]
    feature = np.full(len(node_sizes), LEAF)
    threshold = np.zeros(len(node_sizes), np.float32)
    feature[has_split] = candidates[has_split, best_indices // keys.shape[1]]
    threshold[has_split] = midpoint_threshold(
        decode_sortable(keys.take(best_indices)),
        decode_sortable(keys.take(best_indices + 1)),
    )
    return (
        min_impurity,
        feature,
        threshold,
        np.maximum(_weighted_gini(np.diff(boundary_counts), weights) - min_impurity, 0),
    )


def _find_candidate_splits(
    values: np.ndarray,
    is_negative: np.ndarray,
    node_sizes: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the flat indices into the sorted ``values`` after which a node's best split can occur."""
    position = np.arange(values.shape[1]) - (node_sizes.cumsum() - node_sizes).repeat(
        node_sizes
    )
    is_candidate = np.zeros(values.shape, bool)
    np.not_equal(values[:, :-1], values[:, 1:], out=is_candidate[:, :-1])
    is_candidate &= (
        np.minimum(position + 1, node_sizes.repeat(node_sizes) - position - 1)
        >= min_leaf_rows
    )
    # Skip a split between two rows of the same class if both adjacent splits are valid: one of them is at least as good.
    is_candidate[:, 1:-1] &= ~(
        is_candidate[:, :-2]
        & is_candidate[:, 2:]
        & (is_negative[:, 1:-1] == is_negative[:, 2:])
    )
    return np.flatnonzero(is_candidate)


def _weighted_gini(packed_counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of non-empty sets of rows, multiplied by their total weight."""
    neg_weight = (packed_counts >> 32) * weights[:, 0]
    pos_weight = (packed_counts & 0xFFFFFFFF) * weights[:, 1]
    return 2 * neg_weight * pos_weight / (neg_weight + pos_weight)


def find_leaves(
    nodes: np.ndarray,
    values: np.ndarray,
    row_indices: np.ndarray,
    start_nodes: np.ndarray,
) -> np.ndarray:
    """Return the leaf that each selected row of the matrix ``values`` reaches from its node in ``start_nodes``."""
    feature, threshold, left = (
        np.ascontiguousarray(nodes[field]) for field in ("feature", "threshold", "left")
    )
    leaves = np.array(start_nodes)
    active = np.arange(len(row_indices))
    node_ids = start_nodes
    offsets = row_indices * values.shape[1]
    while len(active):
        internal = np.flatnonzero(feature.take(node_ids) >= 0)
        active = active.take(internal)
        node_ids = node_ids.take(internal)
        offsets = offsets.take(internal)
        node_ids = left.take(node_ids) + (
            values.take(offsets + feature.take(node_ids)) > threshold.take(node_ids)
        )
        leaves[active] = node_ids
    return leaves
