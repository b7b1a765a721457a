"""Task-local training and scoring of model parts.

A forest's parts are subforests: subforest ``g`` of ``n`` holds trees ``g``, ``g + n``, ``g + 2n`` and
so on. A single tree's first part is the top tree (its upper levels). Every other part is the subtree
below one open leaf of the top tree, and uses that leaf's node index as its id.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa

from ledgerhound.functions.vectors import as_matrix
from ledgerhound.models.blocks import compress, decompress, rebatch
from ledgerhound.models.cart import (
    MAX_COPIES,
    NODE_DTYPE,
    OPEN_LEAF,
    Draws,
    TreeLimits,
    find_leaves,
    grow,
    encode_sortable,
)
from ledgerhound.models.stands import SubforestData

PART_SCHEMA = (
    "part long, trees array<long>, roots array<long>, nodes binary, gains array<double>"
)
# Rows are scored against a part in tiles of this size.
TILE_ROWS = 50_000
# Leaf probabilities are summed as fixed-point integers at this scale, so scores do not depend on summation order.
VOTE_SCALE = 2**44

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(MAX_COPIES)])
# Trees are grown in batches of about this many sampled rows to keep the working arrays in the CPU cache.
_BATCH_DRAWS = 30_000


def draw_bootstrap_counts(keys: np.ndarray, tree_id: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count, derived deterministically from its key and ``tree_id``."""
    # The SplitMix64 generator.
    state = keys.view(np.uint64) + np.uint64((tree_id + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return _POISSON_CDF.searchsorted((state ^ state >> 31) / 2.0**64).astype(np.uint8)


def build_part_table(
    part_id: int,
    tree_ids: list[int],
    roots: list[int],
    nodes: np.ndarray,
    gains: np.ndarray,
) -> pa.Table:
    """Build a single-row table for a model part without copying ``nodes``."""
    offsets = pa.py_buffer(np.int32([0, nodes.nbytes]))
    data = pa.py_buffer(nodes.view(np.uint8))
    serialized_nodes = pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])
    return pa.table(
        {
            "part": [part_id],
            "trees": [tree_ids],
            "roots": [roots],
            "nodes": serialized_nodes,
            "gains": [gains],
        }
    )


@dataclass(frozen=True)
class TreeTrainer:
    """Trains trees with settings shared by all tasks of a fit. Without ``class_weights``, weights are balanced per tree."""

    trees: int
    groves: int
    bootstrap: bool
    class_weights: tuple[float, float] | None
    limits: TreeLimits
    seed: int

    def grow_grove(self, subforest: SubforestData) -> pa.Table:
        """Train the trees of one subforest."""
        tree_ids = list(range(subforest.number, self.trees, self.groves))
        if self.bootstrap:
            sample_counts = (
                draw_bootstrap_counts(subforest.keys, tree_id) for tree_id in tree_ids
            )
        else:
            sample_counts = subforest.members.view(np.uint8)
        return self._grow(
            subforest.codes,
            subforest.labels,
            sample_counts,
            subforest.number,
            tree_ids,
            depth=0,
        )

    def grow_subtree(self, table: pa.Table) -> pa.Table:
        """Train the subtree of a single-tree model that starts at the rows' ``node`` and ``depth``."""
        codes = encode_sortable(as_matrix(table["features"]))
        labels = table["label"].to_numpy().astype(bool)
        sample_counts = [np.ones(len(table), np.uint8)]
        return self._grow(
            codes,
            labels,
            sample_counts,
            table["node"][0].as_py(),
            [0],
            table["depth"][0].as_py(),
        )

    def _grow(
        self,
        codes: np.ndarray,
        labels: np.ndarray,
        sample_counts: Iterable[np.ndarray],
        part_id: int,
        tree_ids: list,
        depth: int,
    ) -> pa.Table:
        """Train the trees in ``tree_ids``. ``sample_counts`` gives the number of times each tree samples each row."""
        samples = (
            (np.flatnonzero(counts), counts[counts > 0]) for counts in sample_counts
        )
        first_sample = next(samples)
        rng = np.random.default_rng([self.seed, part_id])
        roots, node_batches, gains = [], [], []
        # Samples are drawn lazily, just before their trees are trained.
        for batch in batched(
            chain([first_sample], samples),
            1 + _BATCH_DRAWS // (1 + len(first_sample[0])),
        ):
            weights = np.array(
                [
                    self.class_weights
                    or _compute_balanced_weights(labels[indices], counts)
                    for indices, counts in batch
                ]
            )
            row_indices, counts = map(np.concatenate, zip(*batch))
            node_ids = np.arange(len(batch)).repeat(
                [len(indices) for indices, _ in batch]
            )
            draws = Draws(
                row_indices,
                node_ids,
                counts * ~labels[row_indices],
                counts * labels[row_indices],
            )
            nodes, batch_gains = grow(codes, draws, weights, depth, self.limits, rng)
            offset = sum(map(len, node_batches))
            nodes["left"] += offset
            roots.extend(range(offset, offset + len(batch)))
            node_batches.append(nodes)
            gains.append(batch_gains.ravel())
        return build_part_table(
            part_id,
            tree_ids,
            roots,
            np.concatenate(node_batches),
            np.concatenate(gains),
        )


def _compute_balanced_weights(
    labels: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    return 1 / np.maximum(np.bincount(labels, sample_counts, 2), 1)


def compute_votes(table: pa.Table, parts: list[dict]) -> pa.Table:
    """Evaluate every tree in ``parts`` on rows of ``id`` and ``features``.

    Each row is returned once with the ``votes`` of the terminal leaves it reached, and once more for
    each open leaf it reached, with its features and the next ``part`` to evaluate.
    """
    values = as_matrix(table["features"])
    num_rows = len(table)
    votes, pending = np.zeros(num_rows, np.int64), []
    for part in parts:
        part_votes, row_indices, open_leaves = _vote_in_part(
            values, part["nodes"], part["roots"]
        )
        votes += part_votes
        if len(row_indices):
            pending.append(
                table.select(["id", "features"])
                .take(row_indices)
                .append_column("part", [open_leaves])
            )
    features = pa.nulls(num_rows, table["features"].type)
    part = pa.nulls(num_rows, pa.int64())
    scored = pa.table(
        {"id": table["id"], "features": features, "part": part, "votes": votes}
    )
    return pa.concat_tables([scored, *pending], promote_options="default")


def pack_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each tile into one row with a list of ``id`` values and the compressed ``features``."""
    for tile in rebatch(batches, TILE_ROWS):
        ids = pa.ListArray.from_arrays([0, len(tile)], tile["id"])
        yield pa.record_batch(
            {"id": ids, "features": [compress(as_matrix(tile["features"]))]}
        )


def vote_on_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute ``votes`` for (packed tile, subforest) pairs, summing over consecutive pairs with the same ``tile``."""
    pairs = (
        {name: batch[name][i] for name in batch.column_names}
        for batch in batches
        for i in range(len(batch))
    )
    for tile_id, tile_pairs in groupby(pairs, lambda pair: pair["tile"].as_py()):
        values, votes = None, 0
        for pair in tile_pairs:
            if values is None:
                values = decompress(pair["features"].as_buffer(), np.float32)
            votes += _vote_in_part(
                values, pair["nodes"].as_buffer(), pair["roots"].as_py()
            )[0]
        yield pa.record_batch({"tile": [tile_id], "votes": [votes]})


def _vote_in_part(
    values: np.ndarray, serialized_nodes: bytes | pa.Buffer, roots: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's votes from terminal leaves, the indices of rows that reach open leaves, and those leaves."""
    nodes = np.frombuffer(serialized_nodes, NODE_DTYPE)
    num_rows = len(values)
    is_open = nodes["feature"] == OPEN_LEAF
    node_votes = np.rint(nodes["share"] * ~is_open * VOTE_SCALE).astype(np.int64)
    votes = np.zeros(num_rows, np.int64)
    pending = []
    batch_size = 1 + _BATCH_DRAWS // num_rows
    for start in range(0, len(roots), batch_size):
        batch_roots = np.array(roots[start : start + batch_size])
        row_indices = np.tile(np.arange(num_rows), len(batch_roots))
        leaves = find_leaves(nodes, values, row_indices, batch_roots.repeat(num_rows))
        votes += node_votes[leaves].reshape(-1, num_rows).sum(axis=0)
        is_pending = is_open[leaves]
        pending.append([row_indices[is_pending], leaves[is_pending]])
    return votes, *np.concatenate(pending, axis=1)
