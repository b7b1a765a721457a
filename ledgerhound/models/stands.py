"""Distribute training rows to subforests without replicating them for every subforest.

Subforests sample largely the same rows, so several form a group (``stand``) that one task trains. The
task receives each required row once, compressed, and unpacks one subforest's rows at a time. Group
``s`` of ``n`` holds subforests ``s``, ``s + n``, ``s + 2n`` and so on.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerhound.functions.vectors import as_matrix
from ledgerhound.models.blocks import compress, decompress, rebatch
from ledgerhound.models.cart import encode_sortable

_BLOCK_SCHEMA = "stand int, label int, codes binary, keys binary, members binary"
_BLOCK_ROWS = 10_000


class SubforestData(NamedTuple):
    """A subforest's training data: encoded features, labels, keys and one membership mask per sample."""

    number: int
    codes: np.ndarray
    labels: np.ndarray
    keys: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class SubforestGroups:
    """Round-robin assignment of ``samples`` to ``groves`` subforests, and of those to ``count`` groups.

    ``holds(sample, label, ranks)`` returns a mask of the rows of one class that belong to a sample.
    """

    count: int
    groves: int
    samples: int
    holds: Callable[[int, int, np.ndarray], np.ndarray]

    def map_groves(
        self,
        ranked_df: DataFrame,
        func: Callable[[SubforestData], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each subforest's data, built from rows of ``label``, ``rank``, ``key`` and ``features``."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [block for batch in batches for block in batch.to_pylist()]
            for group_id in sorted({block["stand"] for block in blocks}):
                group_blocks = [block for block in blocks if block["stand"] == group_id]
                for subforest_id in range(group_id, self.groves, self.count):
                    yield from func(
                        self._unpack(group_blocks, subforest_id)
                    ).to_batches()

        packed_df = ranked_df.mapInArrow(
            lambda batches: self._pack(batches), _BLOCK_SCHEMA
        )
        return packed_df.repartitionById(self.count, "stand").mapInArrow(
            process_partition, schema
        )

    def _samples_of(self, group_id: int) -> np.ndarray:
        return np.flatnonzero(
            np.arange(self.samples) % self.groves % self.count == group_id
        )

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BLOCK_ROWS):
            for label in batch["label"].unique().to_pylist():
                class_rows = batch.filter(batch["label"].to_numpy() == label)
                codes = encode_sortable(as_matrix(class_rows["features"]))
                keys = class_rows["key"].to_numpy()[:, None]
                ranks = class_rows["rank"].to_numpy()
                for group_id in range(self.count):
                    masks = np.array(
                        [
                            self.holds(sample_id, label, ranks)
                            for sample_id in self._samples_of(group_id)
                        ]
                    )
                    if (is_sampled := masks.any(axis=0)).any():
                        matrices = {
                            "codes": codes,
                            "keys": keys,
                            "members": np.packbits(masks, axis=0).T,
                        }
                        id_columns = {
                            "stand": np.int32([group_id]),
                            "label": np.int32([label]),
                        }
                        yield pa.record_batch(
                            id_columns
                            | {
                                name: [compress(matrix[is_sampled])]
                                for name, matrix in matrices.items()
                            }
                        )

    def _unpack(self, blocks: list[dict], subforest_id: int) -> SubforestData:
        byte, bit = np.divmod(
            np.flatnonzero(
                self._samples_of(subforest_id % self.count) % self.groves
                == subforest_id
            ),
            8,
        )
        selections, member_masks = [], []
        for block in blocks:
            masks = (
                decompress(block["members"], np.uint8)[:, byte]
                & (128 >> bit).astype(np.uint8)
                > 0
            )
            if len(row_indices := np.flatnonzero(masks.any(axis=1))):
                selections.append((block, row_indices))
                member_masks.append(masks[row_indices])
        labels = np.concatenate(
            [
                np.full(len(row_indices), block["label"], bool)
                for block, row_indices in selections
            ]
        )
        keys = _concat_block_rows(selections, "keys", np.int64)
        codes = _concat_block_rows(selections, "codes", np.uint32)
        return SubforestData(
            subforest_id, codes, labels, keys.ravel(), np.concatenate(member_masks).T
        )


def _concat_block_rows(
    selections: list[tuple[dict, np.ndarray]], column: str, dtype: type
) -> np.ndarray:
    """Concatenate the selected rows of each block into a preallocated matrix to avoid a second copy in memory."""
    matrix, offset = None, 0
    for block, row_indices in selections:
        chunk = decompress(block[column], dtype, row_indices)
        if matrix is None:
            matrix = np.empty(
                (sum(len(indices) for _, indices in selections), chunk.shape[1]), dtype
            )
        matrix[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    return matrix
