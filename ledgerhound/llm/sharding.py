"""Partition a corpus into shards, minimizing the largest shard and keeping identical texts together.

Groups of identical texts are sorted by content hash, which also randomizes the corpus order, and given
cumulative byte offsets. A binary search finds the smallest capacity at which greedy packing, splitting
only at group boundaries, fits the corpus into the requested number of shards.

The search avoids collecting all group boundaries. It bins the offsets, tracks the first and last
boundary in each bin, and assumes it can split anywhere between them. Bins that contain a split point
are then refined until every split point is an actual group boundary, at which point the capacity is exact.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.columns import unpack_row, sanitize_text
from ledgerhound.operators.ranking import add_running_totals
from ledgerhound.workspace import materialize

# Approximate number of bins collected per refinement pass. Each refined bin is split into at least 16.
BINS_PER_PASS = 1 << 15


def assign_shards(
    documents_df: DataFrame, num_shards: int, cells_per_look: int = BINS_PER_PASS
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and zero-based ``slot`` in it.

    Size is the text's UTF-8 byte length plus one, and null text is treated as empty. Rows with a null
    or duplicate id still get a slot. A shard is empty only if there are fewer groups than shards.
    """
    return _place(documents_df, num_shards, cells_per_look).drop("group")


def write_shards(documents_df: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write the documents in manifest slot order to new Parquet partitions at ``<output_dir>/shard=<n>``.

    The texts are shuffled once, and a large shard is written by several tasks. An input column named
    ``shard`` is replaced.
    """
    first_hashes = (
        _place(documents_df, num_shards, BINS_PER_PASS)
        .filter("slot = 0")
        .select(F.hex("group"))
        .collect()
    )
    shard = _binary_search_floor(
        _array_literal(sorted(digest for (digest,) in first_hashes)),
        F.hex("group"),
        num_shards,
    )
    sorted_df = documents_df.select(
        F.struct("*").alias("row"), _content_hash().alias("group"), "doc_id"
    ).orderBy("group", "doc_id")
    sharded_df = sorted_df.withColumn("shard", shard).sortWithinPartitions(
        "shard", "group", "doc_id"
    )
    unpack_row(sharded_df.select("row", "shard")).write.partitionBy("shard").parquet(
        output_dir
    )


def _text_bytes() -> Column:
    return sanitize_text().cast("binary")


def _content_hash() -> Column:
    return F.unhex(F.sha2(_text_bytes(), 256))


def _place(documents_df: DataFrame, num_shards: int, cells_per_look: int) -> DataFrame:
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    metadata_cols = {
        "size": F.length(_text_bytes()).cast("long") + 1,
        "text_crc32": F.crc32(_text_bytes()),
        "group": _content_hash(),
    }
    metadata_df = materialize(
        documents_df.select(
            "doc_id", *(column.alias(name) for name, column in metadata_cols.items())
        )
    )
    cumulative_df = materialize(
        add_running_totals(
            metadata_df, ["group", "doc_id"], {"size": F.col("size"), "rows": F.lit(1)}
        )
    )
    boundaries_df = cumulative_df.groupBy("group").agg(
        F.max("running_size").alias("end"), F.max("running_rows").alias("rows")
    )
    row_offsets = _OffsetIndex(
        materialize(boundaries_df.drop("group")), cells_per_look
    ).first_rows(num_shards)
    shard_starts = _array_literal(row_offsets).cast("array<long>")
    row_index = F.col("running_rows") - 1
    sharded_df = cumulative_df.withColumn(
        "shard", _binary_search_floor(shard_starts, row_index, num_shards)
    )
    return sharded_df.select(
        *metadata_df.columns,
        "shard",
        (row_index - F.get(shard_starts, "shard")).alias("slot")
    )


def _array_literal(values: Sequence) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",")


def _binary_search_floor(sorted_array: Column, value: Column, length: int) -> Column:
    """Return the index of the last element less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )


class _OffsetBin(NamedTuple):
    """The range of byte offsets for which ``offset >> shift == number``."""

    shift: int
    number: int


class _OffsetIndex:
    """An incrementally refined index over a materialized table of group boundaries and cumulative row counts."""

    def __init__(self, boundaries_df: DataFrame, cells_per_look: int):
        self._table = boundaries_df
        self._cells_per_look = cells_per_look
        self._rows_up_to = {0: 0}
        self._known = [0]
        # Bins that still contain uncollected boundaries, keyed by their first boundary.
        self._unopened: dict[int, _OffsetBin] = {}
        self._length = boundaries_df.agg(F.max("end")).first()[0] or 0

    def first_rows(self, num_shards: int) -> list[int]:
        """Return the starting row offset of each shard."""
        bins = {_OffsetBin(self._length.bit_length(), 0)}
        while bins:
            self._open(bins)
            capacities = range(self._length + 1)
            capacity = bisect_left(
                capacities,
                True,
                key=lambda size: self._walk(size, num_shards)[-1] == self._length,
            )
            unresolved_keys = {
                self._floor(split)
                for split in self._walk(capacity, num_shards)
                if split not in self._rows_up_to
            }
            has_too_few_boundaries = len(self._known) <= num_shards
            bins = {
                self._unopened.pop(key)
                for key in (
                    list(self._unopened) if has_too_few_boundaries else unresolved_keys
                )
            }
        return [
            self._rows_up_to[start] for start in self._even_starts(capacity, num_shards)
        ]

    def _floor(self, offset: int) -> int:
        return self._known[bisect_right(self._known, offset) - 1]

    def _ceiling(self, offset: int) -> int:
        return self._known[bisect_left(self._known, min(offset, self._length))]

    def _walk(self, capacity: int, num_shards: int) -> list[int]:
        """Return each shard's end offset when shards are packed greedily up to ``capacity``."""
        splits = [0]
        for _ in range(num_shards):
            max_end = splits[-1] + capacity
            splits.append(
                max_end
                if self._floor(max_end) in self._unopened
                else self._floor(max_end)
            )
        return splits[1:]

    def _even_starts(self, capacity: int, num_shards: int) -> list[int]:
        """Return start offsets that respect ``capacity`` but spread the slack greedy packing leaves in the last shard."""
        min_starts = [self._length]
        for _ in range(num_shards - 1):
            min_starts.append(self._ceiling(min_starts[-1] - capacity))
        starts = [0]
        for remaining_shards in range(num_shards - 1, 0, -1):
            start = starts[-1]
            target = start + (self._length - start) // (remaining_shards + 1)
            nearest = min(
                self._floor(target),
                self._ceiling(target),
                key=lambda boundary: abs(boundary - target),
            )
            max_nonempty_start = self._known[
                max(len(self._known) - 1 - remaining_shards, 0)
            ]
            max_start = min(self._floor(start + capacity), max_nonempty_start)
            starts.append(
                max(
                    min(nearest, max_start),
                    min_starts[remaining_shards],
                    self._ceiling(start + 1),
                )
            )
        return starts

    def _open(self, bins: set[_OffsetBin]) -> None:
        """Subdivide the bins and collect the first and last group boundary of each sub-bin."""
        refinement_bits = max((self._cells_per_look // len(bins)).bit_length() - 1, 4)
        ids_by_shift = defaultdict(list)
        for offset_bin in bins:
            ids_by_shift[offset_bin.shift].append(offset_bin.number)
        new_shifts = (
            F.when(
                F.shiftright("end", old).isin(ids_by_shift[old]),
                max(old - refinement_bits, 0),
            )
            for old in ids_by_shift
        )
        selected_df = self._table.withColumn("shift", F.coalesce(*new_shifts)).filter(
            "shift IS NOT NULL"
        )
        min_max_exprs = (
            agg_func(name) for name in ("end", "rows") for agg_func in (F.min, F.max)
        )
        sub_bins_df = selected_df.groupBy(
            "shift", F.expr("shiftright(end, shift)")
        ).agg(F.count("*"), *min_max_exprs)
        for (
            shift,
            bin_id,
            count,
            min_end,
            max_end,
            min_rows,
            max_rows,
        ) in sub_bins_df.collect():
            self._rows_up_to |= {min_end: min_rows, max_end: max_rows}
            if count > 2:
                self._unopened[min_end] = _OffsetBin(shift, bin_id)
        self._known = sorted(self._rows_up_to)
