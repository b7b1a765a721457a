"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell. A
query's distance to a cell is the sum of its distances to the two centroids, so a heap yields cells in
order of increasing distance. Entries in the nearest cells are then reranked using the original vectors.

The fraction of the index to scan depends on the data: very little for clustered vectors, and most of it
for unstructured ones. It is therefore estimated on a sample for a given target recall.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.chance import uniform
from ledgerhound.functions.vectors import as_matrix, k_means, find_nearest_centroids
from ledgerhound.operators.joins import cogroup_in_tiles
from ledgerhound.rules import DEFAULT_SEED
from ledgerhound.workspace import materialize

# Caps the cell size table, which is sent to every task, at 8 MB.
MAX_CENTROIDS = 1_024
# Number of queries and entries per tile when cogrouping queries with one row of the index grid.
TILE_QUERIES = 4_096
TILE_ENTRIES = 8_192

_LLOYD_STEPS = 10
_TUNING_QUERIES = 200
_SCORING_BATCH_SIZE = 256
_ROUNDING_MARGIN = 1e-12
_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector without nulls."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                k_means(half, num_centroids, _LLOYD_STEPS)
                for half in np.hsplit(sample, 2)
            )
        )

    def quantize(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two centroid indices that identify each vector's cell."""
        first_half, second_half = np.hsplit(vectors, 2)
        return find_nearest_centroids(first_half, self.first), find_nearest_centroids(
            second_half, self.second
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negated inner products) from each half of a query to its centroids."""
        first_half, second_half = np.split(query, 2)
        return -(self.first @ first_half), -(self.second @ second_half)

    def nearest_cells(
        self, query: np.ndarray, sizes: np.ndarray, entries_needed: int
    ) -> np.ndarray:
        """Return a mask of the query's nearest cells that together contain at least ``entries_needed`` entries."""
        first_dists, second_dists = self.distances(query)
        row_order = first_dists.argsort(kind="stable")
        column_order = second_dists.argsort(kind="stable")
        row_dists = first_dists[row_order].tolist()
        column_dists = second_dists[column_order].tolist()
        get_cell_size = sizes[np.ix_(row_order, column_order)].item
        heap = [(row_dists[0] + column_dists[0], 0)]
        visited = [0] * len(row_dists)
        while heap and entries_needed > 0:
            _, row = heapq.heappop(heap)
            column = visited[row]
            visited[row] += 1
            entries_needed -= get_cell_size(row, column)
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1))
            if column + 1 < len(column_dists):
                heapq.heappush(heap, (row_dists[row] + column_dists[column + 1], row))
        return (
            column_order.argsort() < np.array(visited)[row_order.argsort(), None]
        ) & (sizes > 0)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialized ``entries`` with their cells, codebooks, cell sizes and training sample."""

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_centroids: int = 64,
        sample_size: int = 20_000,
        seed: int = DEFAULT_SEED,
    ) -> "MultiIndex":
        """Index all vectors that pass :func:`filter_valid_vectors`.

        Fits ``num_centroids`` centroids per half on at most ``sample_size`` vectors. Vectors shorter
        than the longest are zero-padded.
        """
        if not 1 <= num_centroids <= MAX_CENTROIDS:
            raise ValueError(f"There must be 1 to {MAX_CENTROIDS} centroids.")
        valid_vectors = filter_valid_vectors(vectors)
        count, max_dim = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        dim = 2 * math.ceil((max_dim or 1) / 2)
        padded = _resize_vectors(valid_vectors, dim).withColumn(
            "draw", uniform(F.lit(seed), "vec_id")
        )
        sampled = (
            padded.filter(F.col("draw") * count < 2 * sample_size + 100)
            .orderBy("draw")
            .limit(sample_size)
        )
        sample = (
            as_matrix(sampled.toArrow()["embedding"]).astype(float)
            if count
            else np.zeros((1, dim))
        )
        codebooks = Codebooks.fit(sample, num_centroids)

        def quantize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, second = codebooks.quantize(as_matrix(batch["embedding"]))
                yield batch.append_column("first", pa.array(first)).append_column(
                    "second", pa.array(second)
                )

        df = padded.drop("draw")
        entries = materialize(
            df.mapInArrow(quantize, f"{_get_schema_ddl(df)}, first long, second long")
        )
        cell_counts = entries.groupBy("first", "second").count().toArrow()
        sizes = np.zeros((len(codebooks.first), len(codebooks.second)), np.int64)
        sizes[cell_counts["first"].to_numpy(), cell_counts["second"].to_numpy()] = (
            cell_counts["count"].to_numpy()
        )
        return cls(entries, codebooks, sizes, sample)

    def share_for_recall(self, neighbours: int, recall: float) -> float:
        """Estimate the fraction of entries to scan for the target recall, using queries within the sample.

        The estimate is conservative: neighbours are closer in the full index, so they are found sooner.
        """
        if len(self.sample) <= neighbours + 1 or recall >= 1:
            return 1.0
        first, second = self.codebooks.quantize(self.sample)
        scan_depths = []
        for query_idx, query in enumerate(
            self.sample[-_TUNING_QUERIES:], max(len(self.sample) - _TUNING_QUERIES, 0)
        ):
            scores = self.sample @ query
            scores[query_idx] = -np.inf
            first_dists, second_dists = self.codebooks.distances(query)
            distances = first_dists[first] + second_dists[second]
            nearest = scores.argpartition(-neighbours)[-neighbours:]
            scan_depths.append(
                np.sort(distances).searchsorted(distances[nearest], "right")
            )
        return float(np.quantile(scan_depths, recall)) / len(self.sample)

    def search(
        self, queries: DataFrame, neighbours: int, recall: float = 0.96
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest entries found for each valid query.

        The score is the double-precision inner product, with ties broken by the smaller id. An entry
        with the same id as the query is excluded, and duplicate rows count once. The result is empty
        if the index is empty or there are no queries.
        """
        codebooks, sizes = self.codebooks, self.sizes
        min_candidates = max(
            math.ceil(self.share_for_recall(neighbours, recall) * sizes.sum()),
            neighbours + 1,
        )

        @F.arrow_udf("array<struct<first: bigint, seconds: binary>>")
        def select_probe_cells(vectors: pa.Array) -> pa.Array:
            masks = (
                codebooks.nearest_cells(query, sizes, min_candidates)
                for query in as_matrix(vectors)
            )
            rows = (
                [
                    (row, np.packbits(mask[row]).tobytes())
                    for row in np.flatnonzero(mask.any(1))
                ]
                for mask in masks
            )
            return pa.array(
                rows, pa.list_(pa.struct({"first": pa.int64(), "seconds": pa.binary()}))
            )

        valid_queries = _resize_vectors(
            filter_valid_vectors(queries), self.sample.shape[1]
        )
        probes = materialize(
            valid_queries.select("*", F.inline(select_probe_cells("embedding")))
        )
        tiles = cogroup_in_tiles(
            probes, self.entries, "first", TILE_QUERIES, TILE_ENTRIES
        )
        matches = tiles.applyInArrow(
            lambda left, right: _rerank(left, right, neighbours),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= neighbours
        )


def _resize_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Pad or truncate vectors to ``dim`` components and deduplicate by id.

    Truncation is safe because components beyond the index's dimension add nothing to the inner product.
    """
    zero = F.lit(0).cast(vectors.schema["embedding"].dataType.elementType)
    padded = F.slice(F.concat("embedding", F.array_repeat(zero, dim)), 1, dim)
    return vectors.groupBy("vec_id").agg(F.min(padded).alias("embedding"))


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _rerank(probes: pa.Table, entries: pa.Table, neighbours: int) -> pa.Table:
    """Return the top-scoring entries for each query in a tile, restricted to the cells that query probes."""
    if not (len(probes) and len(entries)):
        return _RESULT_SCHEMA.empty_table()
    entries = entries.sort_by("second")
    ids = entries["vec_id"].to_numpy()
    vectors = as_matrix(entries["embedding"]).astype(float)
    cells, starts = np.unique(entries["second"].to_numpy(), return_index=True)
    max_norm = np.linalg.norm(vectors, axis=1).max()
    results = []
    for batch in probes.to_batches(_SCORING_BATCH_SIZE):
        query_ids, queries = batch["vec_id"].to_numpy(), as_matrix(
            batch["embedding"]
        ).astype(float)
        masks = np.frombuffer(b"".join(batch["seconds"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        is_probed = np.unpackbits(masks, axis=1).astype(bool)
        approx_scores = np.full((len(queries), len(vectors)), -np.inf)
        for cell, start, end in zip(cells, starts, [*starts[1:], None]):
            approx_scores[is_probed[:, cell], start:end] = (
                queries[is_probed[:, cell]] @ vectors[start:end].T
            )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        # Rounding in a matrix product can give identical vectors different scores, so keep near ties
        # and rescore them with a fixed summation order.
        kth = -min(neighbours, len(vectors))
        cutoff = np.partition(approx_scores, kth)[
            :, kth
        ] - _ROUNDING_MARGIN * max_norm * np.linalg.norm(queries, axis=1)
        query_idx, entry_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = sum(
            q.take(query_idx) * v.take(entry_idx) for q, v in zip(queries.T, vectors.T)
        )
        order = np.lexsort((ids[entry_idx], -scores, query_idx))
        top = order[
            np.arange(len(order)) - query_idx.searchsorted(query_idx) < neighbours
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top]], ids[entry_idx[top]], scores[top]],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)
