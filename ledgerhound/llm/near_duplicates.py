"""Near-duplicate document clustering using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with the same shingle set are deduplicated into one candidate, and candidates that match on a
band of registers share a bucket. Buckets are searched in two passes, without materializing all pairs:

1. Every member is compared with its bucket's most central member. This takes linear time and connects
   most of any near-duplicate cluster, regardless of its size.
2. If a bucket still spans several connected components, the members outside its largest component are
   compared with all others. Members with too many unique shingles to match anything in the bucket are
   pruned first, which empties buckets caused by widely quoted passages or boilerplate. Near duplicates
   collide in most of their bands, so their buckets are merged and searched once.

Each comparison makes a likelihood-based similarity estimate from the sketches, then verifies the pairs
it cannot rule out against the full shingle sets. Comparisons run in tiles of bounded size and return
only the edges that merge components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgerhound.graph.components import connected_groups
from ledgerhound.llm.columns import sanitize_text
from ledgerhound.llm.set_sketch import REGISTER_DTYPE, Comparison, SetSketch
from ledgerhound.llm.shingles import hash_shingles, extract_shingles
from ledgerhound.operators.joins import join_lookup, union_all, with_group_aggregates
from ledgerhound.workspace import materialize

# Approximate number of shingles on each side of a tile. Each document also adds a fixed overhead.
TILE_SHINGLES = 100_000
_SHINGLES_PER_ROW = 100
_HASH_BATCH_ROWS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two documents match if their shingles' Jaccard similarity is at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch: SetSketch = SetSketch()

    def holds(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each row.

    A text that is null or has no words has no shingles and never matches. A row with a null id never
    matches either, and is kept. Duplicate rows produce duplicate results. Texts are never truncated.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    representative = F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first")
    sets = (
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(representative)
    )
    sets = materialize(sets.select("fingerprint", "first.*"))

    groups = _cluster_similar_sets(
        sets.drop("fingerprint"), texts, similarity, tile_shingles
    )
    labels = with_group_aggregates(groups, ["group"], F.min("doc_id").alias("lowest"))
    components = sets.join(labels, "doc_id", "left").selectExpr(
        "fingerprint", "coalesce(lowest, doc_id) AS lowest"
    )
    return join_lookup(sketches, components, "fingerprint", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id, with all its columns."""
    status = group_near_duplicates(documents, similarity).groupBy("doc_id")
    status = status.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = materialize(status.filter("NOT kept OR rows > 1"))
    deduped = join_lookup(documents, duplicates.select("doc_id"), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            join_lookup(documents, repeated_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return deduped.to(documents.schema)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, registers and set ``fingerprint`` (null without an id or shingles)."""

    def sketch_document(doc_id: int | None, text: bytes) -> dict:
        hashes = hash_shingles(text, similarity.shingle_words)
        return {
            "doc_id": doc_id,
            "n_shingles": len(hashes),
            "fingerprint": (
                xxh3_128_digest(hashes) if len(hashes) and doc_id is not None else None
            ),
            "registers": similarity.sketch.registers(hashes).tobytes(),
        }

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "doc_id": "int64",
                "n_shingles": "int64",
                "fingerprint": "binary",
                "registers": "binary",
            }
        )
        for batch in batches:
            rows = [
                sketch_document(doc_id.as_py(), text.as_py())
                for doc_id, text in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, registers binary",
    )


def _cluster_similar_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for every distinct shingle set that matches another."""
    bands = sets.select(
        "doc_id",
        "n_shingles",
        F.explode(similarity.sketch.band_keys("registers")).alias("bucket"),
    )
    buckets = bands.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    members = join_lookup(bands, buckets, "bucket").select(
        "bucket", "doc_id", "n_shingles", centrality.alias("centrality")
    )
    centre = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("centre")
    members = materialize(with_group_aggregates(members, ["bucket"], centre))
    candidates = materialize(members.select("doc_id").distinct())
    texts = materialize(join_lookup(texts, candidates, "doc_id", "left_semi"))
    registers = materialize(
        join_lookup(sets.drop("n_shingles"), candidates, "doc_id", "left_semi")
    )

    centre_buckets = members.selectExpr(
        "centre AS bucket",
        "doc_id",
        "n_shingles",
        "doc_id AS group",
        "doc_id = centre AS is_probe",
    ).distinct()
    edges = _links_within(
        centre_buckets, texts.join(registers, "doc_id"), similarity, tile_shingles
    )
    groups = materialize(connected_groups(edges, "doc_id"))

    others = members.filter("doc_id <> centre").join(groups, "doc_id", "left")
    unresolved = _find_unresolved_members(
        others.selectExpr(
            "bucket", "doc_id", "n_shingles", "coalesce(group, doc_id) AS group"
        )
    )
    remaining = _merge_overlapping_buckets(
        _prune_candidates(unresolved, texts, similarity)
    )
    new_edges = _links_within(
        remaining,
        _get_member_texts(remaining, texts).join(registers, "doc_id"),
        similarity,
        tile_shingles,
    )
    new_edges = materialize(new_edges)
    return (
        groups
        if new_edges.isEmpty()
        else connected_groups(groups.union(new_edges), "doc_id")
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return join_lookup(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span several groups, with the bucket's ``largest`` group and ``min_shingles``.

    Members outside the largest group are flagged as probes.
    """
    members = materialize(members)
    sizes = members.groupBy("bucket", "group").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("fewest")
    )
    largest = F.max_by("group", F.struct("count", "group")).alias("largest")
    buckets = sizes.groupBy("bucket").agg(
        largest, F.min("fewest").alias("min_shingles"), F.count("*").alias("groups")
    )
    unresolved = buckets.filter("groups > 1").drop("groups")
    return materialize(
        join_lookup(members, unresolved, "bucket").withColumn(
            "is_probe", F.col("group") != F.col("largest")
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold within their bucket."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_HASH_BATCH_ROWS):
                hashes = [
                    hash_shingles(text.as_py(), similarity.shingle_words)
                    for text in chunk["text"]
                ]
                doc_ids = chunk["doc_id"].to_numpy().repeat(list(map(len, hashes)))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shingle": np.concatenate(hashes).view(np.int64),
                    }
                )

    texts = _get_member_texts(members, texts)
    by_shingle = texts.mapInArrow(hash_batches, "doc_id long, shingle long").groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).filter("holders = 1")
    by_doc = union_all(
        [unshared, texts.selectExpr("doc_id", "true AS is_text")]
    ).groupBy("doc_id")
    stats = members.join(
        by_doc.agg(F.count("holders").alias("own"), F.count("is_text").alias("texts")),
        "doc_id",
    )
    # Upper bound on similarity: the best possible match has every shared shingle, plus only enough others
    # to reach the size of the bucket's smallest set. That minimum size is not applied to a duplicate id,
    # because its unshared shingles are counted across all of its texts.
    n_shared = F.col("n_shingles") - F.col("own")
    match_size = F.greatest(
        n_shared, F.when(F.col("texts") == 1, F.col("min_shingles"))
    )
    eligible = stats.filter(
        100 * n_shared
        >= similarity.min_percent * (F.col("n_shingles") + match_size - n_shared)
    )
    return materialize(eligible.drop("own", "texts", "min_shingles"))


def _merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same ``largest`` group, unless that increases the comparison cost.

    Merging avoids shuffling a text and comparing a pair again for each bucket. Buckets along a chain of
    incremental edits overlap too little to be merged. Members are dropped if no bucket with their
    ``largest`` group contains a probe.
    """

    def estimate_cost(buckets: DataFrame, output_col: str) -> DataFrame:
        pair_cost = _shingle_cost(F.col("is_probe")).cast("double") * _shingle_cost(
            F.lit(True)
        )
        per_bucket = buckets.groupBy("largest", "bucket").agg(pair_cost.alias("pairs"))
        return per_bucket.groupBy("largest").agg(F.sum("pairs").alias(output_col))

    merged = members.withColumn("bucket", F.col("largest")).distinct()
    costs = (
        estimate_cost(members, "apart")
        .join(estimate_cost(merged, "merged"), "largest")
        .filter("apart > 0")
    )
    assigned = join_lookup(members, costs, "largest").withColumn(
        "bucket", F.expr("if(merged <= apart, largest, bucket)")
    )
    return materialize(assigned.drop("largest", "apart", "merged").distinct())


def _shingle_cost(condition: Column) -> Column:
    """Sum shingle counts plus per-row overhead for members matching ``condition``; null if none match."""
    return F.sum(F.when(condition, F.col("n_shingles") + _SHINGLES_PER_ROW))


def _links_within(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return edges that give the same connected components as all probe-to-member matches in each bucket."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(_shingle_cost(condition) / tile_shingles)

    grid_shape = count_blocks(F.col("is_probe")).alias("rows"), count_blocks(
        F.lit(True)
    ).alias("columns")
    assigned = with_group_aggregates(members, ["bucket"], *grid_shape).join(
        candidates, "doc_id"
    )
    assigned = assigned.withColumns(
        {axis: F.pmod(F.xxhash64("doc_id"), f"{axis}s") for axis in ("row", "column")}
    )
    # Replicate each member to every tile in its column of the bucket's grid, and each probe across its row too.
    col_tiles = "transform(sequence(0, rows - 1), other -> named_struct('row', other, 'column', `column`))"
    row_tiles = "transform(sequence(0, columns - 1), other -> named_struct('row', `row`, 'column', other))"
    tiled = assigned.withColumn(
        "tile",
        F.expr(
            f"explode(if(is_probe, array_union({col_tiles}, {row_tiles}), {col_tiles}))"
        ),
    )
    tiled = tiled.selectExpr(
        *("bucket", "tile", "doc_id", "group", "n_shingles", "registers", "text"),
        "is_probe AND `row` = tile.`row` AS is_probe",
        "`column` = tile.`column` AS is_target",
    )
    return tiled.groupBy("bucket", "tile").applyInArrow(
        lambda tile: _find_matches_in_tile(tile, similarity), "a long, b long"
    )


def _find_matches_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's probes with the targets that share a band, skipping pairs that are already connected."""
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    is_probe = tile["is_probe"].to_numpy()
    is_target = tile["is_target"].to_numpy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
    ).reshape(len(tile), -1)
    get_shingles = cache(
        lambda row: extract_shingles(
            tile["text"][row].as_py(), similarity.shingle_words
        )
    )
    is_probe_and_target = is_probe & is_target
    edges = []
    for probe in np.flatnonzero(is_probe).tolist():
        is_reverse_pair = (
            is_probe_and_target[probe] & is_probe_and_target & (ids < ids[probe])
        )
        targets = np.flatnonzero(
            is_target & ~is_reverse_pair & (groups != groups[probe])
        )
        targets = targets[
            similarity.sketch.share_band(registers[probe], registers[targets])
        ]
        comparison = Comparison(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        for target in targets[
            similarity.sketch.may_reach(similarity.min_percent / 100, comparison)
        ].tolist():
            if groups[target] != groups[probe] and similarity.holds(
                get_shingles(probe), get_shingles(target)
            ):
                edges.append({"a": ids[probe], "b": ids[target]})
                groups[groups == groups[target]] = groups[probe]
    return pa.Table.from_pylist(edges, pa.schema({"a": "int64", "b": "int64"}))
