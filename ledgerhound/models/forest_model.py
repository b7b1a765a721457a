"""Scoring, feature importances and persistence for a fitted forest stored as tables of model parts."""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhound.models.parts import (
    PART_SCHEMA,
    TILE_ROWS,
    VOTE_SCALE,
    pack_tiles,
    compute_votes,
    vote_on_pairs,
)
from ledgerhound.operators.joins import cogroup_in_tiles, union_all
from ledgerhound.operators.split import feature_vector
from ledgerhound.parallelism import estimate_size_bytes, tasks_for_heavy_work
from ledgerhound.session import small_arrow_batches
from ledgerhound.sources.files import Location
from ledgerhound.sources.versioned import VersionedFolder
from ledgerhound.workspace import materialize, materialized

# A large forest is read in at most this many shards, each of which produces one partial vote sum per row.
_MAX_MODEL_SHARDS = 32


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest with one table of model parts per level. With no levels, every score is ``constant``."""

    spark: SparkSession
    trees: int
    levels: Sequence[DataFrame]
    constant: float = 0.0
    max_broadcast_bytes: int = 32 << 20

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``. Identical features produce identical scores."""
        passthrough_df = df.drop("features")
        if not self.levels:
            return passthrough_df.withColumn("score", F.lit(self.constant))
        df = df.select(
            F.struct(*passthrough_df.columns).alias("id"),
            F.col("features").cast("array<float>"),
        )
        if len(self.levels) > 1:
            votes_df = _traverse_lower_levels(
                self._vote_in_first_level(df), self.levels[1:]
            )
        elif self._broadcast_parts is None:
            votes_df = _vote_across_subforests(df, self.levels[0])
        else:
            votes_df = self._vote_in_first_level(df)
        return votes_df.select(
            "id.*", (F.col("votes") / (self.trees * VOTE_SCALE)).alias("score")
        )

    def _vote_in_first_level(self, df: DataFrame) -> DataFrame:
        """Compute first-level votes, broadcasting the parts if they are small and otherwise cogrouping them with the rows."""
        broadcast_parts = self._broadcast_parts
        if broadcast_parts is None:
            # Only single-tree models reach this branch, and their first level contains only the top tree.
            return _vote_in_tiles(
                materialize(df).withColumn("part", F.lit(0).cast("long")),
                self.levels[0],
            )

        def compute_batch_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from compute_votes(
                    pa.table(batch), broadcast_parts.value
                ).to_batches()

        return df.repartition(tasks_for_heavy_work(df), "id.acct").mapInArrow(
            compute_batch_votes, _vote_schema(df)
        )

    @cached_property
    def _broadcast_parts(self) -> Broadcast | None:
        if estimate_size_bytes(self.levels[0]) > self.max_broadcast_bytes:
            return None
        # Also check the uncompressed size of the nodes, since that is what every worker holds.
        if (
            self.levels[0].agg(F.sum(F.length("nodes"))).first()[0]
            > self.max_broadcast_bytes
        ):
            return None
        return self.spark.sparkContext.broadcast(
            self.levels[0].drop("gains").toArrow().to_pylist()
        )

    def importances(self, feature_names: Sequence[str]) -> dict[str, float]:
        """Return each feature's fraction of the impurity decrease, normalised per tree and then averaged."""
        if not self.levels:
            return dict.fromkeys(feature_names, 0.0)
        gains_df = (
            union_all(self.levels)
            .select("trees", F.posexplode("gains").alias("place", "gain"))
            .filter("gain > 0")
            .groupBy(
                F.expr(f"trees[int(place div {len(feature_names)})] AS tree"),
                F.expr(f"place % {len(feature_names)} AS feature"),
            )
            .agg(F.sum("gain").alias("gain"))
            .withColumn(
                "share", F.col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
            )
        )
        importance_sums = dict(gains_df.groupBy("feature").sum("share").collect())
        total = math.fsum(importance_sums.values()) or 1.0
        return {
            name: importance_sums.get(index, 0.0) / total
            for index, name in enumerate(feature_names)
        }

    def save(self, path: str, feature_names: Sequence[str]) -> None:
        """Save the model and its ordered feature names as a new version, superseding any earlier one at ``path``."""
        table_names = [f"level-{level}" for level in range(len(self.levels))]
        metadata = {
            "features": list(feature_names),
            "trees": self.trees,
            "tables": table_names,
            "constant": self.constant,
        }
        with VersionedFolder(self.spark, path).new_version() as folder:
            for name, parts_df in zip(table_names, self.levels):
                parts_df.write.parquet(f"{folder}/{name}")
            Location(self.spark, f"{folder}/model.json").write(
                json.dumps(metadata).encode()
            )


@dataclass(frozen=True)
class StoredForest:
    """A saved model that selects its input columns from a feature table by name."""

    model: ForestModel
    feature_names: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredForest":
        """Load the latest model version saved at ``path``."""
        folder = VersionedFolder(spark, path).newest().path
        metadata = json.loads(Location(spark, f"{folder}/model.json").read())
        reader = spark.read.schema(PART_SCHEMA)
        levels = [reader.parquet(f"{folder}/{name}") for name in metadata["tables"]]
        return cls(
            ForestModel(spark, metadata["trees"], levels, metadata["constant"]),
            tuple(metadata["features"]),
        )

    def score_table(
        self, features_df: DataFrame, keep: Sequence[str] = ("acct",)
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``score`` of each account. Input column order does not matter."""
        return self.model.score(
            features_df.select(*keep, feature_vector(self.feature_names))
        )


def _vote_across_subforests(df: DataFrame, subforests_df: DataFrame) -> DataFrame:
    """Compute each row's ``votes`` for a forest that is too large to broadcast.

    The rows are materialized once, in tiles. Each task reads some tiles and a shard of the subforests
    directly from their files, so only ids and partial vote sums are shuffled. Large subforests are
    passed to Python one at a time.
    """
    schema = (
        df.select(F.array("id").alias("id"))
        .schema.toNullable()
        .add("features", "binary")
    )
    tiles_df = materialize(
        df.mapInArrow(pack_tiles, schema).withColumn(
            "tile", F.monotonically_increasing_id()
        )
    )
    shards_df = (
        subforests_df.select("roots", "nodes")
        .coalesce(_MAX_MODEL_SHARDS)
        .hint("shuffle_replicate_nl")
    )
    votes_df = (
        tiles_df.drop("id")
        .crossJoin(shards_df)
        .mapInArrow(vote_on_pairs, "tile long, votes array<long>")
    )
    partial_sums_df = (
        votes_df.repartition("tile")
        .groupBy("tile")
        .agg(F.collect_list("votes").alias("sums"))
    )
    total_expr = "reduce(slice(sums, 2, size(sums)), sums[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS votes"
    with small_arrow_batches(df.sparkSession):
        totals_df = materialize(partial_sums_df.selectExpr("tile", total_expr))
    # Force a sort-merge join: votes compress so well that their size on disk could trigger an oversized broadcast.
    return tiles_df.join(totals_df.hint("merge"), "tile").select(
        F.inline(F.arrays_zip("id", "votes"))
    )


def _traverse_lower_levels(
    votes_df: DataFrame, lower_levels: Sequence[DataFrame]
) -> DataFrame:
    """Route the rows that reached open leaves through the remaining levels and sum their votes."""
    if not lower_levels:
        return votes_df
    with materialized(votes_df) as materialized_df:
        next_votes_df = _vote_in_tiles(
            materialized_df.filter("part IS NOT NULL"), lower_levels[0]
        )
        return materialize(
            _sum_votes(
                materialized_df.filter("part IS NULL"),
                _traverse_lower_levels(next_votes_df, lower_levels[1:]),
            )
        )


def _sum_votes(*vote_dfs: DataFrame) -> DataFrame:
    return union_all(vote_dfs).groupBy("id").agg(F.sum("votes").alias("votes"))


def _vote_in_tiles(df: DataFrame, parts_df: DataFrame) -> DataFrame:
    cogrouped = cogroup_in_tiles(df, parts_df.drop("gains"), "part", TILE_ROWS, 1)
    return cogrouped.applyInArrow(
        lambda tile, part: compute_votes(tile, part.to_pylist()), _vote_schema(df)
    )


def _vote_schema(df: DataFrame) -> StructType:
    return (
        df.select("id", "features")
        .schema.toNullable()
        .add("part", "long")
        .add("votes", "long")
    )
