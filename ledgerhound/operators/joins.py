"""Skew-aware joins for data where one key, such as a collection account, may hold a large share of the rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerhound.parallelism import (
    coalesce_for_summary,
    shuffle_partitions,
    estimate_size_bytes,
    tasks_for_heavy_work,
)
from ledgerhound.workspace import materialize

# Caps the number of hot keys and the shards per key, which limits the rows added by salting.
MAX_SHARDS = 2_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


class SkewedRows:
    """A DataFrame with hot keys, to be joined with lookup tables that have about one row per key.

    Small lookup tables are broadcast. For larger ones, each key with more than one task's share of
    the rows is salted into shards, and the lookup row for that key is replicated to every shard.

    When used as a context manager, the rows are shuffled once and cached for reuse across joins. The
    join results must then be computed before the block exits.
    """

    def __init__(self, rows: DataFrame, key: str | Sequence[str]):
        self._rows = rows
        self._key = [key] if isinstance(key, str) else list(key)
        self._reused = False
        self._sharded: DataFrame | None = None
        self._shard_count: Column | None = None

    def __enter__(self) -> "SkewedRows":
        self._reused = True
        return self

    def __exit__(self, *_) -> None:
        if self._sharded is not None:
            self._sharded.unpersist()

    def join(
        self,
        lookup: DataFrame,
        how: str = "inner",
        no_larger_than: DataFrame | None = None,
    ) -> DataFrame:
        """Join with ``lookup`` on the key; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        If ``lookup`` is not materialized, ``no_larger_than`` can supply a materialized table that bounds its size.
        Each join key column must have the same type on both sides, or an integral type on both.
        """
        for name in self._key:
            dtypes = self._rows.schema[name].dataType, lookup.schema[name].dataType
            if dtypes[0] != dtypes[1] and not all(
                isinstance(dtype, IntegralType) for dtype in dtypes
            ):
                raise TypeError(
                    f"The key {name} is {' against '.join(dtype.simpleString() for dtype in dtypes)}"
                )
        if fits_broadcast(lookup if no_larger_than is None else no_larger_than):
            return self._rows.join(F.broadcast(lookup), self._key, how)
        if self._sharded is None:
            self._shard()
        replicated = lookup.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), self._shard_count - 1))
        )
        return self._sharded.join(replicated, [*self._key, "_shard"], how).drop(
            "_shard"
        )

    def _shard(self) -> None:
        rows = self._rows
        num_partitions = shuffle_partitions(rows.sparkSession)
        # Hashes are type-dependent, so lookup keys are cast to the skewed side's types before hashing.
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(rows.schema[name].dataType) for name in self._key)
        )
        num_shards = min(num_partitions, MAX_SHARDS)
        (hot_keys,) = (
            coalesce_for_summary(rows.select(key_hash.alias("key")))
            .freqItems(["key"], 1 / num_shards)
            .first()
        )
        self._shard_count = F.when(key_hash.isin(hot_keys), num_shards).otherwise(1)
        # Salt with the input partition ID: it is stable across task retries and spreads out duplicate rows.
        rows = rows.withColumn("_shard", F.spark_partition_id() % self._shard_count)
        if self._reused:
            partition_cols = [*self._key, "_shard"]
            rows = (
                rows.repartition(num_partitions, *partition_cols)
                .sortWithinPartitions(*partition_cols)
                .persist()
            )
        self._sharded = rows


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` with a ``lookup`` table that has about one row per key.

    A lookup derived from large files may still be small, so it is materialized before its size is checked.
    """
    return SkewedRows(rows, key).join(_materialize_if_large(lookup), how)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    rows = _materialize_if_large(rows)
    return join_lookup(rows, rows.groupBy(*key).agg(*aggregates), key)


def _materialize_if_large(df: DataFrame) -> DataFrame:
    return df if fits_broadcast(df) else materialize(df)


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_tile_size: int,
    right_tile_size: int,
) -> PandasCogroupedOps:
    """Cogroup on ``key`` in tiles of about ``left_tile_size`` by ``right_tile_size`` rows, regardless of skew.

    Each pair of left and right rows with the same key appears in exactly one tile. Keys missing from
    either side are dropped. Both inputs are read twice and must not contain duplicate rows.
    """
    tagged_keys = union_all(
        [
            left.select(key, F.lit(1).alias("_left")),
            right.select(key, F.lit(1).alias("_right")),
        ]
    )
    bucket_counts = [
        F.ceil(F.count(side) / size).alias(side)
        for side, size in (("_left", left_tile_size), ("_right", right_tile_size))
    ]
    grid = _materialize_if_large(
        tagged_keys.groupBy(key).agg(*bucket_counts).where("_left > 0 AND _right > 0")
    )
    num_partitions = max(tasks_for_heavy_work(left), tasks_for_heavy_work(right))

    def group_by_tile(rows: DataFrame, own_col: str, other_col: str) -> GroupedData:
        bucketed = join_lookup(rows, grid, key).withColumn(
            own_col, F.pmod(F.xxhash64(*rows.columns), own_col)
        )
        replicated = bucketed.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
        )
        # Assign new attribute IDs to avoid ambiguous columns when both sides derive from the same DataFrame.
        replicated = replicated.toDF(*replicated.columns)
        return replicated.repartition(num_partitions, key, "_left", "_right").groupBy(
            key, "_left", "_right"
        )

    return group_by_tile(left, "_left", "_right").cogroup(
        group_by_tile(right, "_right", "_left")
    )
