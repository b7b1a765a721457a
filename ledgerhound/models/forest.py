"""Random forests of unpruned trees with per-tree samples and class weights, which MLlib does not support.

A subforest (``grove``) is a set of trees that share one copy of their training rows. Spark ranks the
rows randomly and distributes them to subforest groups (``stand``), each trained by one task. The
model is stored as a table of subforests, so it does not have to fit on one machine.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.models.cart import TreeLimits, decode_sortable
from ledgerhound.models.forest_model import ForestModel
from ledgerhound.models.parts import PART_SCHEMA, TreeTrainer
from ledgerhound.models.stands import SubforestData, SubforestGroups
from ledgerhound.operators.ranking import add_random_ranks
from ledgerhound.operators.sampling import BalancedBags, draw_balanced_samples
from ledgerhound.operators.split import ClassCounts
from ledgerhound.rules import DEFAULT_SEED
from ledgerhound.session import small_arrow_batches
from ledgerhound.workspace import materialize

SamplingStrategy = Literal["bootstrap", "balanced"]
ClassWeight = Literal["none", "per_tree"]

# Target number of sampled rows across all trees of a subforest.
_DRAWS_PER_SUBFOREST = 6_000_000
_MIN_SUBFORESTS = 8
# A subforest stores one row mask per balanced sample.
_MAX_BAGS = 63
# A group holds, in compressed form, at most about as many rows as this many full subforests.
_SUBFORESTS_PER_GROUP = 6


@dataclass(frozen=True)
class Forest:
    """A random forest of Gini trees. The score is the mean positive fraction of the leaves a row reaches.

    ``sample`` sets each tree's training data: a ``bootstrap`` sample, or a ``balanced`` one with the
    majority class downsampled to the size of the minority class (Chen, Liaw and Breiman, 2004).
    ``class_weight`` can give both classes equal weight in each tree's sample. Each split considers
    the square root of the number of features.

    ``max_rows`` caps the labelled rows per subforest, and therefore per tree; a task holds a few times
    as many in compressed form. The cap applies before any row is replicated. On a larger training set
    the subforests cycle through the rows, the minority class gets up to half of the cap, and each
    class is reweighted to its original proportion.
    """

    trees: int = 100
    sample: SamplingStrategy = "bootstrap"
    class_weight: ClassWeight = "none"
    max_depth: int | None = None
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED
    max_rows: int = 500_000

    def __post_init__(self) -> None:
        for value, choices in (
            (self.sample, get_args(SamplingStrategy)),
            (self.class_weight, get_args(ClassWeight)),
        ):
            if value not in choices:
                raise ValueError(f"{value!r} is not one of {choices}")

    def fit(self, train_df: DataFrame) -> ForestModel:
        """Fit the forest on a materialized table. The result does not depend on row order or partitioning."""
        *class_sizes, num_features = train_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)", "max(size(features))"
        ).first()
        counts = ClassCounts(*class_sizes)
        if not min(counts):
            return ForestModel(
                train_df.sparkSession,
                self.trees,
                [],
                constant=float(counts.positives > 0),
            )

        num_subforests = self._count_groves(counts)
        is_bootstrap = self.sample == "bootstrap"
        preserve_priors = is_bootstrap and self.class_weight == "none"
        weights = (
            tuple(size / quota for size, quota in zip(counts, self._quotas(counts)))
            if preserve_priors
            else None
        )
        limits = TreeLimits(
            math.isqrt(num_features),
            math.inf if self.max_depth is None else self.max_depth,
            self.min_leaf_rows,
        )
        trainer = TreeTrainer(
            self.trees, num_subforests, is_bootstrap, weights, limits, self.seed
        )
        with small_arrow_batches(train_df.sparkSession):
            # Write one file per subforest so that neither writers nor readers buffer a whole group.
            parts_df = materialize(
                self._map_groves(train_df, counts, trainer.grow_grove, PART_SCHEMA),
                maxRecordsPerFile=1,
            )
        return ForestModel(train_df.sparkSession, self.trees, [parts_df])

    def assign_to_groves(self, train_df: DataFrame, counts: ClassCounts) -> DataFrame:
        """Return one row per account and subforest (``grove``) whose trees may sample that account."""
        return self._map_groves(
            train_df,
            counts,
            _subforest_data_to_table,
            "grove int, label int, features array<float>",
        )

    def _map_groves(
        self,
        train_df: DataFrame,
        counts: ClassCounts,
        func: Callable[[SubforestData], pa.Table],
        schema: str,
    ) -> DataFrame:
        spark = train_df.sparkSession
        num_subforests = self._count_groves(counts)
        quotas = self._quotas(counts)
        train_df = train_df.select(
            "acct", F.col("label").cast("int"), F.col("features").cast("array<float>")
        )
        if self.sample == "balanced":
            _, ranked_df = draw_balanced_samples(
                train_df, counts, self.trees, self.seed, min(quotas)
            )
            bags = BalancedBags.of(spark, counts, self.trees, self.seed, min(quotas))
            num_samples = self.trees
            mask_func = bags.holds
            key = F.lit(0).cast("long")
        else:
            ranked_df = add_random_ranks(
                train_df, "acct", f"groves {self.seed}", by=["label"]
            )
            num_samples = num_subforests
            mask_func = partial(_cyclic_sample_mask, counts, quotas)
            key = F.xxhash64(F.lit(self.seed), "acct")
        groups = SubforestGroups(
            self._count_stands(counts, spark.sparkContext.defaultParallelism),
            num_subforests,
            num_samples,
            mask_func,
        )
        return groups.map_groves(
            ranked_df.select("label", "rank", key.alias("key"), "features"),
            func,
            schema,
        )

    def _quotas(self, counts: ClassCounts) -> ClassCounts:
        """Return the number of rows per class that a tree samples from."""
        minority = min(*counts, self.max_rows // 2)
        if self.sample == "balanced":
            return ClassCounts(minority, minority)
        majority = min(max(counts), self.max_rows - minority)
        return (
            ClassCounts(majority, minority)
            if counts.positives <= counts.negatives
            else ClassCounts(minority, majority)
        )

    def _count_groves(self, counts: ClassCounts) -> int:
        draws_per_tree = self._quotas(counts).total
        trees_per_subforest = _DRAWS_PER_SUBFOREST / draws_per_tree
        if self.sample == "balanced":
            # Each tree samples different rows, and their total must fit within max_rows.
            trees_per_subforest = min(self.max_rows // draws_per_tree, _MAX_BAGS)
        return min(
            self.trees,
            _MIN_SUBFORESTS
            * math.ceil(self.trees / trees_per_subforest / _MIN_SUBFORESTS),
        )

    def _count_stands(self, counts: ClassCounts, num_cores: int) -> int:
        """Use one subforest group per core, or a multiple to stay within the row limit. This does not affect the trees."""
        num_subforests = self._count_groves(counts)
        quotas = self._quotas(counts)
        for num_groups in range(num_cores, num_subforests, num_cores):
            subforests_per_group = math.ceil(num_subforests / num_groups)
            if self.sample == "balanced":
                num_bags = subforests_per_group * math.ceil(self.trees / num_subforests)
                estimated_rows = sum(
                    size * (1 - (1 - quota / size) ** num_bags)
                    for size, quota in zip(counts, quotas)
                )
            else:
                estimated_rows = sum(
                    min(size, subforests_per_group * quota)
                    for size, quota in zip(counts, quotas)
                )
            if estimated_rows <= _SUBFORESTS_PER_GROUP * self.max_rows:
                return num_groups
        return num_subforests


def _cyclic_sample_mask(
    counts: ClassCounts, quotas: ClassCounts, grove: int, label: int, ranks: np.ndarray
) -> np.ndarray:
    """Return a subforest's row mask. Subforests take consecutive ranges of each class's shuffled ranks, wrapping around."""
    return (ranks - grove * quotas[label]) % counts[label] < quotas[label]


def _subforest_data_to_table(grove: SubforestData) -> pa.Table:
    num_rows, num_features = grove.codes.shape
    features = pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * num_features, decode_sortable(grove.codes).ravel()
    )
    subforest_ids = np.full(num_rows, grove.number, np.int32)
    return pa.table(
        {
            "grove": subforest_ids,
            "label": grove.labels.astype(np.int32),
            "features": features,
        }
    )
