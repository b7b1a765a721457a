"""An unpruned Gini tree fitted on a full training set of any size. MLlib caps depth at 30 and bins its thresholds.

The top tree (the upper levels) is built with Spark SQL: classes are counted per node, feature and value,
and running totals of those counts give the impurity of every candidate split. Once a node is small
enough, its rows form one group and its subtree is trained in a single task. Both stages find the exact
best split.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerhound.models.cart import (
    LEAF,
    NODE_DTYPE,
    OPEN_LEAF,
    TreeLimits,
    midpoint_threshold,
)
from ledgerhound.models.forest_model import ForestModel
from ledgerhound.models.parts import PART_SCHEMA, TreeTrainer, build_part_table
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.ranking import add_running_totals
from ledgerhound.operators.split import ClassCounts
from ledgerhound.rules import DEFAULT_SEED
from ledgerhound.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class DecisionTree:
    """A decision tree that scores each row by the fraction of positives in its leaf.

    No task receives more than ``group_rows`` rows or more than ``group_share`` of the training set.
    """

    group_rows: int = 500_000
    group_share: float = 0.5
    seed: int = DEFAULT_SEED

    def fit(self, train_df: DataFrame) -> ForestModel:
        """Fit the tree on a materialized table. The result does not depend on row order or partitioning."""
        spark = train_df.sparkSession
        *class_sizes, num_features = train_df.selectExpr(
            "count_if(label = 0)", "count_if(label = 1)", "max(size(features))"
        ).first()
        counts = ClassCounts(*class_sizes)
        if not min(counts):
            return ForestModel(spark, 1, [], constant=float(counts.positives > 0))
        top_tree, open_leaf_df = self.grow_crown(train_df, counts, num_features)
        trainer = TreeTrainer(
            1, 1, False, (1.0, 1.0), TreeLimits(num_features, math.inf, 1), self.seed
        )
        subtrees_df = open_leaf_df.groupBy("node").applyInArrow(
            lambda table: trainer.grow_subtree(table), PART_SCHEMA
        )
        return ForestModel(
            spark,
            1,
            [materialize(spark.createDataFrame(top_tree)), materialize(subtrees_df)],
        )

    def grow_crown(
        self, train_df: DataFrame, counts: ClassCounts, num_features: int
    ) -> tuple[pa.Table, DataFrame]:
        """Return the top tree as a model part, and the rows that reach its open leaves with their ``node`` and ``depth``."""
        top_tree = _PartialTree(
            counts, num_features, min(self.group_rows, self.group_share * counts.total)
        )
        level_df = train_df.selectExpr(
            "0L AS node", "0 AS depth", "int(label)", "CAST(features AS array<float>)"
        )
        level_dfs = [level_df]
        while top_tree.waiting:
            level_df = level_df.filter(F.col("node").isin(top_tree.waiting))
            if splits := top_tree.split(_find_best_splits(level_df)):
                # Small enough to broadcast: a level has fewer splits than the final number of row groups.
                splits_df = F.broadcast(
                    train_df.sparkSession.createDataFrame(pa.Table.from_pylist(splits))
                )
                child_exprs = (
                    "left + int(features[feature] > threshold) AS node",
                    "depth + 1 AS depth",
                )
                level_df = materialize(
                    level_df.join(splits_df, "node").selectExpr(
                        *child_exprs, "label", "features"
                    )
                )
                level_dfs.append(level_df)
        nodes = np.array(top_tree.nodes, NODE_DTYPE)
        is_open = F.col("node").isin(
            np.flatnonzero(nodes["feature"] == OPEN_LEAF).tolist()
        )
        return build_part_table(0, [0], [0], nodes, top_tree.gains), union_all(
            level_dfs
        ).filter(is_open)


class _PartialTree:
    """The top tree under construction. ``waiting`` lists the nodes still to be split using aggregated counts."""

    def __init__(self, counts: ClassCounts, num_features: int, group_rows: float):
        self.nodes = [(LEAF, 0.0, 0, 0, counts.positives / counts.total)]
        self.waiting = [0]
        self.gains = np.zeros(num_features)
        self._group_rows = group_rows

    def split(self, best_splits: list[Row]) -> list[dict]:
        """Apply the best split to each pending node. A node without one has identical features in all rows and stays a leaf."""
        self.waiting, applied_splits = [], []
        for split in sorted(best_splits):
            *_, depth, positive_fraction = self.nodes[split.node]
            left = len(self.nodes)
            threshold = float(
                midpoint_threshold(*np.float32([split.value, split.next_value]))
            )
            self.nodes[split.node] = (
                split.feature,
                threshold,
                left,
                depth,
                positive_fraction,
            )
            self.gains[split.feature] += max(split.gain, 0)
            applied_splits.append(
                {
                    "node": split.node,
                    "feature": split.feature,
                    "threshold": threshold,
                    "left": left,
                }
            )
            for child_counts in (ClassCounts(*split.below), ClassCounts(*split.above)):
                is_large = child_counts.total > self._group_rows
                self.waiting += (
                    [len(self.nodes)] if min(child_counts) and is_large else []
                )
                leaf_type = OPEN_LEAF if min(child_counts) and not is_large else LEAF
                self.nodes.append(
                    (
                        leaf_type,
                        0.0,
                        0,
                        depth + 1,
                        child_counts.positives / child_counts.total,
                    )
                )
        return applied_splits


@scratch_scope()
def _find_best_splits(rows: DataFrame) -> list[Row]:
    """Return each splittable node's best split: the feature, the values on either side, the gain and the class counts."""
    counts_df = (
        rows.select("node", "label", F.posexplode("features").alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(
            F.count_if(F.col("label") == 0).alias("negatives"),
            F.count_if(F.col("label") == 1).alias("positives"),
        )
    )
    count_cols = {name: F.col(name) for name in ClassCounts._fields}
    cumulative_df = add_running_totals(
        counts_df, ["value"], count_cols, by=["node", "feature"]
    )
    parent_counts, left_counts = (
        [F.col(f"{prefix}_{name}") for name in count_cols]
        for prefix in ("total", "running")
    )
    right_counts = [total - left for total, left in zip(parent_counts, left_counts)]
    gain = (
        _weighted_gini(*parent_counts)
        - _weighted_gini(*left_counts)
        - _weighted_gini(*right_counts)
    )
    child_counts = F.array(*left_counts).alias("below"), F.array(*right_counts).alias(
        "above"
    )
    split = F.struct(gain.alias("gain"), "feature", "value", *child_counts)
    best_df = (
        cumulative_df.filter(sum(right_counts) > 0)
        .groupBy("node")
        .agg(F.max(split).alias("cut"))
        .select("node", "cut.*")
    )
    right_df = rows.join(F.broadcast(best_df), "node").filter(
        "features[feature] > value"
    )
    return (
        right_df.groupBy(*best_df.columns)
        .agg(F.expr("min(features[feature]) AS next_value"))
        .collect()
    )


def _weighted_gini(negatives: Column, positives: Column) -> Column:
    """Compute the Gini impurity multiplied by the row count."""
    return F.try_divide(2.0 * negatives * positives, negatives + positives)
