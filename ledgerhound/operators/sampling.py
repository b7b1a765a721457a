"""Exact-size, deterministic sampling and class weighting of labelled accounts.

Sampling hashes the seed and an id, so task retries and reruns select the same rows.
These functions scan their input more than once; pass a materialized DataFrame.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.chance import xxhash64_int64
from ledgerhound.operators.ranking import add_random_ranks
from ledgerhound.operators.split import ClassCounts, count_classes, value_by_label
from ledgerhound.parallelism import task_count
from ledgerhound.rules import DEFAULT_SEED

_DRAWS_PER_TASK = 1_000_000


def generate_draw_ids(spark: SparkSession, num_draws: int) -> DataFrame:
    """Generate a 0-based ``id`` for each of ``num_draws`` draws, partitioned across the cluster."""
    return spark.range(
        0, num_draws, numPartitions=task_count(spark, num_draws / _DRAWS_PER_TASK)
    )


def compute_class_weights(counts: ClassCounts) -> tuple[float, float]:
    """Return the per-row weight for each label that gives each class an equal share of the row count."""
    num_classes = sum(size > 0 for size in counts)
    return tuple(
        counts.total / (num_classes * size) if size else 0.0 for size in counts
    )


def add_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return labelled_df.withColumn(
        "weight", value_by_label(*compute_class_weights(count_classes(labelled_df)))
    )


def compute_holdout_quotas(
    counts: ClassCounts, holdout_divisor: int = 5
) -> ClassCounts:
    """Allocate ``ceil(total / holdout_divisor)`` holdout rows to the classes by the largest remainder method."""
    if not counts.total:
        return counts
    holdout_size = -(-counts.total // holdout_divisor)
    # With two classes, largest remainder reduces to rounding to the nearest integer; ties go to positives.
    positives = (2 * holdout_size * counts.positives + counts.total) // (
        2 * counts.total
    )
    return ClassCounts(holdout_size - positives, positives)


def assign_holdout(
    labelled_df: DataFrame, holdout_divisor: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``class_quota`` and flag exactly that many accounts per class as ``held_out`` (a stratified holdout)."""
    quota = value_by_label(
        *compute_holdout_quotas(count_classes(labelled_df), holdout_divisor)
    ).cast("long")
    ranked_df = add_random_ranks(labelled_df, "acct", f"holdout {seed}", by=["label"])
    return ranked_df.withColumns(
        {"class_quota": quota, "held_out": F.col("rank") < quota}
    ).drop("rank")


def assign_folds(
    labelled_df: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a 1-based stratified ``fold``. Within a class, fold sizes differ by at most one account."""
    ranked_df = add_random_ranks(labelled_df, "acct", f"folds {seed}", by=["label"])
    return ranked_df.withColumn(
        "fold", (F.col("rank") % num_folds + 1).cast("int")
    ).drop("rank")


def undersample(
    labelled_df: DataFrame, num_bags: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw ``num_bags`` samples, each with all minority-class rows and an equal number of majority-class rows."""
    counts = count_classes(labelled_df)
    draws_df, ranked_df = draw_balanced_samples(
        labelled_df, counts, num_bags, seed, min(counts)
    )
    return draws_df.join(ranked_df, ["label", "rank"]).select(
        "bag", "label", "slot", *labelled_df.drop("label").columns
    )


def draw_balanced_samples(
    labelled_df: DataFrame,
    counts: ClassCounts,
    num_bags: int,
    seed: int,
    num_slots: int,
) -> tuple[DataFrame, DataFrame]:
    """Return draws ``(bag, label, slot, rank)`` of ``num_slots`` accounts per bag and class, and the ranked accounts.

    Each bag applies its own random circular shift to a class's shuffled ranks, splits them into one
    interval per slot, and draws one rank from each interval. This samples without replacement and with
    equal inclusion probability, at a cost that scales with the sample size rather than the majority class size.
    """
    class_size = value_by_label(*counts).cast("long")
    bag, slot_idx = F.col("bag"), F.col("slot") - 1
    interval_size, remainder = (
        value_by_label(*pair)
        for pair in zip(*(divmod(count, max(num_slots, 1)) for count in counts))
    )
    interval_start = slot_idx * interval_size + F.least(slot_idx, remainder)
    offset = F.pmod(
        F.xxhash64(F.lit(seed), bag, slot_idx),
        interval_size + (slot_idx < remainder).cast("long"),
    )
    shift = F.pmod(F.xxhash64(F.lit(seed), bag), class_size)
    draws_df = (
        generate_draw_ids(labelled_df.sparkSession, num_bags * num_slots)
        .selectExpr(
            f"int(id % {num_bags}) + 1 AS bag",
            f"id div {num_bags} + 1 AS slot",
            "explode(array(0, 1)) AS label",
        )
        .withColumn("rank", (interval_start + offset + shift) % class_size)
    )
    return draws_df, add_random_ranks(labelled_df, "acct", f"bags {seed}", by=["label"])


@dataclass(frozen=True)
class BalancedBags:
    """Membership test for the bags of :func:`draw_balanced_samples` that avoids joining accounts to every draw."""

    counts: ClassCounts
    slots: int
    hashes: tuple[int, ...]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        counts: ClassCounts,
        num_bags: int,
        seed: int,
        num_slots: int,
    ) -> "BalancedBags":
        hashes_df = spark.range(1, num_bags + 1, numPartitions=1).select(
            F.xxhash64(F.lit(seed), F.col("id").cast("int"))
        )
        return cls(counts, num_slots, tuple(value for (value,) in hashes_df.collect()))

    def holds(self, bag_idx: int, label: int, ranks: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the class's ``ranks`` that are sampled into bag ``bag_idx`` (0-based)."""
        class_size = self.counts[label]
        bag_hash = self.hashes[bag_idx]
        interval_size, remainder = divmod(class_size, self.slots)
        unshifted_ranks = (ranks - bag_hash % class_size) % class_size
        slot_idx = np.maximum(
            unshifted_ranks // (interval_size + 1),
            (unshifted_ranks - remainder) // interval_size,
        )
        offset = xxhash64_int64(slot_idx, bag_hash) % (
            interval_size + (slot_idx < remainder)
        )
        return (
            unshifted_ranks
            == slot_idx * interval_size + np.minimum(slot_idx, remainder) + offset
        )
