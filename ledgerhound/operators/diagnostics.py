"""Comparing each feature between two groups of accounts, exactly and without a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.operators.ranking import add_running_totals
from ledgerhound.operators.split import OTHER, TRAIN
from ledgerhound.parallelism import shuffle_partitions

# Values that agree to this many decimals are tied.
DECIMALS = 6
# Above the natural logarithm of every finite double.
_MAX_LOG = 710.0


def measure_class_separation(labelled: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each feature's class means and its AUC when it is used as the only score."""
    compared = _compare_groups(labelled, F.col("label") == 1, names, pooled=True)
    return compared.selectExpr(
        "feature", "mean_a AS mean_positive", "mean_b AS mean_negative", "auc"
    )


def measure_feature_drift(accounts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each feature's means and Kolmogorov-Smirnov distance between training and watched accounts."""
    compared = _compare_groups(
        accounts.filter(F.col("split") != OTHER), F.col("split") == TRAIN, names
    )
    return compared.selectExpr(
        "feature", "mean_a AS train_mean", "mean_b AS watch_mean", "ks_distance"
    )


def _compare_groups(
    rows: DataFrame, in_group_a: Column, names: Sequence[str], pooled: bool = False
) -> DataFrame:
    """Means and rank statistics of group A against the other rows, B; null for an empty group.

    With ``pooled`` levels far fewer rows are ranked. Means and AUC stay exact, but there is no ``ks_distance``.
    """
    in_a, value = F.col("in_a"), F.col("value")
    levels = (
        rows.select(
            in_group_a.alias("in_a"),
            F.posexplode("features").alias("position", "value"),
        )
        .groupBy("position", F.round(value, DECIMALS).alias("level"))
        .agg(
            F.count_if(in_a).alias("a"),
            F.count_if(~in_a).alias("b"),
            F.sum(F.when(in_a, value)).alias("sum_a"),
            F.sum(F.when(~in_a, value)).alias("sum_b"),
        )
    )
    a, b = F.col("a"), F.col("b")
    levels, won_within = (
        (_bin_values(levels), F.col("won")) if pooled else (levels, a * (b / 2))
    )
    pairs_won = F.sum(a.cast("double") * (F.col("running_b") - b) + won_within)
    gap = F.abs(
        F.try_divide("running_a", "total_a") - F.try_divide("running_b", "total_b")
    )
    measured = (
        add_running_totals(levels, ["level"], {"a": a, "b": b}, by=["position"])
        .groupBy("position")
        .agg(
            F.try_divide(F.sum("sum_a"), F.sum(a)).alias("mean_a"),
            F.try_divide(F.sum("sum_b"), F.sum(b)).alias("mean_b"),
            F.try_divide(pairs_won, F.sum(a).cast("double") * F.sum(b)).alias("auc"),
            F.max(gap).alias("ks_distance"),
        )
    )
    features = rows.sparkSession.range(1).select(
        F.posexplode(F.lit(list(names))).alias("position", "feature")
    )
    return features.join(
        measured.drop("ks_distance") if pooled else measured, "position", "left"
    )


def _bin_values(levels: DataFrame) -> DataFrame:
    """Add up neighbouring levels under their lowest, with the pairs that A has ``won`` among them.

    A pool spans about 1% of ``1 + abs(level)``, and less the more partitions a shuffle has. Their
    number follows the range of a feature, not the number of accounts.
    """
    level, b = F.col("level"), F.col("b")
    # The limits put null first and NaN last, as a sort does.
    magnitude = F.least(
        F.greatest(F.signum(level) * F.log1p(F.abs(level)), F.lit(-_MAX_LOG)),
        F.lit(_MAX_LOG),
    )
    pool = F.floor(magnitude * (100 + shuffle_partitions(levels.sparkSession) // 8))
    so_far = (
        Window.partitionBy("position", pool)
        .orderBy(level)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    won = F.col("a") * (F.sum(b).over(so_far) - b / 2)
    ranked = levels.withColumns({"won": won, "lowest": F.first(level).over(so_far)})
    sums = (F.sum(name).alias(name) for name in ("a", "b", "sum_a", "sum_b", "won"))
    return ranked.groupBy("position", F.col("lowest").alias("level")).agg(*sums)
