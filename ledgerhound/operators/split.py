"""Split a feature table into a labelled training set and a scoring set."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.operators.accounts import add_membership_flags
from ledgerhound.operators.alerts import get_first_alerts
from ledgerhound.operators.features import BEHAVIOUR_FEATURES
from ledgerhound.operators.history import build_point_in_time_features
from ledgerhound.operators.ledger import parse_transfers
from ledgerhound.rules import DEFAULT_RULES, LedgerRules

TRAIN = "train"
SCORE = "score"
OTHER = "other"


class ClassCounts(NamedTuple):
    """Row count per class, indexed by label."""

    negatives: int
    positives: int

    @property
    def total(self) -> int:
        return self.negatives + self.positives


def count_classes(labelled_df: DataFrame) -> ClassCounts:
    """Count the rows for each label."""
    return ClassCounts(
        *labelled_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )


def value_by_label(negative_value: float, positive_value: float) -> Column:
    """Return ``positive_value`` where the label is 1, otherwise ``negative_value``."""
    return F.when(F.col("label") == 1, positive_value).otherwise(negative_value)


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature column names: all columns except the account id and type."""
    return [name for name in features_df.columns if name not in ("acct", "acct_type")]


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the columns into a ``features`` array, replacing null and non-finite values with 0."""
    exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), 0)"
        for name in feature_cols
    )
    return F.expr(f"array({', '.join(exprs)}) AS features")


def assign_splits(accounts_df: DataFrame, train_type: str | None) -> DataFrame:
    """Add ``split`` and ``label`` based on ``acct_type``, ``is_watched`` and ``is_alerted``.

    Watchlist accounts go to the scoring split. The rest go to training if they match ``train_type``
    or it is None. Only training accounts are labelled, so other alerts cannot leak into a model.
    """
    is_train_type = (
        F.lit(True) if train_type is None else F.col("acct_type") == train_type
    )
    split = (
        F.when(F.col("is_watched"), SCORE).when(is_train_type, TRAIN).otherwise(OTHER)
    )
    return accounts_df.withColumns(
        {
            "split": split,
            "label": F.when(split == TRAIN, F.col("is_alerted").cast("int")),
        }
    )


def split_accounts(
    features_df: DataFrame,
    alerts_df: DataFrame,
    watchlist_df: DataFrame,
    train_type: str | None = DEFAULT_RULES.home_bank,
) -> DataFrame:
    """Return the ``split``, ``label`` and ``features`` vector for each account in a feature table."""
    flagged_df = add_membership_flags(
        features_df, is_watched=watchlist_df, is_alerted=alerts_df
    )
    return assign_splits(flagged_df, train_type).select(
        "acct", "split", "label", feature_vector(feature_names(features_df))
    )


def filter_split(accounts_df: DataFrame, split: str) -> DataFrame:
    """Filter accounts to one split and drop the ``split`` column."""
    return accounts_df.filter(F.col("split") == split).drop("split")


def summarize_split(accounts_df: DataFrame) -> DataFrame:
    """Return one row with the account count, training set class balance and scoring set size."""
    return accounts_df.agg(
        F.count("*").alias("account_count"),
        F.count("label").alias("train_count"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
        F.count_if(F.col("label") == 0).alias("negative_count"),
        F.avg("label").alias("positive_rate"),
        F.count_if(F.col("split") == SCORE).alias("score_count"),
    )


def snapshot_accounts(
    ledger_df: DataFrame,
    alerts_df: DataFrame,
    cutoff_days: Sequence[int] = (30, 60, 90),
    horizon_days: int = 30,
    rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """Build point-in-time training rows as of each ``cutoff_day``.

    Features use transfers dated up to the cutoff, and the label indicates whether the first alert
    followed within ``horizon_days``. Only home-bank accounts are included, excluding those already
    alerted and those with an undated alert, which may precede the cutoff.
    """
    cutoffs = F.lit(sorted(set(cutoff_days))).cast("array<bigint>")
    features_df = build_point_in_time_features(
        parse_transfers(ledger_df, rules).fillna(0, ["txn_amt", "txn_time"]),
        cutoffs,
        rules,
    )
    days_to_alert = F.col("alert_day") - F.col("cutoff_day")
    is_eligible = F.col("has_undated").isNull() | (
        ~F.col("has_undated") & (days_to_alert > 0)
    )
    return (
        features_df.filter(F.col("acct_type") == rules.home_bank)
        .join(pack_ids(get_first_alerts(alerts_df)), "acct", "left")
        .filter(is_eligible)
        .transform(unpack_ids, like=ledger_df)
        .select(
            "cutoff_day",
            "acct",
            F.when(days_to_alert <= horizon_days, 1).otherwise(0).alias("label"),
            feature_vector(BEHAVIOUR_FEATURES),
        )
    )
