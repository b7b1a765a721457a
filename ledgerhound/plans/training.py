"""Prepare the training and scoring sets for a preset."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.operators.accounts import profile_membership
from ledgerhound.operators.features import balanced_features, smote_features
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.split import (
    SCORE,
    TRAIN,
    assign_splits,
    feature_names,
    filter_split,
    split_accounts,
    summarize_split,
)
from ledgerhound.plans.presets import BALANCED, BASIC, SMOTE, Preset
from ledgerhound.rules import DEFAULT_RULES
from ledgerhound.sources.tables import Inputs
from ledgerhound.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedAccounts:
    """A materialized DataFrame of ``acct``, ``split``, ``label`` and ``features``, plus the feature names."""

    accounts: DataFrame
    feature_names: list[str]

    @property
    def train(self) -> DataFrame:
        return filter_split(self.accounts, TRAIN)

    @property
    def watched(self) -> DataFrame:
        return filter_split(self.accounts, SCORE).drop("label")

    def report(self, watchlist_df: DataFrame) -> dict:
        """Log and return the training set size, class balance and watchlist coverage."""
        counts = summarize_split(self.accounts).first().asDict() | {
            "watchlist_rows": watchlist_df.count()
        }
        log.info(
            "Features: %d for each of %d accounts",
            len(self.feature_names),
            counts["account_count"],
        )
        log.info(
            "Training accounts: %d, of which %d are alerted (rate %.4f)",
            counts["train_count"],
            counts["positive_count"],
            counts["positive_rate"] or 0,
        )
        log.info(
            "Accounts to score: %d, for %d watchlist rows",
            counts["score_count"],
            counts["watchlist_rows"],
        )
        return counts


def prepare_accounts(inputs: Inputs, preset: Preset) -> PreparedAccounts:
    """Build the preset's features, split and label the accounts, and materialize the result for reuse."""
    # Keeping ids packed saves a shuffle in the alert and watchlist joins. Custom feature functions get string ids.
    feature_inputs = (
        Inputs(*map(pack_ids, inputs))
        if preset.features in (balanced_features, smote_features)
        else inputs
    )
    features_df = preset.features(feature_inputs)
    accounts_df = unpack_ids(
        split_accounts(
            features_df,
            feature_inputs.alerts,
            feature_inputs.watchlist,
            preset.train_type,
        ),
        like=inputs.ledger,
    )
    return PreparedAccounts(
        materialize(accounts_df, compression="zstd"), feature_names(features_df)
    )


def train_and_save(inputs: Inputs, preset: Preset, model_path: str) -> PreparedAccounts:
    """Fit the preset's forest on the full training set and save it with its feature names."""
    prepared = prepare_accounts(inputs, preset)
    preset.classifier.fit(prepared.train).save(model_path, prepared.feature_names)
    return prepared


def training_labels(inputs: Inputs) -> DataFrame:
    """Materialize the balanced preset's training accounts and labels without building features."""
    accounts_df = profile_membership(inputs).fillna(
        {"acct_type": DEFAULT_RULES.home_bank}
    )
    return materialize(
        filter_split(assign_splits(accounts_df, BALANCED.train_type), TRAIN).select(
            "acct", "label"
        )
    )


def compare_class_balance(inputs: Inputs) -> DataFrame:
    """Compare training set size and class balance across three presets in a single ledger scan."""
    accounts_df = materialize(profile_membership(inputs).drop("acct"))
    ledger_accounts_df = accounts_df.filter("is_sender OR is_receiver")
    splits_by_preset = {
        "basic": assign_splits(ledger_accounts_df, BASIC.train_type),
        "smote": assign_splits(ledger_accounts_df, SMOTE.train_type),
        "balanced": assign_splits(
            accounts_df.fillna({"acct_type": DEFAULT_RULES.home_bank}),
            BALANCED.train_type,
        ),
    }
    summaries = (
        summarize_split(df).select(F.lit(name).alias("preset"), "*")
        for name, df in splits_by_preset.items()
    )
    return union_all(summaries).drop("account_count")
