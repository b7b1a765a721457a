"""Two additional presets that also show how to use custom features and classifiers."""

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql import DataFrame

from ledgerhound.models.composite import Ensemble
from ledgerhound.models.mllib import MllibClassifier
from ledgerhound.operators.features import balanced_features, clean_features
from ledgerhound.operators.ledger import parse_transfers
from ledgerhound.operators.predictions import DEFAULT_THRESHOLD
from ledgerhound.operators.timeline import count_pass_through
from ledgerhound.plans.presets import BALANCED, Preset
from ledgerhound.rules import DEFAULT_RULES, DEFAULT_SEED, LedgerRules
from ledgerhound.sources.tables import Inputs


def relay_features(inputs: Inputs, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Build the behaviour features plus each account's one-hour pass-through count and amount."""
    pass_through_cols = ["rapid_count", "rapid_amt"]
    pass_through_df = count_pass_through(parse_transfers(inputs.ledger, rules)).select(
        "acct", *pass_through_cols
    )
    return clean_features(
        balanced_features(inputs, rules).join(pass_through_df, "acct", "left"),
        pass_through_cols,
    )


def boosted_trees() -> MllibClassifier:
    """Create a small, shallow gradient-boosted tree classifier with balanced class weights."""
    return MllibClassifier(
        GBTClassifier(
            maxIter=10, maxDepth=3, stepSize=0.3, weightCol="weight", seed=DEFAULT_SEED
        )
    )


def relay_preset() -> Preset:
    """Create a preset that trains boosted trees on :func:`relay_features` and tunes the threshold."""
    return Preset(relay_features, boosted_trees())


def ensemble_preset() -> Preset:
    """Create a preset that averages the balanced forest, boosted trees and a class-weighted decision tree."""
    tree = DecisionTreeClassifier(
        maxDepth=6, minInstancesPerNode=10, weightCol="weight", seed=DEFAULT_SEED
    )
    classifiers = {
        "forest": BALANCED.classifier,
        "boosted": boosted_trees(),
        "tree": MllibClassifier(tree),
    }
    return Preset(balanced_features, Ensemble(classifiers), DEFAULT_THRESHOLD)
