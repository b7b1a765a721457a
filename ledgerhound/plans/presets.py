"""Built-in combinations of features, training accounts, classifier and decision threshold."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ledgerhound.models import Classifier
from ledgerhound.models.composite import Oversampled, ShallowForest
from ledgerhound.models.forest import Forest
from ledgerhound.models.tree import DecisionTree
from ledgerhound.operators.features import (
    balanced_features,
    basic_features,
    smote_features,
)
from ledgerhound.operators.predictions import DEFAULT_THRESHOLD, DecisionThreshold
from ledgerhound.rules import DEFAULT_RULES
from ledgerhound.sources.tables import Inputs


@dataclass(frozen=True)
class Preset:
    """Configuration for a prediction job.

    ``features`` returns one row per account, with ``acct``, ``acct_type`` and any numeric columns.
    Training is restricted to accounts of ``train_type`` unless it is None. If ``cut`` is None, the
    threshold is tuned on a holdout set. ``top_features`` is the number of a forest's top features to report.
    """

    features: Callable[[Inputs], DataFrame]
    classifier: Classifier
    cut: DecisionThreshold | None = None
    train_type: str | None = DEFAULT_RULES.home_bank
    top_features: int = 0


BASIC = Preset(basic_features, Forest(trees=100), DEFAULT_THRESHOLD, train_type=None)

DECISION_TREE = Preset(basic_features, DecisionTree(), DEFAULT_THRESHOLD)

SMOTE = Preset(
    smote_features,
    Oversampled(ShallowForest(trees=300, max_depth=10, min_leaf_rows=10)),
    DecisionThreshold(0.2),
    top_features=15,
)

BALANCED = Preset(balanced_features, Forest(trees=500, sample="balanced"))

SUBSAMPLE_WEIGHTED = replace(
    BALANCED, classifier=Forest(trees=600, class_weight="per_tree")
)

PRESETS = {
    "balanced": BALANCED,
    "smote": SMOTE,
    "basic": BASIC,
    "decision-tree": DECISION_TREE,
    "subsample-weighted": SUBSAMPLE_WEIGHTED,
}
