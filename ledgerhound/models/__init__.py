"""Classifiers. Each fits on a DataFrame of ``acct``, ``label`` and ``features`` and returns a model."""

from typing import Protocol

from pyspark.sql import DataFrame


class Model(Protocol):
    """A fitted classifier."""

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the alert probability. ``acct`` must be unique."""


class Classifier(Protocol):
    """Interface for classifiers trained by the prediction and validation jobs."""

    def fit(self, train_df: DataFrame) -> Model:
        """Fit on a materialized DataFrame. If there are no positive labels, the model must score every row 0."""
