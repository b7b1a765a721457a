"""Convert account scores to labels and join them back to the watchlist rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.numbers import null_to_zero
from ledgerhound.operators.joins import join_lookup


@dataclass(frozen=True)
class DecisionThreshold:
    """Decision rule that predicts an alert for scores above the threshold, or equal to it if ``inclusive``."""

    threshold: float
    inclusive: bool = True

    def decide(self) -> Column:
        """Return the 0/1 label for the row's ``score``; null if the score is null."""
        score = F.col("score")
        return (
            score >= self.threshold if self.inclusive else score > self.threshold
        ).cast("int")


DEFAULT_THRESHOLD = DecisionThreshold(0.5, inclusive=False)


def align_with_watchlist(
    watchlist: DataFrame, scores: DataFrame, threshold: DecisionThreshold
) -> DataFrame:
    """Add the account's ``score`` (null if unscored) and a 0/1 ``label`` to each watchlist row."""
    aligned = join_lookup(watchlist, scores.select("acct", "score"), "acct", "left")
    return aligned.select(
        "ord", "acct", "score", null_to_zero(threshold.decide()).alias("label")
    )


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the total, unscored and predicted alert counts, and the alert rate."""
    return predictions.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("score").isNull()).alias("unscored_count"),
        F.count_if(F.col("label") == 1).alias("alert_count"),
        F.avg("label").alias("alert_rate"),
    )
