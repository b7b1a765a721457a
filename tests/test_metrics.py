import pytest
from ledgerhound.operators.predictions import (
    DEFAULT_THRESHOLD,
    align_with_watchlist,
    summarize_predictions,
)
from ledgerhound.sources.tables import WATCHLIST


@pytest.fixture
def scored(spark):
    rows = (
        "(1, .9D), (1, .6D), (0, .55D), (1, .4D), (0, .2D), (0, .2D), (0, .1D), (0, 0D)"
    )
    return spark.sql(f"VALUES {rows}").toDF("label", "score")


def test_every_watchlist_row_gets_a_label(spark, table):
    watchlist_df = table(enumerate(["Z", "A", "A", None, "C"]), WATCHLIST)
    scores_df = spark.sql("VALUES ('A', .7D), ('C', .5D), ('unwatched', 1D)").toDF(
        "acct", "score"
    )
    aligned_df = align_with_watchlist(watchlist_df, scores_df, DEFAULT_THRESHOLD)
    assert [row.label for row in sorted(aligned_df.collect())] == [0, 1, 1, 0, 0]
    assert summarize_predictions(aligned_df).collect() == [(5, 2, 2, 0.4)]
