"""Tests for per-feature class separation metrics."""

import numpy as np
from pytest import approx

from ledgerhound.operators.diagnostics import measure_class_separation
from ledgerhound.workspace import materialize
from tests.support import auc, measure_rows_read, make_training_df


def test_class_separation_matches_pairwise_reference(spark, uncoalesced):
    rng = np.random.default_rng(2)
    heavy_tailed = rng.standard_cauchy(600) * 1e4
    almost_tied = rng.integers(-2, 3, 600) + rng.uniform(-1e-6, 1e-6, 600)
    features = np.column_stack(
        [heavy_tailed, almost_tied, 1e9 + rng.random(600), np.zeros(600)]
    )
    labels = rng.integers(0, 2, 600)
    result_df = measure_class_separation(
        make_training_df(spark, labels, features), "abcd"
    )
    assert list(map(tuple, sorted(result_df.collect()))) == [
        (
            name,
            approx(values[labels == 1].mean()),
            approx(values[labels == 0].mean()),
            approx(auc(labels, values.round(6))),
        )
        for name, values in zip("abcd", features.T)
    ]


def test_class_separation_does_not_reread_all_distinct_values(spark):
    rng = np.random.default_rng(3)
    accounts_df = materialize(
        make_training_df(
            spark, rng.integers(0, 2, 10_000), rng.lognormal(7, 1, (10_000, 2))
        )
    )
    assert (
        10_000
        <= measure_rows_read(
            spark, lambda: measure_class_separation(accounts_df, "ab").collect()
        )
        < 15_000
    )


def test_null_and_special_float_values_rank_in_sort_order(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [None, nan, -0.0]),
        (1, [None, nan, -0.0]),
        (0, [-inf, inf, 0.0]),
        (None, [1.0, 1.0, inf]),
    ]
    labelled_df = spark.createDataFrame(
        [*rows, (0, None), (1, [])], "label int, features array<double>"
    )
    assert list(
        map(tuple, sorted(measure_class_separation(labelled_df, "abcd").collect()))
    ) == [
        ("a", None, -inf, 0.0),
        ("b", approx(nan, nan_ok=True), inf, 1.0),
        ("c", 0.0, 0.0, 0.5),
        ("d", None, None, None),
    ]
