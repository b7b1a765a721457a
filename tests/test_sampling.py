from collections import Counter, defaultdict
from itertools import pairwise
from statistics import mean, pvariance

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from ledgerhound.operators.sampling import (
    assign_folds,
    assign_holdout,
    compute_holdout_quotas,
    undersample,
    add_class_weights,
)
from ledgerhound.operators.split import ClassCounts
from ledgerhound.queries.training import (
    CLASS_WEIGHTS_SQL,
    balanced_undersample,
    stratified_holdout,
)
from tests.support import sql_rows, make_training_df


@settings(database=None)
@given(st.integers(0, 10**13), st.integers(1, 10**13))
def test_holdout_quotas_use_largest_remainder_method(negatives, positives):
    total = negatives + positives
    holdout_size = (total + 4) // 5
    quotas = [holdout_size * size // total for size in (negatives, positives)]
    quotas[
        holdout_size * positives % total >= holdout_size * negatives % total
    ] += holdout_size - sum(quotas)
    assert list(compute_holdout_quotas(ClassCounts(negatives, positives))) == quotas


def test_holdout_quota_tie_break_favors_positive_class():
    assert compute_holdout_quotas(ClassCounts(2, 2)) == (0, 1)


def test_holdout_is_exact_and_deterministic(spark):
    training_df = make_training_df(spark, [1] * 10 + [0] * 90)
    first, second = (
        sorted(assign_holdout(df).collect())
        for df in (training_df, training_df.repartition(3))
    )
    assert first == second
    assert Counter((row.label, row.class_quota) for row in first if row.held_out) == {
        (0, 18): 18,
        (1, 2): 2,
    }


def test_folds_are_stratified_by_class(spark):
    sizes = Counter(
        (row.label, row.fold)
        for row in assign_folds(make_training_df(spark, [1] * 7 + [0] * 50)).collect()
    )
    assert [sizes[label, fold] for label in (0, 1) for fold in range(1, 6)] == [
        10
    ] * 5 + [2, 2, 1, 1, 1]


@pytest.mark.parametrize(
    "labels, weights", [([1] * 3 + [0] * 5, {1: 4 / 3, 0: 0.8}), ([0] * 4, {0: 1.0})]
)
def test_class_weights(spark, labels, weights):
    assert {
        row.label: row.weight
        for row in add_class_weights(make_training_df(spark, labels)).collect()
    } == weights


@pytest.mark.parametrize("negatives, positives", [(103, 10), (10, 47), (7, 7)])
def test_undersampled_bags_are_balanced_uniform_and_independent(
    spark, negatives, positives
):
    labels = [0] * negatives + [1] * positives
    n_bags = 400
    n_minority, n_majority = sorted((negatives, positives))
    rows = undersample(make_training_df(spark, labels), n_bags).collect()
    slots = [
        (bag, label, slot)
        for bag in range(1, n_bags + 1)
        for label in (0, 1)
        for slot in range(1, n_minority + 1)
    ]
    assert sorted(row[:3] for row in rows) == slots
    assert len({(row.bag, row.acct) for row in rows}) == len(rows)
    assert all(labels[int(row.acct)] == row.label for row in rows)

    samples = defaultdict(set)
    for row in rows:
        if row.label == (positives > negatives):
            samples[row.bag].add(row.acct)
    rate = n_minority / n_majority
    sample_counts = Counter(acct for bag in samples.values() for acct in bag)
    assert len(sample_counts) == n_majority
    assert pvariance(sample_counts.values()) == approx(
        n_bags * rate * (1 - rate), rel=0.5
    )
    assert mean(
        len(a & b) for a, b in pairwise(map(samples.get, sorted(samples)))
    ) == approx(n_minority * rate, rel=0.2)


def test_undersample_returns_no_rows_without_positives(spark):
    assert undersample(make_training_df(spark, [0] * 5), 3).collect() == []


def test_sampling_queries_use_training_accounts(spark, folders):
    training_accounts = {
        (acct, label)
        for acct, label, _ in sql_rows(CLASS_WEIGHTS_SQL, folders["awkward"])
    }
    for query in (stratified_holdout, balanced_undersample):
        assert {
            (row.acct, row.label) for row in query(spark, folders["awkward"]).collect()
        } == training_accounts
