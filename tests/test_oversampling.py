"""Tests for feature scaling, nearest-neighbour search and SMOTE oversampling."""

import numpy as np
import pytest
from pytest import approx
from ledgerhound.queries import training
from tests.support import data_folder, sql_rows


def brute_force_neighbours(points: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for i, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [j for j in np.argsort(distances.round(9), kind="stable") if j != i][
            :k
        ]
        neighbours += [
            (f"{i:05}", rank, f"{j:05}", approx(distances[j]))
            for rank, j in enumerate(nearest, 1)
        ]
    return neighbours


RNG = np.random.default_rng(5)
POINT_SETS = {
    "a third are copies, some are far out": np.vstack(
        [np.zeros((200, 8)), RNG.standard_cauchy((400, 8))]
    ),
    "a lattice full of ties, far from the origin": RNG.integers(0, 5, (400, 4)) * 0.1
    + 1_000,
    "fewer points than neighbours": RNG.normal(size=(3, 2)),
}


def test_approximate_neighbours_have_high_recall(spark):
    folder = data_folder("sf0.1")
    exact = sql_rows(training.MINORITY_NEIGHBOURS_SQL, folder)
    kth_distance = {acct: distance for acct, rank, _, distance in exact if rank == 5}
    rows = training.approx_minority_neighbours(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact)
    assert (
        np.mean([row.distance <= kth_distance[row.acct] + 1e-9 for row in rows]) >= 0.95
    )


def test_smote_samples_interpolate_between_exact_neighbours(spark, folders):
    folder = folders["generated"]
    scaled = {
        acct: np.array(features)
        for acct, _, features in sql_rows(training.STANDARDIZED_FEATURES_SQL, folder)
    }
    pairs = {
        (acct, neighbour)
        for acct, _, neighbour, _ in sql_rows(training.MINORITY_NEIGHBOURS_SQL, folder)
    }
    imbalance_query = f"SELECT negative_count - positive_count FROM ({training.CLASS_BALANCE_SQL}) WHERE preset = 'smote'"
    rows = sorted(training.smote_oversample(spark, folder).collect())
    assert [row.sample_no for row in rows] == list(
        range(1, sql_rows(imbalance_query, folder)[0][0] + 1)
    )
    for row in rows:
        base, neighbour = scaled[row.base_acct], scaled[row.neighbour_acct]
        assert (
            (row.base_acct, row.neighbour_acct) in pairs
            and 0 <= row.gap < 1
            and row.label == 1
        )
        assert row.features == approx(base + row.gap * (neighbour - base), abs=1e-9)
