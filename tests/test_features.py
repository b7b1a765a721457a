"""Tests comparing the feature tables with hand-computed values."""

import math

import pytest
from pytest import approx

from ledgerhound.operators.features import (
    BEHAVIOUR_FEATURES,
    balanced_features,
    basic_features,
    clean_features,
    smote_features,
)
from ledgerhound.operators.split import (
    feature_vector,
    snapshot_accounts,
    split_accounts,
)
from ledgerhound.rules import LedgerRules
from ledgerhound.sources.tables import ALERTS, LEDGER, WATCHLIST, Inputs, read_inputs
from ledgerhound.workspace import materialize
from tests.support import (
    make_arrow_table,
    collect_by_account,
    data_folder,
    make_transfer,
)

# Treating the unparseable amount as 0 gives a mean of 200, so large is above 400 and small is below 20.
ROWS = [
    ("A", "01", "B", "01", "N", "100", "1", "65959", "TWD", "01"),
    ("A", "01", "B", "01", "N", "400", "5", "70000", "TWD", "02"),
    ("A", "01", "C", "02", "N", "200", "6", "215959", "USD", "01"),
    ("A", "01", "D", "01", "N", "50", "7", "220000", "TWD", None),
    ("A", "01", "E", "02", None, "50", "12", "120000", None, "kiosk"),
    ("B", "01", "A", "01", "N", "970", "2", "93000", "TWD", "01"),
    ("B", "01", "B", "01", "Y", "10", "2.9", "100000", "TWD", "01"),
    ("F", "02", "A", "01", "N", "20", "-1", "12:30:00", "TWD", "02"),
    ("G", "01", "D", "02", "N", "abc", "x", "130000", "TWD", "01"),
    (None, None, "H", "zz", "N", "200", "4", "140000", "TWD", "01"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    tables = {
        LEDGER: ROWS,
        ALERTS: [(acct, "1") for acct in "ABFY"],
        WATCHLIST: list(enumerate("ZAC")),
    }
    return Inputs(
        *(
            spark.createDataFrame(make_arrow_table(name, rows))
            for name, rows in tables.items()
        )
    )


@pytest.fixture(scope="module")
def balanced(inputs):
    return materialize(balanced_features(inputs))


def test_computes_all_features_for_active_account(balanced):
    expected = [
        *(800, 160, 147.478812, 400, 50, 5, 4),
        *(990, 495, 671.751442, 970, 20, 2, 2),
        *(2, 1, 3, 1, 0, 0, 2, 1, 2, 0, 3, 2),
        *(1, 12, -1, 2, 0.9375, 1, 0, 1, 0, 0),
        *(800 / 991, 5 / 3, 160, 11, 5 / 12, 2 / 6, 2 / 6, 0),
    ]
    row = collect_by_account(balanced)["A"]
    assert [row[name] for name in BEHAVIOUR_FEATURES] == approx(expected)


def test_balanced_features_handle_edge_cases(balanced):
    rows = collect_by_account(balanced)
    assert {
        acct: row.acct_type for acct, row in rows.items() if row.acct_type != "01"
    } == {
        "C": "02",
        "E": "02",
        "F": "02",
        "H": "99",
    }
    assert (
        rows["F"].send_recv_ratio,
        rows["F"].send_recv_count_ratio,
        rows["F"].small_send_count,
    ) == (0, 0, 0)
    assert (
        rows["G"].send_count,
        rows["G"].small_send_count,
        rows["G"].top3_send_concentration,
    ) == (1, 1, 0)
    assert (
        rows["H"].recv_count,
        rows["H"].unique_send_accts,
        rows["H"].top3_recv_concentration,
    ) == (1, 0, 0)
    assert not any(rows[acct][name] for acct in "YZ" for name in BEHAVIOUR_FEATURES)


def test_smote_features_skip_invalid_amounts_and_fill_nulls_before_ratios(inputs):
    rows = collect_by_account(smote_features(inputs))
    assert sorted(rows) == list("ABCDEFGH")
    send_only = rows["F"]
    assert (
        send_only.send_recv_ratio,
        send_only.send_recv_count_ratio,
        send_only.txn_frequency,
    ) == (20, 1, 0.5)
    assert (
        rows["G"].send_count,
        rows["G"].small_send_count,
        rows["G"].cross_bank_ratio,
    ) == (0, 0, 1)
    assert rows["C"].txn_span == 1


def test_basic_features_match_expected_values(inputs):
    assert tuple(collect_by_account(basic_features(inputs))["D"]) == (
        "D",
        0,
        0,
        0,
        50,
        50,
        50,
        0,
        50,
        "01",
    )


def test_features_use_custom_rules(inputs):
    rules = LedgerRules(
        home_currency="USD",
        last_night_hour=7,
        large_multiple=1.5,
        channel_codes=("kiosk",),
    )
    row = collect_by_account(balanced_features(inputs, rules))["A"]
    assert (row.foreign_send_count, row.night_send_count, row.large_send_count) == (
        4,
        3,
        1,
    )
    assert row.channel_diversity_send == 3


def test_times_with_colons_option_avoids_false_night_counts(inputs):
    assert (
        collect_by_account(
            balanced_features(inputs, LedgerRules(times_with_colons=True))
        )["F"].night_send_count
        == 0
    )


def test_labels_only_home_bank_accounts_not_on_watchlist(inputs, balanced):
    rows = collect_by_account(split_accounts(balanced, inputs.alerts, inputs.watchlist))
    assert {acct: row.label for acct, row in rows.items() if row.label is not None} == {
        "B": 1,
        "D": 0,
        "G": 0,
        "Y": 1,
    }
    assert {acct for acct, row in rows.items() if row.split == "score"} == set("ACZ")


def test_clean_features_adds_missing_columns_and_zeroes_non_finite_values(spark):
    dirty_df = spark.createDataFrame(
        [("a", math.inf, None)], "acct string, ratio double, count long"
    )
    assert clean_features(dirty_df, ["ratio", "count", "absent"]).collect() == [
        ("a", 0.0, 0, 0.0)
    ]
    assert dirty_df.select(feature_vector(["ratio", "count"])).first().features == [
        0,
        0,
    ]


def test_features_ignore_row_order_and_partitioning(spark):
    inputs = read_inputs(spark, data_folder("sf0.001"))
    shuffled = inputs._replace(ledger=inputs.ledger.repartition(5, "txn_time"))
    original_df, shuffled_df = (
        balanced_features(tables).drop("std_send_amt", "std_recv_amt")
        for tables in (inputs, shuffled)
    )
    assert collect_by_account(original_df) == collect_by_account(shuffled_df)


def test_snapshot_ignores_transfers_after_cutoff(table):
    alerts_df = table([("A", "13"), ("B", "12"), ("D", "43"), ("G", None)], ALERTS)
    excluded_rows = [
        make_transfer("A", "new", "1e9", day="13"),
        make_transfer("A", "B", day="?"),
    ]
    before, after = (
        collect_by_account(snapshot_accounts(table(rows), alerts_df, [12]))
        for rows in (ROWS, ROWS + excluded_rows)
    )
    assert before == after
    assert {acct: row.label for acct, row in before.items()} == {"A": 1, "D": 0}


@pytest.mark.parametrize("with_colons, night_sends", [(False, 1), (True, 0)])
def test_snapshots_parse_times_using_configured_rules(table, with_colons, night_sends):
    ledger_df = table([make_transfer("a", None, time="09:30:00")])
    rules = LedgerRules(times_with_colons=with_colons)
    snapshot = snapshot_accounts(
        ledger_df, table([], ALERTS), [30], rules=rules
    ).first()
    assert (
        snapshot.features[BEHAVIOUR_FEATURES.index("night_send_count")] == night_sends
    )
