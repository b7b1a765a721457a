"""Tests that snapshots shuffle the ledger once for all cutoffs and distribute hub transfers across tasks."""

import hashlib
import random

import pytest

from ledgerhound.operators.split import snapshot_accounts
from ledgerhound.queries.training import (
    POINT_IN_TIME_TRAINING_SET_SQL,
    point_in_time_training_set,
)
from ledgerhound.sources.tables import read_inputs
from tests.support import (
    assert_matches_sql,
    measure_shuffle_bytes,
    make_transfer,
    write_tables,
)

# Synthetic account IDs: SHA-256 digests of small integers.
IDS = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(2_000)]


def measure_snapshot_shuffle_bytes(spark, folder: str, cutoff_days) -> int:
    ledger_df, alerts_df, _ = read_inputs(spark, folder)
    return measure_shuffle_bytes(
        spark, lambda: snapshot_accounts(ledger_df, alerts_df, cutoff_days).toArrow()
    )


def test_earlier_cutoffs_add_negligible_shuffle_bytes(
    spark, tmp_path, without_broadcast
):
    rng = random.Random(1)
    ledger = [
        make_transfer(*rng.sample(IDS, 2), str(rng.randrange(999)), str(i % 90))
        for i in range(3_000)
    ]
    folder = write_tables(
        tmp_path, acct_transaction=ledger, acct_alert=[(IDS[0], "70")]
    )
    assert measure_snapshot_shuffle_bytes(
        spark, folder, range(10, 91, 10)
    ) < 1.05 * measure_snapshot_shuffle_bytes(spark, folder, [90])


def test_hub_transfers_are_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    ledger = [
        make_transfer(*rng.sample(IDS[:2], 2), str(rng.random()), str(i % 90))
        for i in range(10_000)
    ]
    folder = write_tables(tmp_path, acct_transaction=ledger)
    unaggregated_bytes = measure_snapshot_shuffle_bytes(spark, folder, [30, 90])
    monkeypatch.setattr("ledgerhound.operators.history._HUB_LEGS", 1_000)
    assert (
        measure_snapshot_shuffle_bytes(spark, folder, [30, 90])
        < 0.1 * unaggregated_bytes
    )


@pytest.mark.parametrize("hub_legs", [100, 10_000], ids=["with hubs", "without hubs"])
def test_snapshot_features_are_point_in_time_correct(
    spark, tmp_path, monkeypatch, hub_legs
):
    rng = random.Random(3)
    accounts = [IDS[0], "hub"] * 20 + [*IDS[1:30], "a", "A", "a ", "", None, None]
    # The unparseable values are synthetic.
    choices = {
        "txn_amt": ["0.1", "0.125", "-40", "40", "900", "70000", "abc", None],
        "txn_date": ["-1", "5", "30", "30.9", "31", "60", "61", "90", "91", "?", None],
        "txn_time": ["120000", "230000", None],
        "from_acct_type": ["01", "02", None],
        "to_acct_type": ["01", "02", "zz"],
        "is_self_txn": ["Y", "N", None],
        "currency_type": ["TWD", "USD", None],
        "channel_type": ["01", "02", "kiosk", "", None],
    }
    ledger = [
        make_transfer(
            *rng.choices(accounts, k=2),
            **{name: rng.choice(values) for name, values in choices.items()},
        )
        for _ in range(600)
    ]
    alerts = [
        ("hub", "70"),
        ("hub", "95"),
        (IDS[1], "30"),
        (IDS[2], None),
        (IDS[3], "120"),
        (None, "1"),
    ]
    folder = write_tables(
        tmp_path, acct_transaction=ledger + ledger[:50], acct_alert=alerts
    )
    monkeypatch.setattr("ledgerhound.operators.history._HUB_LEGS", hub_legs)
    assert_matches_sql(
        point_in_time_training_set(spark, folder),
        POINT_IN_TIME_TRAINING_SET_SQL,
        folder,
    )
