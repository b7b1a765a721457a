"""Tests that long account IDs are packed for shuffles and storage, and unpacked losslessly."""

import hashlib
import random
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.graph.risk import propagate_risk
from ledgerhound.operators.features import LedgerSummary, build_behaviour_features
from ledgerhound.operators.ledger import (
    parse_transfers,
    to_legs,
    parse_and_fill_transfers,
)
from ledgerhound.operators.split import snapshot_accounts
from ledgerhound.operators.timeline import count_pass_through
from ledgerhound.plans.presets import BALANCED
from ledgerhound.plans.training import prepare_accounts
from ledgerhound.sources.csv_files import read_csv
from ledgerhound.sources.tables import read_inputs, read_table
from tests.support import (
    assert_same_table,
    get_executed_plan,
    measure_shuffle_bytes,
    make_transfer,
    write_csv,
    write_tables,
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    # Synthetic account IDs: SHA-512 digests of small integers.
    ids = [hashlib.sha512(str(i).encode()).hexdigest() for i in range(3_000)]
    rng = random.Random(1)
    ledger = [
        make_transfer(*rng.sample(ids, 2), str(rng.randrange(999)), str(i % 90))
        for i in range(3_000)
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("digests"),
        acct_transaction=ledger,
        acct_alert=[(ids[0], "70")],
    )
    return read_inputs(spark, folder)


def test_packed_ids_stay_distinct_and_round_trip(spark):
    ids = [
        "ab",
        "AB",
        "ab ",
        "ab\n",
        "abc",
        "0abc",
        "6162",
        "00",
        "0000",
        "",
        "\x00",
        "\x01",
        "é",
        "１２",
        None,
    ]
    packed_df = pack_ids(
        spark.createDataFrame([(acct,) for acct in ids], "acct string")
    )
    assert packed_df.distinct().count() == len(ids)
    assert [row.acct for row in unpack_ids(pack_ids(packed_df)).collect()] == ids


def test_packed_ids_reduce_feature_shuffle_bytes(spark, inputs):
    transfers_df = parse_and_fill_transfers(inputs.ledger)
    tables = []
    unpacked_bytes = measure_shuffle_bytes(
        spark,
        lambda: tables.append(LedgerSummary.of(transfers_df).features().toArrow()),
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: tables.append(build_behaviour_features(transfers_df).toArrow()),
        )
        < 0.8 * unpacked_bytes
    )
    assert_same_table(*tables)


def test_parsed_csv_is_stored_with_zstd_compression(spark, tmp_path):
    (parquet_path,) = read_csv(
        spark, write_csv(tmp_path / "ids.csv", [["acct"], ["ab"]]), ["acct"]
    ).inputFiles()
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


def test_snapshot_alert_join_does_not_reshuffle_features(inputs, without_broadcast):
    plan = get_executed_plan(
        snapshot_accounts(inputs.ledger, inputs.alerts, (60,))
    ).partition("== Initial Plan ==")[0]
    final_join_subplan = plan.partition("SortMergeJoin")[2]
    assert "unhex(from_acct" in final_join_subplan and not re.search(
        r"\bhex\(", final_join_subplan
    )


def test_pass_through_shuffles_less_than_repartitioning_legs(spark, inputs):
    legs_df = to_legs(inputs.ledger).select("acct", "txn_date", "txn_amt")
    repartition_bytes = measure_shuffle_bytes(
        spark, legs_df.repartition("acct", "txn_date").collect
    )
    assert (
        measure_shuffle_bytes(
            spark, count_pass_through(parse_transfers(inputs.ledger)).collect
        )
        < repartition_bytes
    )


def test_packed_ids_reduce_risk_propagation_shuffle_bytes(spark, inputs, monkeypatch):
    def measure_risk_shuffle_bytes() -> int:
        return measure_shuffle_bytes(
            spark,
            lambda: propagate_risk(inputs.ledger, inputs.alerts, steps=1).collect(),
        )

    packed_bytes = measure_risk_shuffle_bytes()
    monkeypatch.setattr("ledgerhound.graph.risk.pack_ids", lambda df: df)
    assert packed_bytes < 0.8 * measure_risk_shuffle_bytes()


def test_packed_ids_reduce_account_preparation_shuffle_without_changing_results(
    spark, inputs, without_broadcast
):
    custom_preset = replace(BALANCED, features=lambda tables: BALANCED.features(tables))
    results = []
    unpacked_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(prepare_accounts(inputs, custom_preset))
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(prepare_accounts(inputs, BALANCED))
        )
        < 0.9 * unpacked_bytes
    )
    assert_same_table(*(result.accounts.toArrow() for result in results))
