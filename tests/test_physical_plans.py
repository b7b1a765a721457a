"""Properties of the physical plans that the jobs rely on to scale."""

import re

import pytest

from ledgerhound.operators.features import balanced_features, basic_features
from ledgerhound.queries import activity, counterparties
from ledgerhound.sources.tables import read_inputs
from tests.support import get_executed_plan


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[+:]- Exchange ", plan))


def test_basic_features_use_one_scan_and_one_shuffle(spark, folders):
    plan = get_executed_plan(basic_features(read_inputs(spark, folders["generated"])))
    assert scanned_columns(plan) == [
        {"from_acct", "from_acct_type", "to_acct", "to_acct_type", "txn_amt"}
    ]
    assert count_shuffles(plan) == 1


def test_balanced_features_avoid_python_udfs_and_expensive_operators(
    spark, folders, without_broadcast
):
    plan = get_executed_plan(
        balanced_features(read_inputs(spark, folders["generated"]))
    )
    assert not re.search(
        "Python|InArrow|Expand|ObjectHashAggregate|NestedLoop|Cartesian|Broadcast", plan
    )
    assert "ReusedExchange" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query, columns",
    [
        (activity.send_amount_stats, {"from_acct", "txn_amt"}),
        (
            activity.night_weekend_counts,
            {"from_acct", "to_acct", "txn_date", "txn_time"},
        ),
        (counterparties.top_counterparties, {"from_acct", "to_acct", "txn_amt"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, folders, query, columns):
    assert scanned_columns(get_executed_plan(query(spark, folders["generated"]))) == [
        columns
    ]
