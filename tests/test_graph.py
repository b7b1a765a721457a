"""Tests comparing the graph jobs with single-process reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pytest import approx

from ledgerhound.graph.components import connected_components, connected_groups
from ledgerhound.graph.distance import hops_from_alerts
from ledgerhound.graph.risk import propagate_risk
from ledgerhound.queries import network
from ledgerhound.sources.tables import read_inputs
from tests.support import collect_by_account, sql_rows, make_transfer, write_tables

CHAIN = [f"chain-{i}" for i in random.Random(2).sample(range(300), 300)]
EDGES = [
    *pairwise(["é", *CHAIN]),
    *pairwise(["a", *(f"rival-{i}" for i in range(14)), CHAIN[14]]),
    *(("hub", f"spoke-{i}") for i in range(150)),
    *(
        (f"{a}{step}", f"{b}{step + 1}")
        for step in range(6)
        for a in ("left", "right")
        for b in ("left", "right")
    ),
    *(
        ("a", "left0"),
        ("left6", "detour-9"),
        *pairwise(["a", *(f"detour-{i}" for i in range(14))]),
    ),
    *[("～", "hub")] * 3,
    *(
        ("～", "a"),
        ("\U0001f600", "hub"),
        ("spoke-1", "～"),
        ("upstream", "é"),
        ("a", "a"),
        ("ring-1", "ring-2"),
    ),
    *(
        ("ring-2", "ring-1"),
        ("alone", "alone"),
        ("orphan", None),
        (None, "hub"),
        (None, None),
        ("", "ring-1"),
    ),
]
ALERTED = ["a", "a", "é", "～", "\U0001f600", "orphan", "no-transfers", None]


@pytest.fixture(scope="module")
def tangle(tmp_path_factory):
    """Write a graph with a long chain, a hub, cycles and equidistant sources, and return its folder."""
    ledger = [make_transfer(*edge) for edge in EDGES]
    alerts = [(acct, None) for acct in ALERTED]
    return write_tables(
        tmp_path_factory.mktemp("graph"), acct_transaction=ledger, acct_alert=alerts
    )


def read_graph(folder: str) -> tuple[set, list, set]:
    rows = sql_rows("SELECT from_acct, to_acct FROM acct_transaction", folder)
    edges = [
        (sender, payee)
        for sender, payee in rows
        if None not in (sender, payee) and sender != payee
    ]
    alerted = {acct for acct, _ in sql_rows("FROM acct_alert", folder)}
    return {acct for row in rows for acct in row} - {None}, edges, alerted - {None}


def reference_distances(folder: str) -> list[tuple]:
    _, edges, alerted = read_graph(folder)
    best = {acct: (0, acct) for acct in alerted}
    previous = None
    while best != previous:
        previous = dict(best)
        for sender, payee in edges:
            if sender in best:
                candidate = (best[sender][0] + 1, best[sender][1])
                best[payee] = min(best.get(payee, candidate), candidate)
    return sorted((acct, *hops_and_source) for acct, hops_and_source in best.items())


def reference_components(folder: str) -> list[tuple]:
    accounts, edges, alerted = read_graph(folder)
    components = {acct: {acct} for acct in accounts}
    for sender, payee in edges:
        merged = components[sender] | components[payee]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (acct, min(members), len(members), len(members & alerted))
        for acct, members in components.items()
    )


def reference_risk(folder: str, steps: int) -> dict:
    accounts, edges, alerted = read_graph(folder)
    sources = accounts & alerted
    out_degree = Counter(sender for sender, _ in edges)
    risk = {acct: (acct in sources) / len(sources) for acct in accounts}
    for _ in range(steps):
        restart_mass = sum(
            score * (0.15 if out_degree[acct] else 1) for acct, score in risk.items()
        )
        next_risk = {
            acct: (acct in sources) * restart_mass / len(sources) for acct in accounts
        }
        for sender, payee in edges:
            next_risk[payee] += 0.85 * risk[sender] / out_degree[sender]
        risk = next_risk
    return risk


def test_distances_match_reference(spark, tangle):
    assert sorted(
        network.alert_hop_distance(spark, tangle).collect()
    ) == reference_distances(tangle)


def test_chain_shortcuts_preserve_shortest_paths(spark, tangle):
    ledger_df, alerts_df, _ = read_inputs(spark, tangle)
    assert sorted(
        hops_from_alerts(ledger_df, alerts_df, shorten_every=2).collect()
    ) == reference_distances(tangle)


def test_distances_match_reference_with_salted_joins(spark, folders, without_broadcast):
    ledger_df, alerts_df, _ = read_inputs(spark, folders["generated"])
    result_df = hops_from_alerts(ledger_df, alerts_df, shorten_every=3)
    assert sorted(result_df.collect()) == reference_distances(folders["generated"])


def test_components_match_reference(spark, tangle):
    assert sorted(
        network.transfer_components(spark, tangle).collect()
    ) == reference_components(tangle)


def test_components_match_reference_with_edges_across_partitions(
    spark, tangle, without_broadcast, uncoalesced
):
    ledger_df, alerts_df, _ = read_inputs(spark, tangle)
    assert sorted(
        connected_components(ledger_df, alerts_df).collect()
    ) == reference_components(tangle)


def test_components_use_integer_vertex_ids_for_long_account_ids(table, monkeypatch):
    edge_dtypes = []

    def spy_connected_groups(edges_df, name):
        edge_dtypes.extend(dtype for _, dtype in edges_df.dtypes)
        return connected_groups(edges_df, name)

    monkeypatch.setattr(
        "ledgerhound.graph.components.connected_groups", spy_connected_groups
    )
    payee, sender = "x" * 500, "y" * 500
    result_df = connected_components(
        table([make_transfer(sender, payee)]), table([(sender, "1")], "acct_alert")
    )
    assert sorted(result_df.collect()) == [(payee, payee, 2, 1), (sender, payee, 2, 1)]
    assert edge_dtypes == ["bigint", "bigint"]


def test_risk_matches_reference(spark, tangle):
    risk = dict(network.alert_risk_propagation(spark, tangle).collect())
    assert risk == approx(reference_risk(tangle, 20), rel=1e-9, abs=1e-15)
    assert sum(risk.values()) == approx(1)


def test_risk_matches_reference_with_salted_joins(spark, tangle, without_broadcast):
    ledger_df, alerts_df, _ = read_inputs(spark, tangle)
    assert dict(propagate_risk(ledger_df, alerts_df, steps=3).collect()) == approx(
        reference_risk(tangle, 3), rel=1e-9, abs=1e-15
    )


def test_risk_is_zero_when_graph_has_no_alerted_accounts(spark, tangle):
    ledger_df, alerts_df, _ = read_inputs(spark, tangle)
    rows = collect_by_account(
        propagate_risk(ledger_df, alerts_df.filter("acct = 'no-transfers'"), steps=1)
    )
    assert {acct: row.risk for acct, row in rows.items()} == dict.fromkeys(
        read_graph(tangle)[0], 0
    )
