"""Shortest-path distances from alerted accounts to downstream accounts."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.accounts import distinct_accounts
from ledgerhound.operators.joins import SkewedRows, join_lookup
from ledgerhound.workspace import materialize

# Rounds per path compression pass; each round doubles the edge lengths along a chain.
_POINTER_JUMPING_ROUNDS = 3
_MAX_LENGTH = 1 << 29


def hops_from_alerts(
    ledger: DataFrame, alerts: DataFrame, shorten_every: int = 10
) -> DataFrame:
    """Return the minimum ``hops`` from an alerted account and the lowest ``source_acct`` at that distance.

    Runs a multi-source search with no depth limit. Each iteration relaxes the outgoing edges of
    accounts whose distance improved. To avoid one iteration per hop on long chains, edges into settled
    accounts are pruned and paths are compressed every ``shorten_every`` iterations.
    """
    edges = ledger.selectExpr(
        "from_acct AS acct", "to_acct AS peer", "1 AS length"
    ).filter("acct <> peer")
    edges = materialize(edges.distinct())
    visited = frontier = materialize(
        distinct_accounts(alerts).selectExpr("acct", "0 AS hops", "acct AS source_acct")
    )
    for n_iterations in count(shorten_every, shorten_every):
        with SkewedRows(edges, "acct") as edges_by_sender:
            for _ in range(shorten_every):
                frontier = materialize(
                    _relax_edges(edges_by_sender.join(frontier), visited)
                )
                if frontier.isEmpty():
                    return _select_shortest_paths(visited)
                visited = visited.union(frontier)
        visited = materialize(_select_shortest_paths(visited))
        settled = visited.filter(F.col("hops") <= n_iterations).selectExpr(
            "acct AS peer"
        )
        edges = materialize(join_lookup(edges, settled, "peer", "left_anti"))
        for _ in range(_POINTER_JUMPING_ROUNDS):
            edges = materialize(_compress_paths(edges, visited))


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(F.struct("hops", "source_acct")).alias("best")
    return paths.groupBy("acct").agg(shortest).select("acct", "best.*")


def _relax_edges(frontier_edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Return payees reached for the first time, by a shorter path, or at equal distance from a lower source id."""
    paths = _select_shortest_paths(
        frontier_edges.selectExpr(
            "peer AS acct", "hops + length AS hops", "source_acct"
        )
    )
    is_not_improved = F.expr(
        "acct = known_acct AND struct(known_hops, known_source) <= struct(hops, source_acct)"
    )
    return paths.join(
        visited.toDF("known_acct", "known_hops", "known_source"),
        is_not_improved,
        "left_anti",
    )


def _compress_paths(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Move the outgoing edges of each unvisited account with a single payer to that payer, preserving distances."""
    payers = edges.groupBy("peer").agg(
        F.count("*").alias("payers"), F.min("acct").alias("payer"), F.min("length")
    )
    parents = (
        payers.filter("payers = 1")
        .drop("payers")
        .toDF("acct", "payer", "before")
        .join(visited, "acct", "left_anti")
    )
    rewired = join_lookup(edges, parents, "acct", "left")
    rewired = rewired.selectExpr(
        "coalesce(payer, acct) AS acct",
        "peer",
        "length + coalesce(before, 0) AS length",
    )
    # Cap edge lengths, which would otherwise double indefinitely in a cycle with no incoming edges.
    return rewired.filter(f"acct <> peer AND length < {_MAX_LENGTH}")
