"""Connected components of the account transfer graph.

Uses iterative graph contraction (Boegeholz et al., "In-database connected component analysis",
2020). Each iteration ranks the accounts randomly and merges each into the lowest-ranked account that
any task can connect it to. The graph shrinks by at least a constant factor, so even a long chain
needs only a logarithmic number of iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.operators.accounts import distinct_accounts, add_membership_flags
from ledgerhound.operators.joins import join_lookup
from ledgerhound.operators.ledger import to_legs
from ledgerhound.workspace import materialize

# Number of Arrow batches of edges that a task processes at a time.
_CHUNK_BATCHES = 64


def connected_components(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's ``component`` (lowest member id), with its size and alerted account count."""
    pairs = pack_ids(ledger.select("from_acct", "to_acct"))
    # Use numeric vertex ids so task memory does not depend on account id length.
    vertices = materialize(
        distinct_accounts(to_legs(pairs)).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    edges = materialize(_to_undirected_edges(pairs.toDF("acct", "peer")))
    for projection in (("peer AS acct", "number AS peer"), ("number", "peer")):
        edges = materialize(
            join_lookup(edges, vertices, "acct").selectExpr(*projection)
        )
    joined = vertices.join(connected_groups(edges, "number"), "number", "left")
    assignments = unpack_ids(
        joined.select("acct", F.coalesce("group", "number").alias("group")), like=ledger
    )
    members = materialize(add_membership_flags(assignments, is_alerted=alerts))
    component_stats = members.groupBy("group").agg(
        F.min("acct").alias("component"),
        F.count("*").alias("component_size"),
        F.count_if("is_alerted").alias("alerted_count"),
    )
    return join_lookup(members, component_stats, "group").drop("group", "is_alerted")


def connected_groups(edges: DataFrame, id_col: str) -> DataFrame:
    """Return each vertex of a two-column edge list as ``id_col``, with its component representative as ``group``."""
    mappings, id_type = [], edges.dtypes[0][1]
    edges = materialize(_to_undirected_edges(edges.toDF("acct", "peer")))
    while not mappings or not edges.isEmpty():
        ranked = edges.withColumns(
            {
                f"{col}_place": F.xxhash64(F.lit(len(mappings)), col)
                for col in ("acct", "peer")
            }
        )
        candidates = ranked.mapInArrow(
            _find_local_components, f"acct {id_type}, place long, group {id_type}"
        )
        representative = F.min(F.struct("place", "group"))["group"]
        mappings.append(
            materialize(candidates.groupBy("acct").agg(representative.alias("group")))
        )
        # Relabel one endpoint, swap the endpoints, then relabel the other.
        for _ in range(2):
            edges = join_lookup(edges, mappings[-1], "acct").selectExpr(
                "peer AS acct", "group AS peer"
            )
        edges = materialize(_to_undirected_edges(edges))
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("group", "final"), "group", "left"
        )
        components = joined.select("acct", F.coalesce("final", "group").alias("group"))
    return components.toDF(id_col, "group")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = "least(acct, peer) AS acct", "greatest(acct, peer) AS peer"
    return edges.filter("acct <> peer").selectExpr(*endpoints).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each account to the lowest-ranked account in its component within each chunk of edges."""
    for chunk in batched(batches, _CHUNK_BATCHES):
        edges = pa.concat_batches(chunk)
        ids = pa.concat_arrays([edges["acct"], edges["peer"]]).dictionary_encode()
        hashes = np.empty(len(ids.dictionary), np.int64)
        hashes[ids.indices] = np.concatenate([edges["acct_place"], edges["peer_place"]])
        order = hashes.argsort()
        ranks = order.argsort()
        roots = order[
            _find_component_roots(ranks[ids.indices].reshape(2, -1), len(order))[ranks]
        ]
        yield pa.record_batch(
            {
                "acct": ids.dictionary,
                "place": hashes[roots],
                "group": ids.dictionary.take(roots),
            }
        )


def _find_component_roots(endpoints: np.ndarray, n_vertices: int) -> np.ndarray:
    """Return the lowest vertex in each vertex's component, using hooking and pointer jumping."""
    roots = np.arange(n_vertices)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots
