"""Propagate risk from alerted accounts along their transfers using personalised PageRank.

Risk that is not propagated teleports back to the alerted accounts. To avoid a global sum in each
iteration, it is routed through an extra pool vertex that holds the next iteration's teleport mass.
Each iteration is then a single join and aggregation over numeric ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.functions.numbers import null_to_zero
from ledgerhound.functions.sides import SEND, when_side
from ledgerhound.operators.accounts import add_membership_flags
from ledgerhound.operators.counterparties import PAIR_KEYS
from ledgerhound.operators.joins import SkewedRows, join_lookup, union_all
from ledgerhound.operators.ledger import to_legs
from ledgerhound.workspace import materialize

_POOL_VERTEX_ID = -1
_STEPS_PER_PLAN = 7


def propagate_risk(
    ledger: DataFrame, alerts: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ledger account's ``risk`` after ``steps`` iterations.

    Alerted accounts start with equal risk. In each iteration, every account sends the fraction
    ``damping`` of its risk to its payees, weighted by transfer count, and the rest teleports back to
    the alerted accounts. Scores sum to 1 unless no ledger account is alerted.
    """
    pairs = materialize(
        pack_ids(ledger).groupBy(*PAIR_KEYS).agg(F.count("*").alias("transfers"))
    )
    outgoing = when_side(
        SEND, F.when(F.col("peer") != F.col("acct"), F.col("transfers"))
    )
    accounts = materialize(
        add_membership_flags(
            to_legs(pairs).groupBy("acct").agg(F.sum(outgoing).alias("sent")),
            is_alerted=pack_ids(alerts),
        )
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn("returns", F.when(F.col("sent") > 0, 1 - damping).otherwise(1.0))
    )
    ranks = ledger.sparkSession.range(
        _POOL_VERTEX_ID, _POOL_VERTEX_ID + 1, numPartitions=1
    ).withColumn("risk", F.lit(1.0))
    with SkewedRows(_build_transition_weights(pairs, accounts, damping), "id") as edges:
        # The first iteration only distributes the pool's initial mass to the alerted accounts.
        for step in range(1, steps + 2):
            contributions = edges.join(ranks, no_larger_than=accounts)
            ranks = contributions.groupBy(F.col("target").alias("id")).agg(
                F.expr("sum(risk * share) AS risk")
            )
            if step % _STEPS_PER_PLAN == 0 or step > steps:
                ranks = materialize(ranks)
    return unpack_ids(
        accounts.join(ranks, "id", "left").select(
            "acct", null_to_zero("risk").alias("risk")
        ),
        like=ledger,
    )


def _build_transition_weights(
    pairs: DataFrame, accounts: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of risk moving from ``id`` to ``target`` per iteration, including the pool vertex."""
    senders = accounts.selectExpr("acct AS from_acct", "id", "sent")
    targets = accounts.selectExpr(
        "acct AS to_acct", "id AS target", "returns", "is_alerted"
    )
    payments = join_lookup(
        join_lookup(pairs.filter("from_acct <> to_acct"), senders, "from_acct"),
        targets,
        "to_acct",
    )
    sources = targets.filter("is_alerted")
    payment_edges = payments.withColumn(
        "share", damping * F.col("transfers") / F.col("sent")
    )
    teleport_edges = sources.withColumns(
        {"id": F.lit(_POOL_VERTEX_ID), "share": F.lit(1 / max(sources.count(), 1))}
    )
    edges = union_all([payment_edges, teleport_edges])
    # Each edge also credits the pool with the mass that its target will teleport in the next iteration.
    weights = edges.selectExpr(
        "id",
        f"stack(2, target, share, {_POOL_VERTEX_ID}L, share * returns) AS (target, share)",
    )
    return materialize(
        weights.groupBy("id", "target").agg(F.sum("share").alias("share"))
    )
