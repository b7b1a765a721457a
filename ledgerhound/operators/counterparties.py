"""Counterparty metrics: pair totals, degrees, top counterparties and concentration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.money import money_sum
from ledgerhound.functions.numbers import null_to_zero
from ledgerhound.functions.sides import OPPOSITE_SIDE, SIDES, when_side
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.ledger import to_legs

PAIR_KEYS = ("from_acct", "to_acct")


def drop_null_accounts(transfers: DataFrame) -> DataFrame:
    """Drop transfers with a null sender or receiver."""
    return transfers.filter("from_acct IS NOT NULL AND to_acct IS NOT NULL")


def aggregate_pairs(transfers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``txn_count`` and ``total_amt`` for each directed pair, including pairs with a null ID."""
    return transfers.groupBy(*by, *PAIR_KEYS).agg(
        F.count("*").alias("txn_count"),
        null_to_zero(money_sum(F.col("txn_amt"))).alias("total_amt"),
    )


def degree_aggregates(count_col: str = "peer") -> list[Column]:
    """Return out-degree and in-degree aggregates. ``count_col`` must be non-null on one leg per pair and side."""
    return [
        F.count(when_side(side, count_col)).alias(f"unique_{OPPOSITE_SIDE[side]}_accts")
        for side in SIDES
    ]


def concentration_ratios(top_n: int) -> list[Column]:
    """Return, per side, the ``top_amt`` of the ``top_n`` largest pairs as a share of all pairs' ``total_amt``."""
    shares = []
    for side in SIDES:
        total = money_sum(when_side(side, "total_amt"))
        top_total = money_sum(when_side(side, "top_amt"))
        shares.append(
            F.when(total > 0, top_total / total)
            .otherwise(0.0)
            .alias(f"top{top_n}_{side}_concentration")
        )
    return shares


def rank_counterparties(pairs: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each account's ``top_n`` payees and payers by total rounded to cents, breaking ties by lowest ID."""
    top_peers = _select_top_counterparties(
        to_legs(pairs), top_n, [F.round("total_amt", 2).desc(), F.col("peer")]
    )
    return top_peers.select("acct", "side", "peer_rank", "peer", "total_amt")


def summarize_counterparties(
    pairs: DataFrame, top_n: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the counterparty count and ``top_n`` concentration per account and side.

    Concentration is 0 unless the side's total is positive. Both metrics exclude pairs with a null ID.
    """
    legs = to_legs(pairs)
    total = F.when(F.col("peer").isNotNull(), F.col("total_amt"))
    all_peers = legs.select(*by, "acct", "side", "peer", total.alias("total_amt"))
    top_peers = _select_top_counterparties(
        all_peers.drop("peer"), top_n, [F.desc_nulls_last("total_amt")], by
    )
    combined = union_all(
        [all_peers, top_peers.withColumnRenamed("total_amt", "top_amt")]
    )
    return combined.groupBy(*by, "acct").agg(
        *degree_aggregates(), *concentration_ratios(top_n)
    )


def _select_top_counterparties(
    legs: DataFrame, top_n: int, order_by: list[Column], by: Sequence[str] = ()
) -> DataFrame:
    # Filtering on row_number lets each task keep only its local top N rows per account before
    # the shuffle, so no single task receives all of a hot account's counterparties.
    rank = F.row_number().over(
        Window.partitionBy(*by, "acct", "side").orderBy(*order_by)
    )
    return legs.withColumn("peer_rank", rank).filter(F.col("peer_rank") <= top_n)
