"""Bounded-memory approximate aggregations for ledgers where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.sides import OPPOSITE_SIDE, RECV, SEND, SIDES, when_side
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.ledger import to_legs
from ledgerhound.parallelism import coalesce_for_summary

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
UNKNOWN_CURRENCY = "UNK"


def estimate_degrees(ledger_df: DataFrame, precision_bits: int = 12) -> DataFrame:
    """Estimate each account's distinct payee and payer counts in one shuffle, without enumerating pairs.

    The HyperLogLog sketches stay sparse and nearly exact for the many low-degree accounts. For
    high-degree accounts, the standard error is ``1.04 / sqrt(2 ** precision_bits)``.
    """
    legs_df = to_legs(ledger_df).select(
        "acct",
        "side",
        F.when(F.col("peer").isNotNull(), F.xxhash64("peer")).alias("peer"),
    )
    sketches = {
        OPPOSITE_SIDE[side]: F.hll_sketch_agg(when_side(side, "peer"), precision_bits)
        for side in SIDES
    }
    return legs_df.groupBy("acct").agg(
        *(
            F.hll_sketch_estimate(sketch).alias(f"approx_{peer_side}_accts")
            for peer_side, sketch in sketches.items()
        )
    )


def estimate_amount_quantiles(
    parsed_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles of non-null amounts per currency, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "txn_amt", [percentile / 100 for percentile in percentiles], accuracy
    )
    amount_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    return (
        coalesce_for_summary(parsed_df)
        .groupBy(
            F.coalesce("currency_type", F.lit(UNKNOWN_CURRENCY)).alias("currency_type")
        )
        .agg(F.count("txn_amt").alias("txn_count"), quantiles.alias("amounts"))
        .select(
            "currency_type",
            "txn_count",
            F.explode(amount_by_percentile).alias("pct", "amount"),
        )
        .select("currency_type", "pct", "txn_count", "amount")
    )


def find_heavy_hitters(ledger_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts that send or receive at least ``min_share`` of the transfers on that side.

    A frequent-items sketch finds candidates with no false negatives, then a second pass counts
    only those candidates. Neither pass shuffles the ledger.
    """
    candidates_df = union_all(
        coalesce_for_summary(
            ledger_df.select(F.col(acct_col).alias("acct")).filter("acct IS NOT NULL")
        )
        .freqItems(["acct"], min_share / 2)
        .select(
            F.lit(side).alias("side"),
            F.explode("acct_freqItems").alias("acct"),
            F.lit(True).alias("is_candidate"),
        )
        for side, acct_col in ((SEND, "from_acct"), (RECV, "to_acct"))
    )
    # Safe to broadcast: each sketch holds at most 2 / min_share accounts.
    legs_df = to_legs(ledger_df).join(
        F.broadcast(candidates_df), ["side", "acct"], "left"
    )
    return (
        legs_df.groupBy(
            "side", F.when(F.col("is_candidate"), F.col("acct")).alias("acct")
        )
        .agg(F.count("*").alias("approx_count"))
        .withColumn(
            "side_count", F.sum("approx_count").over(Window.partitionBy("side"))
        )
        .filter(
            F.col("acct").isNotNull()
            & (F.col("approx_count") / F.col("side_count") >= min_share)
        )
    )
