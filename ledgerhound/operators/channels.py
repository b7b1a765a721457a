"""Channel usage per account. Channels may be free text, so they are never collected into a set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.sides import SIDES, when_side
from ledgerhound.operators.joins import with_group_aggregates
from ledgerhound.rules import DEFAULT_RULES, LedgerRules


def count_channels(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact count of distinct non-null channels per account and side."""
    counts = [
        F.count(when_side(side, "channel_type")).alias(f"channel_diversity_{side}")
        for side in SIDES
    ]
    return (
        legs.select(*by, "acct", "side", "channel_type")
        .distinct()
        .groupBy(*by, "acct")
        .agg(*counts)
    )


def channel_bit(rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Encode each common channel (``rules.channel_codes``) as a unique bit, and any other channel as 0."""
    position = F.array_position(
        F.lit(list(rules.channel_codes)), F.col("channel_type")
    ).cast("int")
    return F.shiftright(
        F.call_function("shiftleft", F.lit(1).cast("long"), position), 1
    )


def common_channel_bitmasks() -> list[Column]:
    """Aggregate each side's common channels with a bitwise OR of ``channel_bit``, avoiding a distinct."""
    return [
        F.bit_or(when_side(side, "channel_bit")).alias(f"usual_channels_{side}")
        for side in SIDES
    ]


def compute_channel_breakdown(legs: DataFrame) -> DataFrame:
    """Compute channel counts and shares per account and side, flagging the most used (lowest value on ties)."""
    keys = ["acct", "side"]
    counts = (
        legs.filter("channel_type IS NOT NULL")
        .groupBy(*keys, "channel_type")
        .agg(F.count("*").alias("txn_count"))
    )
    main_channel = F.min(F.struct(-F.col("txn_count"), "channel_type"))["channel_type"]
    with_totals = with_group_aggregates(
        counts,
        keys,
        F.sum("txn_count").alias("side_count"),
        main_channel.alias("main_channel"),
    )
    return with_totals.select(
        *counts.columns,
        (F.col("txn_count") / F.col("side_count")).alias("txn_share"),
        (F.col("channel_type") == F.col("main_channel")).alias("is_main"),
    )
