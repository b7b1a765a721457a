"""Per-account measures, defined as reusable aggregate expressions over account legs.

Any combination of them runs as a single aggregation, in batch or streaming::

    to_legs(flagged).groupBy("acct").agg(*amount_stats("send"), *timing_counts())

All support map-side partial aggregation before the shuffle, so a hot account costs no more
than any other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhound.functions.clock import is_night, is_valid_time
from ledgerhound.functions.money import money_stddev, money_sum
from ledgerhound.functions.numbers import null_to_zero, parse_integer
from ledgerhound.functions.sides import (
    RECV,
    SEND,
    SIDES,
    count_legs,
    counts_per_side,
    when_side,
)
from ledgerhound.rules import DEFAULT_RULES, LedgerRules


def amount_stats(side: str) -> list[Column]:
    """Return the sum, mean, sample standard deviation, max, min and count of one side's non-null amounts."""
    amount = when_side(side, "txn_amt")
    total, count = money_sum(amount), F.count(amount)
    return [
        total.alias(f"total_{side}_amt"),
        F.try_divide(total, count).alias(f"avg_{side}_amt"),
        money_stddev(amount).alias(f"std_{side}_amt"),
        F.max(amount).alias(f"max_{side}_amt"),
        F.min(amount).alias(f"min_{side}_amt"),
        count.alias(f"{side}_count"),
    ]


def merge_amount_stats(side: str) -> list[Column]:
    """Merge the :func:`amount_stats` of two sets of legs, given one row of statistics per set."""
    count = F.col(f"{side}_count")
    total, mean, stddev, max_amt, min_amt = (
        F.when(count > 0, F.col(f"{stat}_{side}_amt"))
        for stat in ("total", "avg", "std", "max", "min")
    )
    total_count = F.sum(count)
    max_count = F.max(count)
    between_sum_sq = (
        (F.max(mean) - F.min(mean)) ** 2
        * max_count
        * F.try_divide(total_count - max_count, total_count)
    )
    variance = F.try_divide(
        F.sum(null_to_zero(stddev) ** 2 * (count - 1)) + between_sum_sq, total_count - 1
    )
    return [
        money_sum(total).alias(f"total_{side}_amt"),
        F.try_divide(money_sum(total), total_count).alias(f"avg_{side}_amt"),
        (F.sqrt(variance) * (F.max(max_amt) > F.min(min_amt)).cast("double")).alias(
            f"std_{side}_amt"
        ),
        F.max(max_amt).alias(f"max_{side}_amt"),
        F.min(min_amt).alias(f"min_{side}_amt"),
        total_count.alias(f"{side}_count"),
    ]


def volume_stats(side: str) -> list[Column]:
    """Return one side's leg count and total amount; both are 0 if it has no legs."""
    total = null_to_zero(money_sum(when_side(side, "txn_amt")))
    return [count_legs(side).alias(f"{side}_count"), total.alias(f"total_{side}_amt")]


def activity_dates() -> list[Column]:
    """Return the first and last active day per side; null for a side with no transfers."""
    dates = []
    for side in SIDES:
        day = when_side(side, "txn_date")
        dates += [
            F.min(day).alias(f"first_{side}_date"),
            F.max(day).alias(f"last_{side}_date"),
        ]
    return dates


def timing_counts() -> list[Column]:
    """Count night and weekend transfers per side."""
    return counts_per_side("night", "is_night") + counts_per_side(
        "weekend", "is_weekend"
    )


def strict_night_counts(rules: LedgerRules = DEFAULT_RULES) -> list[Column]:
    """Count, per side, night transfers with a valid time and transfers with a missing or invalid time."""
    time = F.col("txn_time")
    has_valid_time = is_valid_time(time).eqNullSafe(True)
    return counts_per_side(
        "night", has_valid_time & is_night(time, rules)
    ) + counts_per_side("untimed", ~has_valid_time)


def category_counts() -> list[Column]:
    """Count self, cross-bank and foreign-currency transfers per side. Cross-bank refers to the counterparty's bank."""
    return [
        count_legs(SEND, "is_self").alias("self_txn_count"),
        count_legs(RECV, "is_self").alias("self_txn_recv_count"),
        count_legs(SEND, "to_other_bank").alias("cross_bank_send_count"),
        count_legs(RECV, "from_other_bank").alias("cross_bank_recv_count"),
        *counts_per_side("foreign", "is_foreign"),
    ]


def size_counts() -> list[Column]:
    """Count large and small transfers per side."""
    return counts_per_side("large", "is_large") + counts_per_side("small", "is_small")


def min_account_type(rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Return the account's lowest type code as ``acct_type``; null if it has none."""
    code = F.coalesce(parse_integer("own_type"), F.lit(rules.unreadable_type_code))
    min_code = F.min(F.when(F.col("own_type").isNotNull(), code))
    return F.when(min_code.isNotNull(), F.format_string("%02d", min_code)).alias(
        "acct_type"
    )
