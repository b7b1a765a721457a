"""Conversion of transfers to the home currency using the exchange rate as of the transaction date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.money import money_sum
from ledgerhound.functions.numbers import null_to_zero
from ledgerhound.functions.sides import SIDES, counts_per_side, when_side
from ledgerhound.operators.joins import join_lookup, union_all
from ledgerhound.operators.ledger import to_legs
from ledgerhound.rules import DEFAULT_RULES, LedgerRules

_CURRENCY_DATE_KEYS = ["currency_type", "txn_date"]


def convert_transfers(
    transfers: DataFrame, quotes: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``home_amt`` to parsed transfers; null for a foreign currency with no valid quote on or before that day.

    The as-of lookup runs over one row per currency and day rather than over the transfers, which
    then need only an equi-join with the daily rates.
    """
    rate = F.col("twd_per_unit")
    currency = F.col("currency_type")
    valid_quotes = quotes.filter(
        currency.isNotNull()
        & F.col("rate_day").isNotNull()
        & (rate > 0)
        & (rate < float("inf"))
    ).select(currency, F.col("rate_day").alias("txn_date"), rate)
    required_keys = transfers.filter(currency != rules.home_currency).select(
        *_CURRENCY_DATE_KEYS
    )
    daily_rates = (
        union_all([valid_quotes, required_keys])
        .groupBy(*_CURRENCY_DATE_KEYS)
        .agg(F.avg(rate).alias("rate"))
    )
    as_of_rate = F.last("rate", ignorenulls=True).over(
        Window.partitionBy(currency).orderBy("txn_date")
    )
    with_rates = join_lookup(
        transfers,
        daily_rates.withColumn("rate", as_of_rate),
        _CURRENCY_DATE_KEYS,
        "left",
    )
    factor = F.when(currency == rules.home_currency, 1.0).otherwise(F.col("rate"))
    return with_rates.select(
        *transfers.columns, (F.col("txn_amt") * factor).alias("home_amt")
    )


def sum_in_home_currency(converted: DataFrame) -> DataFrame:
    """Sum converted amounts and count unconverted transfers per account and side."""
    totals = [
        null_to_zero(money_sum(when_side(side, "home_amt"))).alias(f"total_{side}_twd")
        for side in SIDES
    ]
    return (
        to_legs(converted)
        .groupBy("acct")
        .agg(*totals, *counts_per_side("unconverted", F.col("home_amt").isNull()))
    )
