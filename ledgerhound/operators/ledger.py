"""Parse the raw ledger into typed, flagged transfers and explode transfers into account legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.clock import parse_hhmmss, hour_of_day, is_night, is_weekend
from ledgerhound.functions.money import money_mean
from ledgerhound.functions.numbers import number, null_to_zero, parse_integer
from ledgerhound.functions.sides import SEND, SIDES
from ledgerhound.rules import DEFAULT_RULES, LedgerRules


def parse_transfers(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Parse amount, date and time as numbers; unparseable values become null."""
    time = (
        parse_hhmmss("txn_time")
        if rules.times_with_colons
        else parse_integer("txn_time")
    )
    return ledger.withColumns(
        {
            "txn_amt": number("txn_amt"),
            "txn_date": parse_integer("txn_date"),
            "txn_time": time,
        }
    )


def parse_and_fill_transfers(
    ledger: DataFrame,
    rules: LedgerRules = DEFAULT_RULES,
    skip_unreadable_amounts: bool = False,
) -> DataFrame:
    """Parse amount, date and time as numbers, filling missing or unparseable values with 0.

    With ``skip_unreadable_amounts``, such amounts stay null so that aggregates ignore them.
    """
    fill_cols = ["txn_date", "txn_time"] + (
        [] if skip_unreadable_amounts else ["txn_amt"]
    )
    return parse_transfers(ledger, rules).withColumns(
        {name: null_to_zero(name) for name in fill_cols}
    )


def with_ledger_mean(transfers: DataFrame) -> DataFrame:
    """Add a ``ledger_mean`` column holding the mean amount across all parsed transfers."""
    return transfers.withColumn(
        "ledger_mean", transfers.select(money_mean(F.col("txn_amt"))).scalar()
    )


def is_large(mean: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Return whether ``txn_amt`` is above the large-amount threshold for the given ledger mean."""
    return F.col("txn_amt") > mean * rules.large_multiple


def is_small(mean: Column, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Return whether ``txn_amt`` is below the small-amount threshold for the given ledger mean."""
    return F.col("txn_amt") < F.greatest(
        mean / rules.small_divisor, F.lit(rules.small_floor)
    )


def flag_transfers(
    transfers: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Add the hour and the night, weekend, self-transfer, bank, currency and size flags to parsed transfers.

    Size flags use the ``ledger_mean`` column if present, and otherwise the mean of ``transfers``.
    Callers passing a subset of a ledger must supply that column.
    """
    if "ledger_mean" not in transfers.columns:
        transfers = with_ledger_mean(transfers)
    time = F.col("txn_time")
    mean = F.col("ledger_mean")
    return transfers.withColumns(
        {
            "txn_hour": hour_of_day(time),
            "is_night": is_night(time, rules),
            "is_weekend": is_weekend(F.col("txn_date"), rules),
            "is_self": F.col("is_self_txn").eqNullSafe(rules.self_transfer_marker),
            "from_other_bank": F.col("from_acct_type").eqNullSafe(rules.other_bank),
            "to_other_bank": F.col("to_acct_type").eqNullSafe(rules.other_bank),
            "is_foreign": ~F.col("currency_type").eqNullSafe(rules.home_currency),
            "is_large": is_large(mean, rules),
            "is_small": is_small(mean, rules),
        }
    )


def to_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a sender leg and a receiver leg in a single pass.

    Adds ``side``, ``acct`` and ``peer``, plus ``own_type`` and ``peer_type`` if account types are present.
    Rows that already have a ``side`` produce only that leg. Legs with a null account are dropped.
    """
    is_send = F.col("side") == SEND

    def map_by_side(
        own_col: str, peer_col: str, sender_col: str, receiver_col: str
    ) -> dict[str, Column]:
        sender = F.col(sender_col)
        receiver = F.col(receiver_col)
        return {
            own_col: F.when(is_send, sender).otherwise(receiver),
            peer_col: F.when(is_send, receiver).otherwise(sender),
        }

    columns = map_by_side("acct", "peer", "from_acct", "to_acct")
    if "from_acct_type" in transfers.columns:
        columns |= map_by_side(
            "own_type", "peer_type", "from_acct_type", "to_acct_type"
        )
    if "side" not in transfers.columns:
        transfers = transfers.withColumn("side", F.explode(F.lit(list(SIDES))))
    return transfers.withColumns(columns).filter(F.col("acct").isNotNull())
