"""Alert-related transfer metrics: activity before and after an alert, and exposure to alerted counterparties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.money import money_sum
from ledgerhound.functions.numbers import null_to_zero, parse_integer
from ledgerhound.functions.sides import RECV, SEND, when_side
from ledgerhound.operators.accounts import distinct_accounts
from ledgerhound.operators.joins import join_lookup
from ledgerhound.operators.ledger import to_legs


def get_first_alerts(alerts: DataFrame) -> DataFrame:
    """Return each alerted account's earliest parseable ``alert_day`` and a ``has_undated`` flag."""
    alert_day = parse_integer("alert_date")
    return (
        alerts.filter("acct IS NOT NULL")
        .groupBy("acct")
        .agg(
            F.min(alert_day).alias("alert_day"),
            F.bool_or(alert_day.isNull()).alias("has_undated"),
        )
    )


def get_alert_days(alerts: DataFrame) -> DataFrame:
    """Return ``acct`` and the earliest ``alert_day`` for accounts with a parseable alert date."""
    return (
        get_first_alerts(alerts)
        .filter("alert_day IS NOT NULL")
        .select("acct", "alert_day")
    )


def summarize_activity_around_alerts(
    transfers: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Summarize each alerted account's transfers up to and after its alert day. Self-transfers count once."""
    alert_days = get_alert_days(alerts)
    legs = to_legs(transfers).filter(
        (F.col("side") == SEND) | ~F.col("peer").eqNullSafe(F.col("acct"))
    )
    is_after_alert = F.col("txn_date") > F.col("alert_day")
    activity = (
        join_lookup(legs.select("acct", "txn_date", "txn_amt"), alert_days, "acct")
        .groupBy("acct")
        .agg(
            F.count_if(~is_after_alert).alias("count_until_alert"),
            F.count_if(is_after_alert).alias("count_after_alert"),
            F.count_if(F.col("txn_date").isNull()).alias("count_undated"),
            money_sum(F.when(is_after_alert, F.col("txn_amt"))).alias(
                "amt_after_alert"
            ),
        )
    )
    return alert_days.join(activity, "acct", "left").fillna(0)


def build_alert_notifications(transfers: DataFrame, alert_days: DataFrame) -> DataFrame:
    """Build one notification per transfer leg dated on or after its account's day in :func:`get_alert_days`."""
    legs = to_legs(transfers).select("acct", "side", "peer", "txn_date", "txn_amt")
    return (
        join_lookup(legs, alert_days, "acct")
        .filter("txn_date >= alert_day")
        .select(
            "acct",
            "side",
            "peer",
            "alert_day",
            "txn_date",
            null_to_zero("txn_amt").alias("txn_amt"),
        )
    )


def measure_exposure(transfers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each ledger account's alerted payees and payers and sum their amounts, excluding self-transfers."""
    alerted_peers = distinct_accounts(alerts).select(
        F.col("acct").alias("peer"), F.lit(True).alias("is_alerted")
    )
    legs = join_lookup(
        to_legs(transfers).select("acct", "side", "peer", "txn_amt"),
        alerted_peers,
        "peer",
        "left",
    )
    # Group all other counterparties under a null key so accounts with no exposure stay in the result.
    is_exposed = F.col("is_alerted") & (F.col("peer") != F.col("acct"))
    peer_totals = legs.groupBy(
        "acct",
        F.when(is_exposed, F.col("side")).alias("side"),
        F.when(is_exposed, F.col("peer")),
    ).agg(money_sum(F.col("txn_amt")).alias("total_amt"))
    sent = when_side(SEND, "total_amt")
    received = when_side(RECV, "total_amt")
    return peer_totals.groupBy("acct").agg(
        F.count(sent).alias("alerted_payees"),
        null_to_zero(money_sum(sent)).alias("amt_to_alerted"),
        F.count(received).alias("alerted_payers"),
        null_to_zero(money_sum(received)).alias("amt_from_alerted"),
    )
