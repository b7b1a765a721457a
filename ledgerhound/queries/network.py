"""Queries on alerted accounts and their neighbourhood in the transfer graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.graph.components import connected_components
from ledgerhound.graph.distance import hops_from_alerts
from ledgerhound.graph.risk import propagate_risk
from ledgerhound.operators.alerts import (
    summarize_activity_around_alerts,
    measure_exposure,
)
from ledgerhound.operators.ledger import parse_transfers, parse_and_fill_transfers
from ledgerhound.queries import sql
from ledgerhound.sources.tables import ALERTS, LEDGER, read_table


def post_alert_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each alerted account's post-alert activity, a source of target leakage in the features."""
    return summarize_activity_around_alerts(
        parse_transfers(read_table(spark, folder, LEDGER)),
        read_table(spark, folder, ALERTS),
    )


POST_ALERT_ACTIVITY_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, alert_day, count(*) FILTER (day <= alert_day) AS count_until_alert,
       count(*) FILTER (day > alert_day) AS count_after_alert, count(side) FILTER (day IS NULL) AS count_undated,
       {sql.total("txn_amt", "day > alert_day")} AS amt_after_alert
FROM {sql.ALERT_DAYS} LEFT JOIN (FROM legs WHERE side = 'send' OR peer IS DISTINCT FROM acct) USING (acct)
GROUP BY acct, alert_day"""


def alert_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each account's direct exposure to alerted accounts, to find victims and cash-out points."""
    return measure_exposure(
        parse_and_fill_transfers(read_table(spark, folder, LEDGER)),
        read_table(spark, folder, ALERTS),
    )


ALERT_EXPOSURE_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, count(DISTINCT peer) FILTER (counts AND side = 'send') AS alerted_payees,
       {sql.total("txn_amt", "counts AND side = 'send'")} AS amt_to_alerted,
       count(DISTINCT peer) FILTER (counts AND side = 'recv') AS alerted_payers,
       {sql.total("txn_amt", "counts AND side = 'recv'")} AS amt_from_alerted
FROM (SELECT *, peer <> acct AND peer IN {sql.ALERTED} AS counts FROM legs) GROUP BY acct"""


def alert_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hop distance from the nearest alerted account to every downstream account."""
    return hops_from_alerts(
        read_table(spark, folder, LEDGER), read_table(spark, folder, ALERTS)
    )


def transfer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the transfer graph and the alerts in each."""
    return connected_components(
        read_table(spark, folder, LEDGER), read_table(spark, folder, ALERTS)
    )


def alert_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each account by propagating risk from alerted accounts through the transfer graph."""
    return propagate_risk(
        read_table(spark, folder, LEDGER), read_table(spark, folder, ALERTS)
    )
