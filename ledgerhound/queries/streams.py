"""Queries that run a streaming job over the current ledger and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.quality import daily_control_totals
from ledgerhound.plans.presets import BASIC
from ledgerhound.plans.training import train_and_save
from ledgerhound.queries import sql
from ledgerhound.queries.features import behaviour_features_sql
from ledgerhound.sources.tables import (
    ALERTS,
    LEDGER,
    WATCHLIST,
    read_inputs,
    read_table,
)
from ledgerhound.streaming import jobs
from ledgerhound.streaming.io import Sink, read_ledger_stream
from ledgerhound.workspace import scratch_path


def _read_transfer_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger_stream(spark, f"{folder}/{LEDGER}.parquet")


def _create_temp_sink(spark: SparkSession) -> Sink:
    return Sink(scratch_path(spark, "stream"))


def stream_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming transfers, append them to a stored ledger and return its daily control totals."""
    return daily_control_totals(
        jobs.ingest_ledger(
            _read_transfer_stream(spark, folder), _create_temp_sink(spark)
        ).finish()
    )


DAILY_CONTROL_TOTALS_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT txn_date, count(*) AS txn_count, {sql.total("txn_amt")} AS total_amt, count(DISTINCT from_acct) AS sender_count
FROM typed GROUP BY txn_date"""


def stream_account_features(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each account's amount statistics, counterparty counts and activity dates."""
    return jobs.track_account_features(
        _read_transfer_stream(spark, folder), _create_temp_sink(spark)
    ).finish()


RUNNING_FEATURES_SQL = f"SELECT acct, COLUMNS('_amt$|_accts$|_date$|^(?:send|recv)_count$') FROM ({behaviour_features_sql()})"


def stream_watchlist_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update daily counts, amounts and night sends for watchlist accounts."""
    watchlist = read_table(spark, folder, WATCHLIST)
    return jobs.monitor_watchlist(
        _read_transfer_stream(spark, folder), watchlist, _create_temp_sink(spark)
    ).finish()


WATCHLIST_DAILY_ACTIVITY_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, txn_date,
       count(*) FILTER (side = 'send') AS send_count, {sql.total("txn_amt", "side = 'send'")} AS total_send_amt,
       count(*) FILTER (side = 'recv') AS recv_count, {sql.total("txn_amt", "side = 'recv'")} AS total_recv_amt,
       count(*) FILTER (side = 'send' AND is_night) AS night_send_count
FROM legs WHERE acct IN {sql.WATCHED} GROUP BY acct, txn_date"""


def stream_alert_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a notification for each incoming transfer that involves an already alerted account."""
    alerts = read_table(spark, folder, ALERTS)
    return jobs.notify_alert_contacts(
        _read_transfer_stream(spark, folder), alerts, _create_temp_sink(spark)
    ).finish()


ALERT_CONTACTS_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, side, peer, alert_day, txn_date, txn_amt
FROM legs JOIN {sql.ALERT_DAYS} USING (acct) WHERE day >= alert_day"""


def stream_watchlist_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the basic random forest, then rescore watchlist accounts as their transfers arrive."""
    inputs = read_inputs(spark, folder)
    model_path = scratch_path(spark, "model")
    train_and_save(inputs, BASIC, model_path)
    return jobs.rescore_watchlist(
        _read_transfer_stream(spark, folder),
        inputs.watchlist,
        model_path,
        _create_temp_sink(spark),
    ).finish()
