"""Queries for known accounts and their bank types."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.accounts import (
    summarize_watchlist_coverage,
    list_raw_account_types,
    profile_membership,
    resolve_account_types,
)
from ledgerhound.operators.quality import count_rows
from ledgerhound.queries import sql
from ledgerhound.sources.tables import LEDGER, read_inputs, read_table


def account_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return every account in the ledger, alert list or watchlist, with membership flags for each source."""
    return profile_membership(read_inputs(spark, folder)).drop("acct_type")


ACCOUNT_UNIVERSE_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, acct IN (SELECT acct FROM legs WHERE side = 'send') AS is_sender,
       acct IN (SELECT acct FROM legs WHERE side = 'recv') AS is_receiver,
       acct IN {sql.ALERTED} AS is_alerted, acct IN {sql.WATCHED} AS is_watched
FROM {sql.KNOWN_ACCOUNTS}"""


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each input and the known accounts (the row count of the main feature table)."""
    inputs = read_inputs(spark, folder)
    return count_rows(**inputs._asdict(), accounts=profile_membership(inputs))


TABLE_COUNTS_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT 'ledger' AS table_name, count(*) AS row_count FROM acct_transaction
UNION ALL SELECT 'alerts', count(*) FROM acct_alert
UNION ALL SELECT 'watchlist', count(*) FROM acct_predict
UNION ALL SELECT 'accounts', count(*) FROM {sql.KNOWN_ACCOUNTS}"""


def resolve_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve one bank type per account, handling conflicting, malformed or missing codes."""
    return resolve_account_types(read_inputs(spark, folder))


RESOLVE_ACCOUNT_TYPE_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, coalesce(types.acct_type, '01') AS acct_type, types.acct_type IS NULL AS is_default
FROM {sql.KNOWN_ACCOUNTS} LEFT JOIN types USING (acct)"""


def account_type_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct raw type values for each account to expose conflicts."""
    return list_raw_account_types(read_table(spark, folder, LEDGER))


ACCOUNT_TYPE_PAIRS_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, own_type AS type_text, count(*) AS occurrences, count(*) OVER (PARTITION BY acct) AS types_seen
FROM legs WHERE own_type IS NOT NULL GROUP BY acct, own_type"""


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count watchlist entries that are null, have no transfers, belong to another bank or are already alerted."""
    return summarize_watchlist_coverage(read_inputs(spark, folder))


WATCHLIST_COVERAGE_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT CASE WHEN w.acct IS NULL THEN 'null_id' WHEN t.acct IS NULL THEN 'no_transfers'
            WHEN coalesce(acct_type, '01') = '01' THEN 'home_bank' ELSE 'other_type' END AS status,
       count(*) AS row_count, count(DISTINCT w.acct) AS acct_count,
       count(DISTINCT w.acct) FILTER (w.acct IN {sql.ALERTED}) AS alerted_count
FROM acct_predict w LEFT JOIN types t ON w.acct = t.acct GROUP BY status"""
