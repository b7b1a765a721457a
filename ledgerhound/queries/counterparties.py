"""Queries on each account's direct counterparties."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.counterparties import (
    PAIR_KEYS,
    drop_null_accounts,
    degree_aggregates,
    rank_counterparties,
    summarize_counterparties,
    aggregate_pairs,
)
from ledgerhound.operators.ledger import to_legs
from ledgerhound.queries import sql
from ledgerhound.queries.features import behaviour_features_sql
from ledgerhound.queries.ledger import typed_ledger
from ledgerhound.sources.tables import LEDGER, read_table


def pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transfer graph's edges: transfer count and total amount per directed account pair."""
    return aggregate_pairs(drop_null_accounts(typed_ledger(spark, folder)))


PAIR_TOTALS_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT from_acct, to_acct, count(*) AS txn_count, {sql.total("txn_amt")} AS total_amt
FROM typed WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL GROUP BY from_acct, to_acct"""


def distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact number of distinct payees and payers per account."""
    pairs = read_table(spark, folder, LEDGER).select(*PAIR_KEYS).distinct()
    return to_legs(pairs).groupBy("acct").agg(*degree_aggregates())


DISTINCT_COUNTERPARTIES_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, count(DISTINCT peer) FILTER (side = 'send') AS unique_recv_accts,
       count(DISTINCT peer) FILTER (side = 'recv') AS unique_send_accts
FROM legs GROUP BY acct"""


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's top three payees and top three payers by total amount."""
    return rank_counterparties(pair_totals(spark, folder))


TOP_COUNTERPARTIES_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT acct, side,
       row_number() OVER (PARTITION BY acct, side ORDER BY round(total_amt, 2) DESC, peer)::INT AS peer_rank,
       peer, total_amt
FROM (SELECT acct, side, peer, {sql.total("txn_amt")} AS total_amt FROM legs WHERE peer IS NOT NULL GROUP BY ALL)
QUALIFY peer_rank <= 3"""


def counterparty_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three counterparties' share of each account's sent and received volume."""
    summary = summarize_counterparties(aggregate_pairs(typed_ledger(spark, folder)))
    return summary.select("acct", "top3_send_concentration", "top3_recv_concentration")


COUNTERPARTY_CONCENTRATION_SQL = f"SELECT acct, top3_send_concentration, top3_recv_concentration FROM ({behaviour_features_sql()})"
