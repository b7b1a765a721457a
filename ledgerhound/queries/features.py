"""Queries for the three feature tables and the standalone ratio features."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.features import (
    AMOUNT_FEATURES,
    BEHAVIOUR_FEATURES,
    balanced_features,
    basic_features,
    build_behaviour_features,
    smote_features,
)
from ledgerhound.plans.feature_store import store_features
from ledgerhound.queries import sql
from ledgerhound.queries.ledger import typed_ledger
from ledgerhound.sources.tables import read_inputs
from ledgerhound.workspace import scratch_path

_RATIOS = (
    "send_recv_ratio",
    "send_recv_count_ratio",
    "avg_txn_per_acct",
    "night_ratio",
    "cross_bank_ratio",
    "large_txn_ratio",
)


def _side_sql(side: str, peer_count_col: str, self_count_col: str) -> str:
    return f"""(
    SELECT acct, {sql.total("txn_amt")} AS total_{side}_amt, count(txn_amt) AS {side}_count,
           total_{side}_amt / nullif({side}_count, 0) AS avg_{side}_amt, stddev_samp(txn_amt) AS std_{side}_amt,
           max(txn_amt) AS max_{side}_amt, min(txn_amt) AS min_{side}_amt, count(DISTINCT peer) AS {peer_count_col},
           count(*) FILTER (is_night) AS night_{side}_count, count(*) FILTER (is_weekend) AS weekend_{side}_count,
           count(*) FILTER (is_self) AS {self_count_col}, count(*) FILTER (peer_type = '02') AS cross_bank_{side}_count,
           count(*) FILTER (is_foreign) AS foreign_{side}_count,
           count(DISTINCT channel_type) AS channel_diversity_{side},
           min(txn_date) AS first_{side}_date, max(txn_date) AS last_{side}_date,
           count(*) FILTER (is_large) AS large_{side}_count, count(*) FILTER (is_small) AS small_{side}_count
    FROM legs WHERE side = '{side}' GROUP BY acct
) USING (acct) LEFT JOIN (
    SELECT acct, CASE WHEN sum(amt) > 0 THEN list_sum(max(amt, 3))::DOUBLE / sum(amt)::DOUBLE END
                 AS top3_{side}_concentration
    FROM (SELECT acct, sum(coalesce(txn_amt, 0)::DECIMAL(30, 6)) AS amt FROM legs
          WHERE side = '{side}' AND peer IS NOT NULL GROUP BY acct, peer)
    GROUP BY acct
) USING (acct)"""


def behaviour_features_sql(
    source: str = "acct_transaction",
    accounts: str = "(SELECT acct FROM types)",
    for_oversampling: bool = False,
) -> str:
    """Build SQL that computes the 44 features for ``accounts`` from the raw string-typed ledger ``source``."""
    default_recv, span_offset, default_type = (
        ("0", 1, "NULL") if for_oversampling else ("NULL", 0, "'01'")
    )
    return f"""
WITH {sql.ledger_views(source, skip_unreadable=for_oversampling)}, derived AS (
    SELECT *, total_send_amt / nullif(coalesce(total_recv_amt, {default_recv}) + 1, 0) AS send_recv_ratio,
           send_count / (coalesce(recv_count, {default_recv}) + 1) AS send_recv_count_ratio,
           total_send_amt / (unique_recv_accts + 1) AS avg_txn_per_acct,
           coalesce(last_send_date - first_send_date, 0) + {span_offset} AS txn_span,
           send_count / (txn_span + 1) AS txn_frequency, night_send_count / (send_count + 1) AS night_ratio,
           cross_bank_send_count / (send_count + 1) AS cross_bank_ratio,
           large_send_count / (send_count + 1) AS large_txn_ratio
    FROM {accounts} LEFT JOIN types USING (acct)
    LEFT JOIN {_side_sql("send", "unique_recv_accts", "self_txn_count")}
    LEFT JOIN {_side_sql("recv", "unique_send_accts", "self_txn_recv_count")}
)
SELECT acct, {", ".join(f"coalesce({name}, 0) AS {name}" for name in BEHAVIOUR_FEATURES)},
       coalesce(acct_type, {default_type}) AS acct_type
FROM derived"""


def build_features_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the main table: 44 behaviour features and the type of every known account."""
    return store_features(
        balanced_features(read_inputs(spark, folder)), scratch_path(spark, "features")
    )


BALANCED_FEATURES_SQL = behaviour_features_sql(accounts=sql.KNOWN_ACCOUNTS)


def build_features_smote(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the SMOTE job's table of 44 features for every ledger account."""
    return store_features(
        smote_features(read_inputs(spark, folder)), scratch_path(spark, "features")
    )


SMOTE_FEATURES_SQL = behaviour_features_sql(for_oversampling=True)


def build_features_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the basic feature table: sent and received amount statistics per account."""
    return store_features(
        basic_features(read_inputs(spark, folder)), scratch_path(spark, "features")
    )


BASIC_FEATURES_SQL = (
    f"SELECT acct, {', '.join(AMOUNT_FEATURES)}, acct_type FROM ({SMOTE_FEATURES_SQL})"
)


def account_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's outflow-to-inflow ratios and its shares of night, cross-bank and large sends."""
    return build_behaviour_features(typed_ledger(spark, folder)).select(
        "acct", *_RATIOS
    )


ACCOUNT_RATIOS_SQL = (
    f"SELECT acct, {', '.join(_RATIOS)} FROM ({behaviour_features_sql()})"
)
