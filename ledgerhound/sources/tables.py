"""Input table names, schemas and Parquet readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

LEDGER = "acct_transaction"
ALERTS = "acct_alert"
WATCHLIST = "acct_predict"
EXPORTS = "ledger_export"
RATES = "currency_rate"

# Raw transfer columns. All are nullable strings.
LEDGER_COLUMNS = (
    "from_acct",
    "from_acct_type",
    "to_acct",
    "to_acct_type",
    "is_self_txn",
    "txn_amt",
    "txn_date",
    "txn_time",
    "currency_type",
    "channel_type",
)

SCHEMAS = {
    LEDGER: ", ".join(f"{name} string" for name in LEDGER_COLUMNS),
    ALERTS: "acct string, alert_date string",
    WATCHLIST: "ord bigint, acct string",
    EXPORTS: "export_id bigint, file_name string, export_day bigint, body string",
    RATES: "currency_type string, rate_day bigint, twd_per_unit double",
}


class Inputs(NamedTuple):
    """Prediction inputs: transfers, flagged accounts and the accounts to score."""

    ledger: DataFrame
    alerts: DataFrame
    watchlist: DataFrame

    def listed_accounts(self) -> DataFrame:
        """Return the non-null account IDs from the alerts and the watchlist, including duplicates."""
        return self.alerts.select("acct").union(self.watchlist.select("acct")).dropna()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the ledger, the alert list and the watchlist from a folder of Parquet tables."""
    return Inputs(
        *(read_table(spark, folder, name) for name in (LEDGER, ALERTS, WATCHLIST))
    )
