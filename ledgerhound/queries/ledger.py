"""Row-level ledger queries and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.ledger import (
    flag_transfers,
    to_legs,
    parse_and_fill_transfers,
)
from ledgerhound.operators.quality import (
    NUMERIC_COLUMNS,
    count_coercions,
    find_duplicate_transfers,
    summarize_amount_bands,
)
from ledgerhound.queries import sql
from ledgerhound.sources.tables import LEDGER, LEDGER_COLUMNS, read_table

_FLAG_COLUMNS = (
    "from_acct to_acct txn_amt txn_date txn_hour is_night is_weekend is_self "
    "from_other_bank to_other_bank is_foreign is_large is_small"
).split()
_LEG_COLUMNS = (
    "acct",
    "side",
    "peer",
    "own_type",
    "peer_type",
    "txn_amt",
    "txn_date",
    "txn_time",
)


def typed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger with amounts, days and times cast to numbers; unparseable values become 0."""
    return parse_and_fill_transfers(read_table(spark, folder, LEDGER))


TYPED_LEDGER_SQL = (
    f"WITH {sql.LEDGER_VIEWS} SELECT {', '.join(LEDGER_COLUMNS)} FROM typed"
)


def flagged_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every transfer with night, weekend, self, cross-bank, foreign, large and small flags."""
    return flag_transfers(typed_ledger(spark, folder)).select(*_FLAG_COLUMNS)


FLAGGED_TRANSFERS_SQL = (
    f"WITH {sql.LEDGER_VIEWS} SELECT {', '.join(_FLAG_COLUMNS)} FROM flagged"
)


def account_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each transfer into two legs, one for the sender and one for the receiver."""
    return to_legs(typed_ledger(spark, folder)).select(*_LEG_COLUMNS)


ACCOUNT_LEGS_SQL = f"WITH {sql.LEDGER_VIEWS} SELECT {', '.join(_LEG_COLUMNS)} FROM legs"


def coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each numeric column that type coercion would silently replace or truncate."""
    return count_coercions(read_table(spark, folder, LEDGER))


COERCION_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count(text) AS null_rows, count(text) - count(value) AS non_numeric_rows,
       count(*) FILTER (value <> trunc(value)) AS fractional_rows,
       count(*) FILTER (value = trunc(value)) AS whole_rows, count(*) FILTER (value < 0) AS negative_rows
FROM (SELECT {name} AS text, {sql.number(name)} AS value FROM acct_transaction)"""
    for name in NUMERIC_COLUMNS
)


def amount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfer count and volume per amount band, with the ledger mean that defines the bands."""
    return summarize_amount_bands(flag_transfers(typed_ledger(spark, folder)))


AMOUNT_BAND_SUMMARY_SQL = f"""
WITH {sql.LEDGER_VIEWS}
SELECT CASE WHEN is_large THEN 'large' WHEN is_small THEN 'small' ELSE 'middle' END AS band,
       count(*) AS txn_count, {sql.total("txn_amt")} AS total_amt, ledger_mean
FROM flagged GROUP BY band, ledger_mean"""


def duplicate_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate rows. The ledger has no transfer ID, so every duplicate inflates the features."""
    return find_duplicate_transfers(read_table(spark, folder, LEDGER))


DUPLICATE_TRANSFERS_SQL = f"""
SELECT *, (copies - 1) * coalesce({sql.number("txn_amt")}, 0) AS excess_amt
FROM (SELECT *, count(*) AS copies FROM acct_transaction GROUP BY ALL) WHERE copies > 1"""
