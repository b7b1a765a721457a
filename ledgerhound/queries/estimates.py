"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators.ledger import parse_transfers
from ledgerhound.operators.sketches import (
    estimate_amount_quantiles,
    estimate_degrees,
    find_heavy_hitters,
)
from ledgerhound.sources.tables import LEDGER, read_table


def approx_distinct_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct payees and payers per account."""
    return estimate_degrees(read_table(spark, folder, LEDGER))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount percentiles per currency, which are more robust size thresholds than the ledger mean."""
    return estimate_amount_quantiles(parse_transfers(read_table(spark, folder, LEDGER)))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that send or receive at least 0.2% of all transfers."""
    return find_heavy_hitters(read_table(spark, folder, LEDGER))
