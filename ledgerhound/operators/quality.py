"""Data quality checks to run on the ledger before building features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.money import money_sum
from ledgerhound.functions.numbers import number, null_to_zero
from ledgerhound.operators.joins import union_all
from ledgerhound.sources.tables import LEDGER_COLUMNS

NUMERIC_COLUMNS = ("txn_amt", "txn_date", "txn_time", "from_acct_type", "to_acct_type")


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each named table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_coercions(ledger: DataFrame) -> DataFrame:
    """Count the values that type coercion replaces or truncates in each numeric column of the raw ledger."""
    parsed = ledger.withColumns(
        {f"{name}_value": number(name) for name in NUMERIC_COLUMNS}
    )
    reports = []
    for name in NUMERIC_COLUMNS:
        raw_value = F.col(name)
        value = F.col(f"{name}_value")
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(raw_value.isNull()).alias("null_rows"),
                (F.count(raw_value) - F.count(value)).alias("non_numeric_rows"),
                F.count_if(value != F.rint(value)).alias("fractional_rows"),
                F.count_if(value == F.rint(value)).alias("whole_rows"),
                F.count_if(value < 0).alias("negative_rows"),
            )
        )
    return parsed.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def find_duplicate_transfers(ledger: DataFrame) -> DataFrame:
    """Return duplicate rows in the raw ledger, with the excess amount that the duplicates add."""
    copies = F.col("copies")
    return (
        ledger.groupBy(*LEDGER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(copies > 1)
        .withColumn("excess_amt", (copies - 1) * null_to_zero(number("txn_amt")))
    )


def summarize_amount_bands(flagged_transfers: DataFrame) -> DataFrame:
    """Count and sum the flagged transfers in the large, middle and small amount bands."""
    band = (
        F.when(F.col("is_large"), "large")
        .when(F.col("is_small"), "small")
        .otherwise("middle")
    )
    return flagged_transfers.groupBy(band.alias("band")).agg(
        F.count("*").alias("txn_count"),
        money_sum(F.col("txn_amt")).alias("total_amt"),
        F.max("ledger_mean").alias("ledger_mean"),
    )


def daily_control_totals(transfers: DataFrame) -> DataFrame:
    """Compute daily reconciliation totals for parsed transfers: row count, total amount and distinct senders."""
    return transfers.groupBy("txn_date").agg(
        F.count("*").alias("txn_count"),
        money_sum(F.col("txn_amt")).alias("total_amt"),
        F.count_distinct("from_acct").alias("sender_count"),
    )
