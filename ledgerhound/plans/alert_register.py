"""Maintain a table with one row per alerted account, handling duplicate and out-of-order alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions.numbers import parse_integer
from ledgerhound.operators.accounts import distinct_accounts
from ledgerhound.operators.joins import join_lookup
from ledgerhound.sources.versioned import KeyedTable
from ledgerhound.workspace import materialize, scratch_scope


class AlertRegister:
    """Tracks each account's first and last alert day and its number of distinct alert days.

    The register is derived from a separate table of distinct alert days, so merges are idempotent:
    replaying a batch, even after a partial failure, produces the same register.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.days = KeyedTable(spark, f"{path}/days", ["acct", "day"])
        self.table = KeyedTable(spark, f"{path}/register", ["acct"])

    def read(self) -> DataFrame:
        """Read the current register. Accounts with no parseable date have null days and a count of 0."""
        return self.table.read()

    @scratch_scope()
    def merge(self, alerts_df: DataFrame) -> None:
        """Upsert a batch of alerts into the register."""
        parsed_df = alerts_df.filter("acct IS NOT NULL").select(
            "acct", parse_integer("alert_date").alias("day")
        )
        batch_df = materialize(parsed_df.distinct())
        self.days.upsert(batch_df.filter("day IS NOT NULL"))
        alert_days_df = join_lookup(
            self.days.read(), distinct_accounts(batch_df), "acct", "left_semi"
        )
        self.table.upsert(
            alert_days_df.unionByName(batch_df.filter("day IS NULL"))
            .groupBy("acct")
            .agg(
                F.min("day").alias("first_alert_day"),
                F.max("day").alias("last_alert_day"),
                F.count("day").alias("alert_day_count"),
            )
        )
