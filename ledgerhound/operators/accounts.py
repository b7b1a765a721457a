"""Identify known accounts, resolve their bank and flag their list memberships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.sides import RECV, SEND
from ledgerhound.operators.joins import union_all, with_group_aggregates
from ledgerhound.operators.ledger import to_legs
from ledgerhound.operators.measures import min_account_type
from ledgerhound.rules import DEFAULT_RULES, LedgerRules
from ledgerhound.sources.tables import Inputs


def distinct_accounts(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``acct`` values."""
    return df.select("acct").filter("acct IS NOT NULL").distinct()


def add_membership_flags(
    accounts_df: DataFrame, **account_lists: DataFrame
) -> DataFrame:
    """Add a boolean membership column for each named list to a table with one row per account."""
    entries_df = union_all(
        list_df.selectExpr("acct", f"true AS {name}")
        for name, list_df in account_lists.items()
    )
    flags_df = entries_df.groupBy("acct").agg(
        *(F.max(name).alias(name) for name in account_lists)
    )
    return accounts_df.join(flags_df, "acct", "left").fillna(False, list(account_lists))


def profile_membership(inputs: Inputs, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Return every known account with its sender, receiver, alert and watchlist flags and its lowest type code.

    The three tables are unioned and aggregated once instead of being joined.
    """
    return (
        _union_account_roles(inputs)
        .filter("acct IS NOT NULL")
        .groupBy("acct")
        .agg(*_role_flags(), min_account_type(rules))
    )


def _union_account_roles(inputs: Inputs) -> DataFrame:
    return union_all(
        [
            to_legs(inputs.ledger).select(
                "acct", F.col("side").alias("role"), "own_type"
            ),
            inputs.alerts.select("acct", F.lit("alert").alias("role")),
            inputs.watchlist.select("acct", F.lit("watch").alias("role")),
        ]
    )


def _role_flags() -> list[Column]:
    flag_names = {
        SEND: "is_sender",
        RECV: "is_receiver",
        "alert": "is_alerted",
        "watch": "is_watched",
    }
    return [
        F.bool_or(F.col("role") == role).alias(name)
        for role, name in flag_names.items()
    ]


def resolve_account_types(
    inputs: Inputs, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each known account to its lowest type code, defaulting to the home bank if it has none."""
    observed_type = F.col("acct_type")
    return profile_membership(inputs, rules).select(
        "acct",
        F.coalesce(observed_type, F.lit(rules.home_bank)).alias("acct_type"),
        observed_type.isNull().alias("is_default"),
    )


def list_raw_account_types(ledger_df: DataFrame) -> DataFrame:
    """List each account's raw type strings, with their occurrence counts and the number of distinct strings."""
    type_counts_df = (
        to_legs(ledger_df)
        .filter("own_type IS NOT NULL")
        .groupBy("acct", F.col("own_type").alias("type_text"))
        .agg(F.count("*").alias("occurrences"))
    )
    # Counting a column rather than rows gives both uses of type_counts_df the same plan, so they share one shuffle.
    return with_group_aggregates(
        type_counts_df,
        ["acct"],
        F.count_if(F.col("occurrences") > 0).alias("types_seen"),
    )


def summarize_watchlist_coverage(
    inputs: Inputs, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Count the watchlist's rows, accounts and alerted accounts by their status in the ledger."""
    entry_count = F.count_if(F.col("role") == "watch").alias("entries")
    watchlist_df = (
        _union_account_roles(inputs)
        .groupBy("acct")
        .agg(entry_count, *_role_flags(), min_account_type(rules))
        .filter("is_watched")
    )
    status = (
        F.when(F.col("acct").isNull(), "null_id")
        .when(~F.col("is_sender") & ~F.col("is_receiver"), "no_transfers")
        .when(F.col("acct_type") != rules.home_bank, "other_type")
        .otherwise("home_bank")
    )
    return watchlist_df.groupBy(status.alias("status")).agg(
        F.sum("entries").alias("row_count"),
        F.count("acct").alias("acct_count"),
        F.count(F.when(F.col("is_alerted"), F.col("acct"))).alias("alerted_count"),
    )
