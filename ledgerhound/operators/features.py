"""Feature tables with one row per account, ``acct`` as the first column and ``acct_type`` as the last."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.functions.numbers import finite_or_zero, null_to_zero, ratio
from ledgerhound.functions.sides import RECV, SEND, SIDES
from ledgerhound.operators import measures
from ledgerhound.operators.channels import (
    channel_bit,
    count_channels,
    common_channel_bitmasks,
)
from ledgerhound.operators.counterparties import (
    drop_null_accounts,
    summarize_counterparties,
    aggregate_pairs,
)
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.ledger import (
    flag_transfers,
    to_legs,
    parse_and_fill_transfers,
)
from ledgerhound.rules import DEFAULT_RULES, LedgerRules
from ledgerhound.sources.tables import Inputs

# Columns of the basic feature table, in model input order.
AMOUNT_FEATURES = (
    "max_send_amt",
    "min_send_amt",
    "avg_send_amt",
    "max_recv_amt",
    "min_recv_amt",
    "avg_recv_amt",
    "total_send_amt",
    "total_recv_amt",
)

# Columns of the balanced and SMOTE feature tables, in model input order.
BEHAVIOUR_FEATURES = (
    "total_send_amt",
    "avg_send_amt",
    "std_send_amt",
    "max_send_amt",
    "min_send_amt",
    "send_count",
    "unique_recv_accts",
    "total_recv_amt",
    "avg_recv_amt",
    "std_recv_amt",
    "max_recv_amt",
    "min_recv_amt",
    "recv_count",
    "unique_send_accts",
    "night_send_count",
    "night_recv_count",
    "weekend_send_count",
    "weekend_recv_count",
    "self_txn_count",
    "self_txn_recv_count",
    "cross_bank_send_count",
    "cross_bank_recv_count",
    "foreign_send_count",
    "foreign_recv_count",
    "channel_diversity_send",
    "channel_diversity_recv",
    "first_send_date",
    "last_send_date",
    "first_recv_date",
    "last_recv_date",
    "top3_send_concentration",
    "top3_recv_concentration",
    "large_send_count",
    "large_recv_count",
    "small_send_count",
    "small_recv_count",
    "send_recv_ratio",
    "send_recv_count_ratio",
    "avg_txn_per_acct",
    "txn_span",
    "txn_frequency",
    "night_ratio",
    "cross_bank_ratio",
    "large_txn_ratio",
)


def basic_features(inputs: Inputs, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Build the eight amount features for every ledger account with one scan and one shuffle."""
    legs = to_legs(
        parse_and_fill_transfers(inputs.ledger, rules, skip_unreadable_amounts=True)
    )
    stats = [
        *measures.amount_stats(SEND),
        *measures.amount_stats(RECV),
        measures.min_account_type(rules),
    ]
    return (
        legs.groupBy("acct")
        .agg(*stats)
        .select("acct", *AMOUNT_FEATURES, "acct_type")
        .fillna(0)
    )


def balanced_features(inputs: Inputs, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Build the 44 behaviour features for every account in the ledger, alert list or watchlist.

    Unparseable amounts are treated as 0, and accounts with no type default to the home bank.
    """
    return build_behaviour_features(
        parse_and_fill_transfers(inputs.ledger, rules), inputs.listed_accounts(), rules
    )


def build_behaviour_features(
    transfers: DataFrame,
    listed_accounts: DataFrame | None = None,
    rules: LedgerRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the :func:`balanced_features` table from parsed transfers, separately for each ``by`` group.

    Accounts in ``listed_accounts`` get a row even without transfers. Send/receive ratios are 0 for
    accounts with no incoming transfers.
    """
    summary = LedgerSummary.of(
        pack_ids(transfers),
        None if listed_accounts is None else pack_ids(listed_accounts),
        rules,
        by,
    )
    return unpack_ids(summary.features(rules, by), like=transfers)


def smote_features(inputs: Inputs, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Build the 44 behaviour features for every ledger account, as defined by the SMOTE job.

    Unparseable amounts are skipped, the small-amount threshold has no floor, the date span includes
    both endpoints, and nulls are filled with 0 before the ratios are derived.
    """
    transfers = parse_and_fill_transfers(
        inputs.ledger, rules, skip_unreadable_amounts=True
    )
    profile = LedgerSummary.of(
        pack_ids(transfers), rules=replace(rules, small_floor=None)
    ).profile()
    filled = profile.fillna(
        0, ["total_send_amt", "total_recv_amt", "first_send_date", "last_send_date"]
    )
    derived = filled.withColumns(
        flow_ratios() | send_frequency_features(extra_days=1) | send_ratios()
    )
    return unpack_ids(_select_feature_columns(derived), like=transfers)


class LedgerSummary(NamedTuple):
    """Intermediate aggregates for building features: account totals, pair totals and uncommon channels."""

    activity: DataFrame
    pairs: DataFrame
    channels: DataFrame

    @classmethod
    def of(
        cls,
        transfers: DataFrame,
        listed_accounts: DataFrame | None = None,
        rules: LedgerRules = DEFAULT_RULES,
        by: Sequence[str] = (),
    ) -> "LedgerSummary":
        """Summarize parsed transfers, computing all mergeable account metrics in a single aggregation."""
        legs = to_legs(
            flag_transfers(transfers, rules).withColumn(
                "channel_bit", channel_bit(rules)
            )
        )
        account_rows = (
            legs if listed_accounts is None else union_all([legs, listed_accounts])
        )
        activity = account_rows.groupBy(*by, "acct").agg(
            *activity_aggregates(rules), *common_channel_bitmasks()
        )
        uncommon_channel_legs = legs.filter(
            ~F.col("channel_type").isin(*rules.channel_codes)
        )
        channels = uncommon_channel_legs.select(
            *by, "acct", "side", "channel_type"
        ).distinct()
        return cls(
            activity, aggregate_pairs(drop_null_accounts(transfers), by), channels
        )

    def profile(self, by: Sequence[str] = ()) -> DataFrame:
        """Return each account's 36 base features and account type; null where undefined.

        The counterparty and channel aggregates are already partitioned by account, so the joins add no shuffle.
        """
        join_keys = [*by, "acct"]
        joined = self.activity.join(
            summarize_counterparties(self.pairs, by=by), join_keys, "left"
        )
        common_counts = {
            side: null_to_zero(F.bit_count(f"usual_channels_{side}")) for side in SIDES
        }
        diversity_cols = {
            f"channel_diversity_{side}": null_to_zero(f"channel_diversity_{side}")
            + common_counts[side]
            for side in SIDES
        }
        return joined.join(
            count_channels(self.channels, by), join_keys, "left"
        ).withColumns(diversity_cols)

    def features(
        self, rules: LedgerRules = DEFAULT_RULES, by: Sequence[str] = ()
    ) -> DataFrame:
        """Build the main feature table."""
        return finalize_features(self.profile(by), rules, by)


def activity_aggregates(rules: LedgerRules = DEFAULT_RULES) -> list[Column]:
    """Return account type and activity aggregates over flagged legs, excluding counterparty and channel features."""
    return [
        *measures.amount_stats(SEND),
        *measures.amount_stats(RECV),
        *measures.timing_counts(),
        *measures.category_counts(),
        *measures.activity_dates(),
        *measures.size_counts(),
        measures.min_account_type(rules),
    ]


def finalize_features(
    profile: DataFrame, rules: LedgerRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Build the main feature table from the base features. Nulls are filled after the ratios are derived."""
    derived = profile.withColumns(
        flow_ratios() | send_frequency_features() | send_ratios()
    )
    return _select_feature_columns(derived, by).fillna({"acct_type": rules.home_bank})


def flow_ratios() -> dict[str, Column]:
    """Return the ratios of outflow to inflow and to payee count; 0 where a total is null."""
    sent = F.col("total_send_amt")
    received = F.col("total_recv_amt")
    return {
        "send_recv_ratio": ratio(sent, received + 1),
        "send_recv_count_ratio": ratio(
            "send_count", F.when(received.isNotNull(), F.col("recv_count") + 1)
        ),
        "avg_txn_per_acct": ratio(sent, null_to_zero("unique_recv_accts") + 1),
    }


def send_frequency_features(extra_days: int = 0) -> dict[str, Column]:
    """Return the days from first to last sent transfer, plus ``extra_days``, and the daily send frequency."""
    span = null_to_zero(F.col("last_send_date") - F.col("first_send_date")) + extra_days
    return {"txn_span": span, "txn_frequency": ratio("send_count", span + 1)}


def send_ratios() -> dict[str, Column]:
    """Return the night, cross-bank and large shares of sent transfers, smoothed by adding 1 to the denominator."""
    smoothed_count = F.col("send_count") + 1
    return {
        "night_ratio": ratio("night_send_count", smoothed_count),
        "cross_bank_ratio": ratio("cross_bank_send_count", smoothed_count),
        "large_txn_ratio": ratio("large_send_count", smoothed_count),
    }


def clean_features(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Cast the named features to double, using 0 for missing columns, nulls, NaN and infinities."""
    cleaned_cols = {
        name: finite_or_zero(F.col(name).cast("double"))
        for name in feature_names
        if name in df.columns
    }
    return df.withColumns(dict.fromkeys(feature_names, F.lit(0.0)) | cleaned_cols)


def _select_feature_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.selectExpr(*by, "acct", *BEHAVIOUR_FEATURES, "acct_type").fillna(0)
