"""Point-in-time behaviour features for multiple cutoff days, computed with one shuffle of the ledger.

A transfer contributes to every cutoff on or after its date. In a large ledger most accounts appear
about once per input partition, so map-side aggregation would only turn each per-cutoff copy into a
wider row. Instead, legs are repartitioned by account once and exploded by cutoff after the shuffle.
Hot accounts are handled separately: they would overload one task, and do benefit from map-side aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.ids import pack_ids
from ledgerhound.functions.money import money_mean, money_sum
from ledgerhound.functions.sides import SIDES, count_legs
from ledgerhound.operators.counterparties import concentration_ratios, degree_aggregates
from ledgerhound.operators.features import (
    activity_aggregates,
    build_behaviour_features,
    finalize_features,
)
from ledgerhound.operators.joins import MAX_SHARDS
from ledgerhound.operators.ledger import flag_transfers, is_large, is_small, to_legs
from ledgerhound.parallelism import coalesce_for_summary, shuffle_partitions
from ledgerhound.rules import DEFAULT_RULES, LedgerRules

# Accounts with at most this many legs are never treated as hot, regardless of their share of the ledger.
_HUB_LEGS = 250_000
_TOP_COUNTERPARTIES = 3
# Flags that do not depend on the cutoff. They are packed into a bitmask for the shuffle.
_FLAG_COLUMNS = (
    "is_night",
    "is_weekend",
    "is_self",
    "from_other_bank",
    "to_other_bank",
    "is_foreign",
)


def build_point_in_time_features(
    transfers: DataFrame, cutoffs: Column, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`build_behaviour_features` over parsed transfers as of each day in the ``cutoffs`` array.

    Amount thresholds use the mean amount as of each ``cutoff_day``. Account IDs are returned packed.
    """
    history = transfers.filter(F.col("txn_date") <= F.array_max(cutoffs))
    by = ["cutoff_day"]

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        return df.withColumn("cutoff_day", F.explode(cutoffs)).filter(
            "txn_date <= cutoff_day"
        )

    # Safe to broadcast: there is only one row per cutoff.
    means = F.broadcast(
        explode_cutoffs(transfers)
        .groupBy(*by)
        .agg(money_mean(F.col("txn_amt")).alias("ledger_mean"))
    )
    hot_ids = _find_hot_accounts(history)
    is_hot = F.col("acct").isin(*hot_ids.values())
    legs = _add_running_account_stats(
        to_legs(flag_transfers(pack_ids(history), rules)).filter(~is_hot)
    )
    features = finalize_features(
        _aggregate_by_cutoff(explode_cutoffs(legs).join(means, by, "left"), rules),
        rules,
        by,
    )
    if not hot_ids:
        return features
    hot_transfers = explode_cutoffs(
        pack_ids(
            history.filter(
                F.col("from_acct").isin(*hot_ids) | F.col("to_acct").isin(*hot_ids)
            )
        )
    )
    return features.unionByName(
        build_behaviour_features(
            hot_transfers.join(means, by, "left"), rules=rules, by=by
        ).filter(is_hot)
    )


def _find_hot_accounts(transfers: DataFrame) -> dict:
    """Map original to packed IDs for a bounded set of accounts that includes all those too large for one task."""
    ids = to_legs(transfers).select("acct")
    num_partitions = min(shuffle_partitions(transfers.sparkSession), MAX_SHARDS)
    key_hash = F.xxhash64("acct")
    (frequent_hashes,) = (
        coalesce_for_summary(ids.select(key_hash.alias("key")))
        .freqItems(["key"], 1 / num_partitions)
        .first()
    )
    hot_accounts = (
        ids.filter(key_hash.isin(frequent_hashes))
        .groupBy("acct")
        .count()
        .filter(F.col("count") > _HUB_LEGS)
    )
    return dict(
        pack_ids(hot_accounts.select(F.col("acct").alias("given"), "acct")).collect()
    )


def _add_running_account_stats(legs: DataFrame) -> DataFrame:
    """Repartition legs by account and add running statistics that can be reused for any cutoff.

    ``pair_amt`` is the running total with the counterparty, valid until the pair's ``next_date``.
    ``opens_channel`` marks the first use of a channel.
    """
    bitmask = sum(
        F.col(name).cast("int") * 2**bit for bit, name in enumerate(_FLAG_COLUMNS)
    ).alias("flags")
    projected = legs.select(
        "acct",
        "peer",
        "txn_amt",
        "txn_date",
        bitmask,
        "side",
        "own_type",
        "channel_type",
    )
    pair_window, channel_window = (
        Window.partitionBy("acct", "side", name).orderBy("txn_date")
        for name in ("peer", "channel_type")
    )
    pair_amt = money_sum(
        F.col("txn_amt"), pair_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return projected.repartition("acct").withColumns(
        {
            "pair_amt": F.when(F.col("peer").isNotNull(), pair_amt),
            "next_date": F.lead("txn_date").over(pair_window),
            "opens_channel": F.col("channel_type").isNotNull()
            & (F.row_number().over(channel_window) == 1),
        }
    )


def _aggregate_by_cutoff(legs: DataFrame, rules: LedgerRules) -> DataFrame:
    """Aggregate the base features per account and cutoff.

    The legs are already partitioned by account and every key includes it, so no shuffle is needed.
    """
    keys = ["acct", "cutoff_day"]
    mean = F.col("ledger_mean")
    flags = {
        name: F.getbit("flags", F.lit(bit)) == 1
        for bit, name in enumerate(_FLAG_COLUMNS)
    }
    # A pair's last leg on or before the cutoff holds the pair's total.
    is_last = F.col("next_date").isNull() | (F.col("next_date") > F.col("cutoff_day"))
    total = F.col("total_amt")
    rank = F.row_number().over(
        Window.partitionBy(*keys, "side").orderBy(total.desc_nulls_last())
    )
    channel_counts = [
        count_legs(side, "opens_channel").alias(f"channel_diversity_{side}")
        for side in SIDES
    ]
    return (
        legs.withColumn("total_amt", F.when(is_last, F.col("pair_amt")))
        .withColumn("top_amt", F.when(rank <= _TOP_COUNTERPARTIES, total))
        .withColumns(
            flags
            | {"is_large": is_large(mean, rules), "is_small": is_small(mean, rules)}
        )
        .groupBy(*keys)
        .agg(
            *activity_aggregates(rules),
            *degree_aggregates("total_amt"),
            *concentration_ratios(_TOP_COUNTERPARTIES),
            *channel_counts,
        )
    )
