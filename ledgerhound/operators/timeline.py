"""Time-based account activity: rolling windows and rapid pass-through transfers.

Time is split into blocks, and rows near the end of a block are replicated into the next one.
Windows are partitioned by account and block over pre-aggregated rows, so partition size is bounded
by the block length even for high-volume accounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.clock import (
    SECONDS_PER_DAY,
    is_valid_time,
    seconds_since_midnight,
)
from ledgerhound.functions.ids import pack_ids, unpack_ids
from ledgerhound.functions.money import money_sum
from ledgerhound.functions.numbers import null_to_zero
from ledgerhound.functions.sides import RECV, SEND, count_legs, when_side
from ledgerhound.operators.counterparties import drop_null_accounts
from ledgerhound.operators.joins import union_all
from ledgerhound.operators.ledger import to_legs
from ledgerhound.operators.measures import volume_stats

# Block length in windows. About 1 / _WINDOWS_PER_BLOCK of the rows are replicated.
_WINDOWS_PER_BLOCK = 32


def rolling_activity(parsed_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute volume and distinct payer counts over the trailing ``days``, per account and active day.

    Transfers with a null date are excluded.
    """
    exploded_df = _explode_to_blocks(parsed_df, F.col("txn_date"), days - 1)
    legs_df = to_legs(exploded_df).select(
        "acct", "block", "txn_date", "side", "txn_amt"
    )
    daily_df = (
        union_all([legs_df, _payer_deltas(exploded_df, days)])
        .groupBy("acct", "block", "txn_date")
        .agg(
            *volume_stats(SEND),
            *volume_stats(RECV),
            F.sum("payer_change").alias("payer_change"),
        )
    )
    cumulative_window = Window.partitionBy("acct", "block").orderBy("txn_date")
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    is_active = F.col("send_count") + F.col("recv_count") > 0
    rolling_df = daily_df.select(
        "acct",
        "txn_date",
        F.sum("send_count").over(trailing_window).alias("send_count"),
        money_sum(F.col("total_send_amt"), trailing_window).alias("total_send_amt"),
        F.sum("recv_count").over(trailing_window).alias("recv_count"),
        money_sum(F.col("total_recv_amt"), trailing_window).alias("total_recv_amt"),
        null_to_zero(F.sum("payer_change").over(cumulative_window)).alias(
            "unique_send_accts"
        ),
        (
            is_active & (F.col("block") == _block_start(F.col("txn_date"), days - 1))
        ).alias("is_reported"),
    )
    return rolling_df.filter("is_reported").drop("is_reported")


def _payer_deltas(exploded_df: DataFrame, days: int) -> DataFrame:
    """Emit +1 on the day a payer enters an account's trailing window and -1 on the day it leaves."""
    payment_days_df = (
        drop_null_accounts(exploded_df)
        .groupBy(F.col("to_acct").alias("acct"), "block", "from_acct")
        .agg(F.sort_array(F.collect_set("txn_date")).alias("paid_on"))
        .select(
            "acct", "block", "paid_on", F.posexplode("paid_on").alias("place", "day")
        )
    )
    # If the previous payment is still in the window, defer the +1 until it expires to avoid double counting.
    entry_day = F.greatest("day", F.get("paid_on", F.col("place") - 1) + days)
    deltas = F.stack(F.lit(2), entry_day, F.lit(1), F.col("day") + days, F.lit(-1))
    return payment_days_df.select(
        "acct", "block", deltas.alias("txn_date", "payer_change")
    )


def count_pass_through(parsed_df: DataFrame, window_seconds: int = 3_600) -> DataFrame:
    """Count and sum the transfers each account sends within ``window_seconds`` after receiving money.

    Only positive-amount transfers between different accounts, with a date and a valid time, are included.
    """
    txn_time = F.col("txn_time")
    event_time = F.col("txn_date") * SECONDS_PER_DAY + seconds_since_midnight(txn_time)
    timestamped_df = parsed_df.filter("from_acct <> to_acct").withColumn(
        "moment", F.when((F.col("txn_amt") > 0) & is_valid_time(txn_time), event_time)
    )
    # Few legs share a timestamp, so aggregate after the single shuffle that the window already requires.
    per_second_df = (
        to_legs(
            _explode_to_blocks(
                pack_ids(timestamped_df), F.col("moment"), window_seconds
            )
        )
        .select(
            "acct",
            "block",
            "moment",
            "side",
            when_side(SEND, "txn_amt").alias("txn_amt"),
        )
        .repartition("acct", "block")
        .groupBy("acct", "block", "moment")
        .agg(*volume_stats(SEND), count_legs(RECV).alias("recv_count"))
    )
    cumulative_window = Window.partitionBy("acct", "block").orderBy("moment")
    last_recv_time = F.max(F.when(F.col("recv_count") > 0, F.col("moment"))).over(
        cumulative_window
    )
    sends_df = per_second_df.withColumn(
        "is_rapid", F.col("moment") - last_recv_time <= window_seconds
    ).filter(
        (F.col("send_count") > 0)
        & (F.col("block") == _block_start(F.col("moment"), window_seconds))
    )
    is_rapid = F.col("is_rapid")
    totals_df = sends_df.groupBy("acct").agg(
        F.sum("send_count").alias("send_count"),
        null_to_zero(F.sum(F.when(is_rapid, F.col("send_count")))).alias("rapid_count"),
        null_to_zero(money_sum(F.when(is_rapid, F.col("total_send_amt")))).alias(
            "rapid_amt"
        ),
    )
    return unpack_ids(totals_df, like=parsed_df)


def _block_start(event_time: Column, lookback: int) -> Column:
    block_length = _WINDOWS_PER_BLOCK * (lookback + 1)
    return event_time - F.pmod(event_time, F.lit(block_length))


def _explode_to_blocks(df: DataFrame, event_time: Column, lookback: int) -> DataFrame:
    """Explode each row into its own ``block`` and, if within ``lookback``, the next. Drop rows with a null time."""
    first_block = _block_start(event_time, lookback)
    last_block = _block_start(event_time + lookback, lookback)
    blocks = F.when(first_block == last_block, F.array(first_block)).when(
        first_block < last_block, F.array(first_block, last_block)
    )
    return df.withColumn("block", F.explode(blocks))
