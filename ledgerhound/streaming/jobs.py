"""Streaming jobs that apply the batch operators to a stream of raw, string-typed ledger rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.clock import is_night
from ledgerhound.functions.money import money_sum
from ledgerhound.functions.sides import RECV, SEND, when_side
from ledgerhound.models.forest_model import StoredForest
from ledgerhound.operators.accounts import distinct_accounts
from ledgerhound.operators.alerts import get_alert_days, build_alert_notifications
from ledgerhound.operators.counterparties import (
    PAIR_KEYS,
    drop_null_accounts,
    degree_aggregates,
)
from ledgerhound.operators.features import AMOUNT_FEATURES, BEHAVIOUR_FEATURES
from ledgerhound.operators.joins import join_lookup, union_all
from ledgerhound.operators.ledger import (
    parse_transfers,
    to_legs,
    parse_and_fill_transfers,
)
from ledgerhound.operators.measures import (
    activity_dates,
    amount_stats,
    merge_amount_stats,
    volume_stats,
)
from ledgerhound.operators.predictions import DEFAULT_THRESHOLD, DecisionThreshold
from ledgerhound.rules import DEFAULT_RULES, LedgerRules
from ledgerhound.streaming.io import Sink, StreamJob
from ledgerhound.workspace import materialize


def ingest_ledger(
    ledger: DataFrame, sink: Sink, rules: LedgerRules = DEFAULT_RULES
) -> StreamJob:
    """Parse every transfer and append it to a typed ledger table."""
    return sink.append(parse_and_fill_transfers(ledger, rules))


def notify_alert_contacts(
    ledger: DataFrame, alerts: DataFrame, sink: Sink
) -> StreamJob:
    """Append a notification for every transfer that involves an already flagged account.

    The join runs per micro-batch so that each batch's hot keys can be detected and spread across partitions.
    """
    alert_days = materialize(get_alert_days(alerts))
    return sink.append_each(
        ledger,
        lambda batch_df: build_alert_notifications(
            parse_transfers(batch_df), alert_days
        ),
    )


def track_account_features(ledger: DataFrame, sink: Sink) -> StreamJob:
    """Maintain each account's amount statistics, exact counterparty counts and activity dates.

    Each distinct account pair is a separate key in the state store, so the per-account state
    has a fixed size regardless of the number of counterparties.
    """
    legs = to_legs(parse_and_fill_transfers(ledger)).select(
        "acct", "side", "txn_amt", "txn_date"
    )
    pairs = drop_null_accounts(ledger).select(*PAIR_KEYS)
    new_pairs = pairs.mapInArrow(_deduplicate_locally, pairs.schema).dropDuplicates()
    totals_df = (
        union_all([legs, to_legs(new_pairs).select("acct", "side", "peer")])
        .groupBy("acct")
        .agg(
            *amount_stats(SEND),
            *amount_stats(RECV),
            *degree_aggregates(),
            *activity_dates()
        )
    )
    feature_columns = [name for name in BEHAVIOUR_FEATURES if name in totals_df.columns]
    return sink.upsert(totals_df.select("acct", *feature_columns).fillna(0), ["acct"])


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to reduce shuffle skew, since streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def monitor_watchlist(
    ledger: DataFrame,
    watchlist: DataFrame,
    sink: Sink,
    rules: LedgerRules = DEFAULT_RULES,
) -> StreamJob:
    """Maintain daily volumes and night-time send counts per watchlist account, updating them as late data arrives.

    No state is stored for other accounts, so the job can resume only with the same watchlist.
    """
    watchlist_accounts = sink.pin("watchlist", distinct_accounts(watchlist))
    key = ["acct", "txn_date"]
    night_send_count = F.count_if(
        when_side(SEND, is_night(F.col("txn_time"), rules))
    ).alias("night_send_count")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        legs = join_lookup(
            to_legs(parse_and_fill_transfers(batch_df, rules)),
            watchlist_accounts,
            "acct",
            "left_semi",
        )
        return legs.groupBy(*key).agg(
            *volume_stats(SEND), *volume_stats(RECV), night_send_count
        )

    metric_columns = [
        "send_count",
        "total_send_amt",
        "recv_count",
        "total_recv_amt",
        "night_send_count",
    ]
    merge_exprs = [
        (money_sum if name.endswith("_amt") else F.sum)(F.col(name)).alias(name)
        for name in metric_columns
    ]
    return sink.accumulate(ledger, key, aggregate_batch, merge_exprs)


def rescore_watchlist(
    ledger: DataFrame,
    watchlist: DataFrame,
    model_path: str,
    sink: Sink,
    threshold: DecisionThreshold = DEFAULT_THRESHOLD,
) -> StreamJob:
    """Rescore watchlist accounts on each new transfer, using a saved model trained on the amount features.

    No state is stored for other accounts, so the job can resume only with the same watchlist.
    """
    model = StoredForest.load(ledger.sparkSession, model_path)
    watchlist_accounts = sink.pin("watchlist", distinct_accounts(watchlist))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        legs = join_lookup(
            to_legs(parse_and_fill_transfers(batch_df, skip_unreadable_amounts=True)),
            watchlist_accounts,
            "acct",
            "left_semi",
        )
        return legs.groupBy("acct").agg(*amount_stats(SEND), *amount_stats(RECV))

    def rescore(totals_df: DataFrame) -> DataFrame:
        return model.score_table(
            totals_df.fillna(0), keep=totals_df.columns
        ).withColumn("label", threshold.decide())

    job = sink.accumulate(
        ledger,
        ["acct"],
        aggregate_batch,
        merge_amount_stats(SEND) + merge_amount_stats(RECV),
        rescore,
    )
    return StreamJob(
        job.query, lambda: job.read().select("acct", *AMOUNT_FEATURES, "score", "label")
    )
