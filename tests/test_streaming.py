"""Each streaming job must match its batch equivalent after restarting from an uncommitted micro-batch."""

import pyarrow.parquet as pq
import pytest

from ledgerhound.models.forest_model import StoredForest
from ledgerhound.operators.features import AMOUNT_FEATURES, basic_features
from ledgerhound.plans.presets import BASIC
from ledgerhound.plans.training import train_and_save
from ledgerhound.queries import streams
from ledgerhound.queries.ledger import TYPED_LEDGER_SQL
from ledgerhound.sources.csv_files import InputError
from ledgerhound.sources.tables import LEDGER, WATCHLIST, read_inputs
from ledgerhound.sources.versioned import VersionedFolder
from ledgerhound.streaming import jobs
from ledgerhound.streaming.io import Sink, read_ledger_stream
from tests.awkward import TABLES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_table,
    make_transfer,
)


@pytest.fixture
def inputs(spark, folders):
    return read_inputs(spark, folders["awkward"])


@pytest.fixture
def run_with_a_stop(spark, tmp_path):
    """Stream the edge-case ledger in three files, deleting the second micro-batch's commit to force a replay."""
    source_dir = tmp_path / "arrivals"
    sink = Sink(str(tmp_path / "store"))
    source_dir.mkdir()

    def run(start_job):
        for file_ids in ((0, 1), (2,)):
            for file_id in file_ids:
                pq.write_table(
                    make_arrow_table(LEDGER, TABLES[LEDGER][file_id::3]),
                    source_dir / f"{file_id}.parquet",
                )
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "store/progress/commits" / commit_file).unlink(
                    missing_ok=file_ids == (0, 1)
                )
            result_df = start_job(
                read_ledger_stream(spark, str(source_dir), files_per_batch=1), sink
            ).finish()
        return result_df

    return run


def test_ingest_writes_each_row_exactly_once(run_with_a_stop, folders):
    assert_matches_sql(
        run_with_a_stop(jobs.ingest_ledger), TYPED_LEDGER_SQL, folders["awkward"]
    )


def test_account_features(run_with_a_stop, folders):
    assert_matches_sql(
        run_with_a_stop(jobs.track_account_features),
        streams.RUNNING_FEATURES_SQL,
        folders["awkward"],
    )


def test_daily_activity(run_with_a_stop, inputs, folders, tmp_path):
    result_df = run_with_a_stop(
        lambda ledger, sink: jobs.monitor_watchlist(ledger, inputs.watchlist, sink)
    )
    assert_matches_sql(
        result_df, streams.WATCHLIST_DAILY_ACTIVITY_SQL, folders["awkward"]
    )
    assert not (tmp_path / "store/progress/state").exists()


def test_daily_activity_without_broadcast_join(
    run_with_a_stop, inputs, folders, tmp_path, without_broadcast
):
    test_daily_activity(run_with_a_stop, inputs, folders, tmp_path)


def test_restart_rejects_changed_watchlist(
    spark, run_with_a_stop, inputs, table, tmp_path
):
    run_with_a_stop(
        lambda ledger, sink: jobs.monitor_watchlist(ledger, inputs.watchlist, sink)
    )
    updated_df = inputs.watchlist.union(table([(99, "added")], WATCHLIST))
    with pytest.raises(InputError, match="watchlist has changed"):
        jobs.monitor_watchlist(
            read_ledger_stream(spark, f"{tmp_path}/arrivals"),
            updated_df,
            Sink(f"{tmp_path}/store"),
        )


def test_appended_batches_are_compacted_periodically(spark, tmp_path):
    for file_id in range(7):
        pq.write_table(
            make_arrow_table(LEDGER, [make_transfer(str(file_id), None)]),
            tmp_path / f"{file_id}.parquet",
        )
    ledger = read_ledger_stream(spark, f"{tmp_path}/*.parquet", files_per_batch=1)
    sink_dir = f"{tmp_path}/store"
    result_df = (
        Sink(sink_dir)
        .append_each(ledger, lambda df: df.select("from_acct"), merge_every=2)
        .finish()
    )
    assert sorted(acct for (acct,) in result_df.collect()) == list("0123456")
    assert [
        version.number
        for version in VersionedFolder(spark, f"{sink_dir}/table").current()
    ] == [4, 6, 7]


def test_alert_contacts(run_with_a_stop, inputs, folders):
    result_df = run_with_a_stop(
        lambda ledger, sink: jobs.notify_alert_contacts(ledger, inputs.alerts, sink)
    )
    assert_matches_sql(result_df, streams.ALERT_CONTACTS_SQL, folders["awkward"])


def test_streaming_scores_match_batch_scores(spark, run_with_a_stop, inputs, tmp_path):
    model_path = str(tmp_path / "model")
    train_and_save(inputs, BASIC, model_path)
    result_df = run_with_a_stop(
        lambda ledger, sink: jobs.rescore_watchlist(
            ledger, inputs.watchlist, model_path, sink
        )
    )
    watchlist_features_df = basic_features(inputs).join(
        inputs.watchlist, "acct", "left_semi"
    )
    expected_df = StoredForest.load(spark, model_path).score_table(
        watchlist_features_df, ["acct", *AMOUNT_FEATURES]
    )
    assert result_df.count() == 4
    assert_same_table(
        result_df.toArrow(),
        expected_df.withColumn("label", BASIC.cut.decide()).toArrow(),
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, folders, tmp_path
):
    original_conf = spark.conf.getAll
    ledger = read_ledger_stream(spark, f"{folders['awkward']}/{LEDGER}.parquet")
    jobs.track_account_features(ledger, Sink(str(tmp_path))).finish()
    assert "RocksDBStateStoreProvider" in (tmp_path / "progress/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_empty_source_produces_empty_tables(spark, inputs, tmp_path):
    (tmp_path / "arrivals").mkdir()
    ledger = read_ledger_stream(spark, f"{tmp_path}/arrivals")
    running_jobs = [
        jobs.ingest_ledger(ledger, Sink(f"{tmp_path}/ledger")),
        jobs.track_account_features(ledger, Sink(f"{tmp_path}/features")),
        jobs.notify_alert_contacts(ledger, inputs.alerts, Sink(f"{tmp_path}/notices")),
    ]
    assert [job.finish().collect() for job in running_jobs] == [[], [], []]
