import pytest

from ledgerhound.cli import resolve_preset, main
from ledgerhound.plans.custom import relay_features
from ledgerhound.sources.versioned import KeyedTable
from tests.support import collect_by_account, make_transfer, write_tables


def test_query_writes_result_to_output_path(spark, folders, tmp_path):
    main(
        [
            "query",
            "coercion_report",
            folders["generated"],
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 5


def test_streaming_scores_match_batch_scores_for_same_model(spark, folders, tmp_path):
    tables_dir = folders["generated"]
    model_path = f"{tmp_path}/model"
    main(["train", tables_dir, model_path, "--preset", "basic"])
    main(["score", tables_dir, model_path, f"{tmp_path}/scores", "--preset", "basic"])
    source_path = f"{tables_dir}/acct_transaction.parquet"
    main(
        [
            "stream",
            "scores",
            source_path,
            f"{tmp_path}/live",
            "--tables",
            tables_dir,
            "--model",
            model_path,
        ]
    )
    streaming_scores = (
        KeyedTable(spark, f"{tmp_path}/live/table", ["acct"])
        .read()
        .select("acct", "score")
        .collect()
    )
    assert streaming_scores and set(streaming_scores) < set(
        spark.read.parquet(f"{tmp_path}/scores").collect()
    )


def test_resolves_custom_preset_from_import_path(spark):
    assert (
        resolve_preset("ledgerhound.plans.custom:relay_preset").features
        is relay_features
    )


def test_parses_times_with_colons_only_when_flag_is_set(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", acct_transaction=[make_transfer("a", "b", time="09:30:00")]
    )
    for options, expected_count in (([], 1), (["--times-with-colons"], 0)):
        main(["features", tables_dir, f"{tmp_path}/store", *options])
        assert (
            collect_by_account(KeyedTable(spark, f"{tmp_path}/store", ["acct"]).read())[
                "a"
            ].night_send_count
            == expected_count
        )


def test_invalid_input_exits_with_clear_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="acct_transaction.csv does not exist"):
        main(["predict", str(tmp_path), f"{tmp_path}/results"])
    with pytest.raises(
        SystemExit, match="no query 'nothing'; choose from account_legs"
    ):
        main(["query", "nothing", str(tmp_path)])
