from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerhound.operators.joins import cogroup_in_tiles, join_lookup
from ledgerhound.operators.ranking import (
    add_row_numbers,
    add_running_totals,
    add_random_ranks,
)
from tests.support import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a tenth of the rest have a null key."""
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 10 != 1, F.col("id") % 500
    )
    return spark.range(0, 6_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, without_broadcast, how):
    lookup_df = spark.range(-1, 250).selectExpr("id AS key", "id * 2 AS value")
    expected_df = skewed.join(lookup_df, "key", how)
    assert Counter(
        join_lookup(skewed, lookup_df, "key", how)
        .select(*expected_df.columns)
        .collect()
    ) == Counter(expected_df.collect())


@pytest.mark.parametrize("row_type, table_type", [("int", "bigint"), ("bigint", "int")])
def test_int_and_bigint_keys_match_in_broadcast_and_salted_joins(
    spark, skewed, request, row_type, table_type
):
    df = skewed.withColumn("key", F.col("key").cast(row_type))
    lookup_df = spark.range(-1, 500).select(F.col("id").cast(table_type).alias("key"))
    broadcast_rows = Counter(join_lookup(df, lookup_df, "key").collect())
    request.getfixturevalue("without_broadcast")
    assert (
        Counter(join_lookup(df, lookup_df, "key").collect()) == broadcast_rows
        and broadcast_rows.total() == 5_600
    )


def test_rejects_incompatible_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="key is bigint against string"):
        join_lookup(skewed, spark.range(9).selectExpr("string(id) AS key"), "key")


def test_hot_key_is_distributed_across_partitions(
    spark, skewed, without_broadcast, uncoalesced
):
    joined_df = join_lookup(skewed, spark.range(-1, 500).toDF("key"), "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == -1}) >= 4
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_small_lookup_table_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(skewed, spark.range(9).toDF("key"), "key")
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, skewed):
    tiles_df = cogroup_in_tiles(
        skewed.filter("key < 3"), skewed, "key", 500, 400
    ).applyInArrow(
        lambda left, right: pa.table({"left": [len(left)], "right": [len(right)]}),
        "left long, right long",
    )
    sizes = tiles_df.collect()
    counts = skewed.filter("key < 3").groupBy("key").count().collect()
    assert sum(left * right for left, right in sizes) == sum(
        count**2 for _, count in counts
    )
    assert all(left < 600 and right < 500 for left, right in sizes)


def test_running_totals_continue_across_partitions(spark, uncoalesced):
    df = spark.range(300).withColumn("group", F.col("id") % 2)
    result = add_running_totals(
        df, [F.desc("id")], {"id": F.col("id")}, by=["group"]
    ).collect()
    for group in (0, 1):
        ids = range(298 + group, -1, -2)
        actual = {
            row.id: (row.running_id, row.total_id)
            for row in result
            if row.group == group
        }
        assert actual == {
            row_id: (total, sum(ids)) for row_id, total in zip(ids, accumulate(ids))
        }


def test_rows_are_numbered_without_gaps(spark, uncoalesced):
    numbered_df = add_row_numbers(spark.range(0, 700, 7), ["id"], "place")
    assert sorted(numbered_df.collect()) == [(7 * i, i + 1) for i in range(100)]


def test_random_ranks_depend_only_on_keys_and_seed(spark):
    def collect_ranks(num_partitions, seed):
        ranked_df = add_random_ranks(
            spark.range(0, 200, numPartitions=num_partitions), "id", seed
        )
        return [row.rank for row in sorted(ranked_df.collect())]

    baseline = collect_ranks(1, 1)
    assert sorted(baseline) == list(range(200)) != baseline
    assert baseline == collect_ranks(7, 1) != collect_ranks(1, 2)
