"""Test shard assignment against the optimal contiguous partitioning, computed by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from ledgerhound.llm.queries import shard_manifest
from ledgerhound.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import data_folder

VARIED = [
    f"{number} " + "é" * int(random.Random(number).paretovariate(1.2) * 20)
    for number in range(400)
]
CORPORA = {
    "varied": (VARIED + EDGE_CASE_TEXTS, 7),
    "a third are copies": (VARIED + ["hot text " * 20] * 200, 16),
    "one very long text": (VARIED[:40] + ["x" * 2_000_000], 5),
    "equal sizes": ([f"{number:03}" for number in range(100)], 16),
    "fewer groups than shards": (["a", "a", None, "", "b"], 16),
    "one shard": (VARIED[:10], 1),
}


def min_shard_capacity(texts: list[bytes], num_shards: int) -> int:
    groups = sorted(
        Counter(texts).items(), key=lambda group: hashlib.sha256(group[0]).digest()
    )
    dp = prefix_sums = [
        0,
        *accumulate((len(text) + 1) * count for text, count in groups),
    ]
    for _ in range(num_shards - 1):
        dp = [
            min(max(dp[j], total - prefix_sums[j]) for j in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return dp[-1]


@pytest.mark.parametrize("name", CORPORA)
def test_minimizes_largest_shard_size(spark, uncoalesced, name):
    texts, num_shards = CORPORA[name]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, texts), "size", "shard", "place"
    )
    rows = sorted(assign_shards(documents_df, num_shards, cells_per_look=16).collect())
    encoded = [(text or "").encode() for text in texts]
    assert [row[:3] for row in rows] == [
        (i, len(text) + 1, zlib.crc32(text)) for i, text in enumerate(encoded)
    ]
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(min(num_shards, len(set(encoded)))))
    assert len({(text, row.shard) for text, row in zip(encoded, rows)}) == len(
        set(encoded)
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    assert max(
        sum(row.size for row in shard) for shard in rows_by_shard.values()
    ) == min_shard_capacity(encoded, num_shards)


def test_sample_corpus_shards_are_balanced(spark):
    sizes = dict(
        shard_manifest(spark, data_folder("sf0.1"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )


def test_written_shards_match_manifest_and_preserve_columns(
    spark, tmp_path, uncoalesced
):
    documents_df = make_documents_df(
        spark, ["a", "a", None, *VARIED], [1, 1, None, *range(2, 402)]
    )
    documents_df = add_conflicting_columns(documents_df, "size", "shard")
    write_shards(documents_df, f"{tmp_path}/shards", 3)
    assert Counter(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard").collect()
    ) == Counter(documents_df.drop("shard").collect())
    written_rows = [
        (shard, doc_id)
        for shard in range(3)
        for part_file in sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        for doc_id in pq.ParquetFile(part_file).read()["doc_id"].to_pylist()
    ]
    assert (
        written_rows
        == assign_shards(documents_df, 3)
        .orderBy("shard", "slot")
        .select("shard", "doc_id")
        .collect()
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
