"""Tests for writing and reading WARC archives. All pages and corrupt files defined here are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from ledgerhound.llm.queries import ARCHIVED_RECORDS_SQL, archive_round_trip
from ledgerhound.llm.warc import read_warc, write_warc
from ledgerhound.llm.warc_members import (
    GZIP_MAGIC,
    CorruptArchiveError,
    compress_record,
    read_range,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    random_words,
    make_pages_df,
    add_conflicting_columns,
)
from tests.support import assert_same_table, data_folder

LONG_PAGE = " ".join(random_words(1, 300_000))
HTMLS = [
    *EDGE_CASE_TEXTS,
    LONG_PAGE,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    LONG_PAGE,
    *["<p>hot</p>"] * 40,
]


def resource(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def read_blocks_by_range(archive: bytes, step: int) -> list[bytes]:
    ranges = (
        read_range(pa.BufferReader(archive), start, start + step, "x")
        for start in range(0, len(archive), step)
    )
    return [record.block for records in ranges for record in records]


@pytest.mark.parametrize("settings", ["uncoalesced", "without_broadcast"])
def test_every_page_round_trips_as_response_or_revisit(
    spark, tmp_path, request, settings
):
    request.getfixturevalue(settings)
    ids = [5 - i for i in range(len(HTMLS))]
    pages_df = add_conflicting_columns(
        make_pages_df(spark, HTMLS, ids), "payload", "original", "size"
    )
    pages_df.repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, html in zip(ids, HTMLS)
    ):
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert sorted(archive_round_trip(spark, str(tmp_path)).collect()) == expected


def test_sample_pages_match_reference_sql(spark):
    folder = data_folder("sf0.01")
    assert_same_table(
        archive_round_trip(spark, folder).toArrow(),
        run_corpus_sql(ARCHIVED_RECORDS_SQL, folder),
    )


def test_writes_standard_gzip_and_respects_min_revisit_bytes(spark, tmp_path):
    htmls = ["ab", "ab", "long one", "long one", "long one", "ab"]
    urls = [None, "a\r\nWARC-Type: x", *"cde", None]
    folder = tmp_path / "with space"
    assert (
        write_warc(
            make_pages_df(spark, htmls, [1, 2, 3, 4, None, 1], urls),
            str(folder),
            min_revisit_bytes=3,
        )
        == 6
    )
    content = b"".join(gzip.decompress(path.read_bytes()) for path in folder.iterdir())
    assert (content.count(b"WARC/1.1\r\n"), content.count(b"\nWARC-Type: revisit")) == (
        6,
        1,
    )
    records = read_warc(spark, str(folder), split_bytes=100).collect()
    assert sorted((row.headers["warc-target-uri"], row.payload) for row in records) == [
        ("a%20%20WARC-Type:%20x", b"ab"),
        *[("about:blank", b"ab")] * 2,
        ("c", b"long one"),
        ("d", b""),
        ("e", b"long one"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, ["again"]), str(folder))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), f"{tmp_path}/archives") == 0
    assert read_warc(spark, f"{tmp_path}/archives").collect() == []


@pytest.mark.parametrize("step", [1, 2, 61, 1_000, 10**6])
def test_each_record_belongs_to_exactly_one_range(step):
    blocks = [
        random.Random(size).randbytes(size) + GZIP_MAGIC * 2
        for size in (0, 5, 300, 40, 900)
    ]
    assert read_blocks_by_range(b"".join(map(resource, blocks)), step) == blocks


@pytest.mark.parametrize("step", [997, 30_000])
def test_nested_archive_members_are_not_read_as_records(step):
    nested_members = [
        resource(random.Random(seed).randbytes(2_000)) for seed in range(100)
    ]
    blocks = [b"before", b"".join(nested_members), b"between", nested_members[0]]
    archive = b"".join(
        gzip.compress(gzip.decompress(resource(block)), compresslevel=0)
        for block in blocks
    )
    assert sum(member in archive for member in nested_members) > 50
    assert read_blocks_by_range(archive, step) == blocks


@pytest.mark.parametrize("step", [100, 1_000, 10**6])
@pytest.mark.parametrize("place", [0, 1_500, 3_000])
def test_corrupt_or_truncated_archive_raises(step, place):
    archive = b"".join(
        resource(random.Random(seed).randbytes(200)) for seed in range(12)
    )
    for corrupt_archive in (
        archive[:place] + b"made-up damage" + archive[place + 14 :],
        archive[: place + 20],
    ):
        with pytest.raises(CorruptArchiveError, match="x: the member at byte"):
            read_blocks_by_range(corrupt_archive, step)
