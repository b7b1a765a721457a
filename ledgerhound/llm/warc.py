"""Write web pages to WARC archives (ISO 28500), and read archives in parallel with multiple splits per file.

Each record is a separate gzip member. A read task receives a byte range of a file, finds the first
member that starts within it, and reads until a member starts past its end. Tasks open files through
PyArrow, so the directory must be on a filesystem accessible to both Spark and PyArrow.
"""

import base64
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerhound.llm.columns import sanitize_text
from ledgerhound.llm.warc_members import (
    WarcRecord,
    compress_record,
    read_range,
    split_message,
)
from ledgerhound.operators.joins import join_lookup, union_all
from ledgerhound.sources.files import Location
from ledgerhound.workspace import materialize

SPLIT_BYTES = 32 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_PAGE_URN = "urn:page:"
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 2_000


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    the response record, and its duplicates become revisit records. Null html becomes an empty payload,
    a null url becomes ``about:blank``, and control characters in a url become ``%20``. A page with a
    null id is always a response. Rows that share an id must be identical and produce duplicate records.
    """
    location = Location(pages_df.sparkSession, output_dir)
    if location.names():
        raise FileExistsError(f"{output_dir} is not empty")
    uri = location.uri()
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    target_uri = F.coalesce(
        F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
    )
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(target_uri).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    revisits_df = materialize(_find_revisits(pages_df, min_revisit_bytes))
    responses_df = join_lookup(
        pages_df, revisits_df.select("page_id"), "page_id", "left_anti"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        yield pa.record_batch(
            {
                "records": [
                    _write_part(uri, (_build_page_record(date, **row) for row in rows))
                ]
            }
        )

    counts_df = union_all([responses_df, revisits_df]).mapInArrow(
        write_partition, "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of the ``.warc.gz`` files at ``path`` in splits of ``split_bytes``.

    Each row contains the record's ``file`` and ``offset``, its ``headers`` and ``http_headers`` keyed by
    lowercase name, its ``payload``, and the payload's base32 SHA-1 as ``payload_digest``. A corrupt or
    truncated member fails the job; no record is skipped. A directory without archives yields no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .where("length > 0")
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.select(
        F.col("_metadata.file_path").alias("file"), split_starts.alias("start")
    )
    (total_bytes,) = files_df.agg(F.sum("length")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // split_bytes
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_batches(
                split["file"], split["start"], split["start"] + split_bytes
            )

    return splits_df.repartition(num_partitions).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`write_warc`. Return null for any other id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages whose payload duplicates that of a page with a smaller id, omitting the payload column."""
    digests_df = pages_df.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_bytes)
    ).select(
        "page_id",
        "url",
        # Deduplicate on SHA-256, since the SHA-1 stored in WARC records is vulnerable to collision attacks.
        F.unhex(F.sha2("payload", 256)).alias("content"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
    )
    digests_df = materialize(digests_df)
    original = F.min(F.struct("page_id", "url")).alias("original")
    copy_count = F.count("*").alias("copies")
    originals_df = (
        digests_df.groupBy("content")
        .agg(original, copy_count)
        .where("copies > 1")
        .drop("copies")
    )
    return (
        join_lookup(digests_df, originals_df, "content")
        .where("page_id <> original.page_id")
        .drop("content")
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes | None,
    sha1: bytes | None,
    size: int | None,
    original: dict | None,
) -> bytes:
    """Build a response record with its payload, or a revisit record for ``original`` with only the HTTP headers."""
    if original is None:
        sha1 = hashlib.sha1(payload).digest()
        size = len(payload)
    record_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, url + sha1.hex()).urn
        if page_id is None
        else f"{_PAGE_URN}{page_id}"
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{_PAGE_URN}{original['page_id']}>"
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        headers["WARC-Refers-To-Date"] = date
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    return compress_record(headers, http_headers.encode() + (payload or b""))


def _write_part(output_uri: str, members: Iterator[bytes]) -> int:
    """Write a task's gzip members, if any. The part file appears only once complete, and a retry overwrites it."""
    first_member = next(members, None)
    if first_member is None:
        return 0
    fs, output_dir = FileSystem.from_uri(output_uri)
    temp_path = posixpath.join(output_dir, f".{uuid.uuid4().hex}.draft")
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in chain([first_member], members):
            file.write(member)
            count += 1
    fs.move(
        temp_path,
        posixpath.join(
            output_dir, f"part-{TaskContext.get().partitionId():05}.warc.gz"
        ),
    )
    return count


def _read_batches(file_uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(file_uri)
    rows, buffered_bytes = [], 0
    with fs.open_input_file(path) as file:
        for record in read_range(file, start, end, file_uri):
            rows.append(_record_to_row(file_uri, record))
            buffered_bytes += len(record.block) + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(file_uri: str, record: WarcRecord) -> dict:
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    http_headers, payload = (
        split_message(record.block) if is_http else (None, record.block)
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return dict(
        zip(
            RECORD_SCHEMA.names,
            (file_uri, record.offset, record.headers, http_headers, payload, digest),
        )
    )
