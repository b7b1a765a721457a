"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "  Two\tWORDS \r\n",
    "non\xa0breaking\u2003spaces\x1cand\x85separators\u2028stay inside words",
    "12 345 -- !!",
    "\x00nul\x00 and \ufeff mark \ufffd",
    "İstanbul ÀÉÎ straße ǅ 重送 😀 \U0010ffff",
    "a line\n\n \na line\na line \n \nend",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], ids=None, **columns
) -> DataFrame:
    """Build a documents DataFrame from ``texts`` and any extra string columns. ``ids`` default to the row indices."""
    table = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    table |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(table))


def make_pages_df(
    spark: SparkSession, htmls: Sequence[str | None], ids=None, urls=None
) -> DataFrame:
    urls = urls or [f"https://example.org/{index}" for index in range(len(htmls))]
    return make_documents_df(spark, htmls, ids, url=urls).toDF("page_id", "html", "url")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        dict.fromkeys(
            ["row", "findings", "count", "group", "odd.name", *names], F.lit("extra")
        )
    )


def run_corpus_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(statement).arrow())


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
