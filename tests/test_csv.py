"""Tests for reading CSV inputs and writing results. The edge-case values are synthetic."""

import csv
import random
from itertools import batched

import pytest

from ledgerhound.sources.csv_files import InputError, read_csv
from tests.support import write_csv

ONE_LINE_VALUES = [
    *("007", " padded ", " ", " NA", "Null", "#1", "重送"),
    *("a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"'),
]
MULTILINE_VALUES = [
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    'quote"\n"break',
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "values",
    [ONE_LINE_VALUES, ONE_LINE_VALUES + MULTILINE_VALUES],
    ids=["one line", "multiline"],
)
def test_round_trip_preserves_values(spark, tmp_path, values, line_end):
    rows = [
        ("b", "extra", "a"),
        *((value, "x", value) for value in values),
        ("", "", ""),
        ("N/A", "", "None"),
    ]
    path = write_csv(tmp_path / "values.csv", rows, line_end, encoding="utf-8-sig")
    ordered_df = (
        read_csv(spark, path, ["a", "b"], row_number="ord").orderBy("ord").drop("ord")
    )
    assert (
        ordered_df.collect()
        == [(value, value) for value in values] + [(None, None)] * 2
    )


def test_single_column_preserves_blank_and_null_values(spark, tmp_path):
    path = write_csv(
        tmp_path / "list.csv", [["acct"], ["b"], [""], [" "], ["acct"], ["a"]]
    )
    rows = sorted(read_csv(spark, path, ["acct"], row_number="ord").collect())
    assert rows == [(1, "b"), (2, None), (3, " "), (4, "acct"), (5, "a")]


@pytest.mark.parametrize(
    "content, expected",
    [
        ("a\nb\n\nc\n", [("b",), (None,), ("c",)]),
        (
            'a,b\r\n1,"x\ny"\r\n2,p\n3,q\n4,r\r\n',
            [("1", "x\ny"), ("2", "p"), ("3", "q"), ("4", "r")],
        ),
        ("\n \na,b,a\r1\r\r \t\n,\n2,3,4", [("1", None), (None, None), ("2", "3")]),
        ('a,b\n5" disk,"x"y"z\n"",""""\n', [('5" disk', 'xy"z'), (None, '"')]),
    ],
    ids=[
        "blank record",
        "mixed line ends",
        "blank lines and short records",
        "ordinary quotes",
    ],
)
def test_parsing_does_not_drop_or_add_records(spark, tmp_path, content, expected):
    (tmp_path / "file.csv").write_bytes(content.encode())
    rows = read_csv(
        spark,
        str(tmp_path / "file.csv"),
        ["a", "b"][: len(expected[0])],
        row_number="ord",
    ).collect()
    assert sorted(rows) == [
        (row_number, *values) for row_number, values in enumerate(expected, 1)
    ]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("odd_value", ["plain", '5" disk'])
def test_large_file_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path, small_splits, odd_value
):
    ids = [odd_value, *(str(i * 7_919 % 3_001) for i in range(3_000))]
    path = tmp_path / "list.csv"
    path.write_text("\n".join(["acct", *ids]))
    assert len(read_csv(spark, str(path), ["acct"]).inputFiles()) == -(
        -path.stat().st_size // 1_500
    )
    assert sorted(
        read_csv(spark, str(path), ["acct"], row_number="ord").collect()
    ) == list(enumerate(ids, 1))


def test_multiline_values_can_span_input_splits(
    spark, tmp_path, small_splits, uncoalesced
):
    rng = random.Random(1)
    values = [
        "x" + "".join(rng.choices('ab,""\n\n\r ', k=rng.randint(0, 12)))
        for _ in range(1_500)
    ]
    values[700] = "a long value\n" * 600
    rows = list(batched(values, 2))
    for name, file_rows in (
        ("1.csv", rows[:500]),
        ("2.csv", []),
        ("3.csv", rows[500:]),
    ):
        write_csv(tmp_path / name, [("a", "b"), *file_rows], "\r\n")
    assert len(read_csv(spark, str(tmp_path), ["a", "b"]).inputFiles()) > 8
    numbered_df = read_csv(spark, str(tmp_path), ["a", "b"], row_number="ord")
    assert sorted(numbered_df.collect()) == [
        (row_number, *row) for row_number, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "place, line, fault",
    [
        (8, '1,"open', "a quote is never closed"),
        (900, "1,2,3", "the record has more fields than the header"),
    ],
)
def test_malformed_file_raises_with_line_number(
    spark, tmp_path, small_splits, place, line, fault
):
    lines = ["a,b", '1,"two', 'lines"', *["1,2"] * 1_000]
    lines[place - 1] = line
    (tmp_path / "bad.csv").write_text("\n".join(lines))
    with pytest.raises(InputError, match=f"bad.csv, line {place}: {fault}"):
        read_csv(spark, str(tmp_path / "bad.csv"), ["a"])


def test_rejects_mismatched_headers_across_files(spark, tmp_path):
    for name, header in (("1.csv", "ab"), ("2.csv", "ba")):
        write_csv(tmp_path / name, [header, "12"])
    with pytest.raises(InputError, match="line 1: the header differs"):
        read_csv(spark, str(tmp_path), ["a"])


def test_error_identifies_missing_file_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere.csv does not exist"):
        read_csv(spark, str(tmp_path / "nowhere.csv"), ["acct"])
    for rows in ([["Acct"], ["a"]], []):
        with pytest.raises(InputError, match=r"lacks the column\(s\) acct"):
            read_csv(spark, write_csv(tmp_path / f"{len(rows)}.csv", rows), ["acct"])
