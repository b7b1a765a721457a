"""Strict, parallel reader for CSV files with headers. Reads values as strings and fails on malformed input.

Spark's CSV reader skips blank records, tolerates unclosed quotes, and reads each file in a single
task in multiline mode. This module instead reads the files as text lines, which can be distributed
across any number of tasks, and parses them with column expressions. A second scan, to reassemble
multiline records, runs only if a line ends inside quotes.

LF, CRLF and CR all terminate a record. A quote opens a quoted value only at the start of a field, the
value ends at the next unescaped (not doubled) quote, and any other quote is a literal character.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhound.sources.files import Location
from ledgerhound.workspace import materialize

# Strings that represent a missing value in the bank's files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))([^,]*+)'
# Identifies a file split: the lines that one task reads in order, which have consecutive ``_id`` values.
_SPLIT_KEYS = ("_file", "_start")


class InputError(ValueError):
    """Raised for invalid job input, such as a missing file or column."""


def null_if_missing(
    text: Column, null_markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace values that exactly match one of ``null_markers`` with null."""
    return F.when(~text.isin(*null_markers), text)


def split_record(text: Column) -> Column:
    """Split a record into an array of unquoted fields. All quotes in the record must be closed."""
    quoted, suffixes = (
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(rf"\G{_FIELD},"), group)
        for group in (1, 2)
    )
    fields = F.zip_with(
        quoted,
        suffixes,
        lambda value, suffix: F.concat(
            F.replace(value, F.lit('""'), F.lit('"')), suffix
        ),
    )
    return F.when(text.contains('"'), fields).otherwise(F.split(text, ","))


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    row_number: str | None = None,
    null_markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read and materialize ``columns``, by name, from a CSV file or a directory of files with the same header.

    Short records are padded with nulls. A blank line counts as a record only in a single-column file. An
    unclosed quote or a record with too many fields raises :class:`InputError` with its file and line.
    If set, ``row_number`` names an extra column holding each record's 1-based position, in file name order.
    """
    if not Location(spark, path).exists():
        raise InputError(f"The input file {path} does not exist")
    lines = _read_lines(spark, path)
    header_row = lines.filter(~_is_blank()).select(split_record(F.col("_text"))).first()
    layout = _CsvLayout(header_row[0] if header_row else [], columns, null_markers)
    if missing_columns := [name for name in columns if name not in layout.header]:
        raise InputError(
            f"{path} lacks the column(s) {', '.join(missing_columns)}; its header is {layout.header}"
        )

    records = materialize(
        layout.parse(lines, "_opens", "_stays_open"), compression="zstd"
    )
    line_splits = record_splits = _describe_splits(records)
    if any(split.opens for split in line_splits):
        records = _merge_multiline_records(lines, records, line_splits, layout)
        record_splits = _describe_splits(records)
    header_ids = _validate_splits(record_splits, line_splits)
    records = records.filter(
        F.col("_is_record") & ~F.col("_id").isin(list(header_ids.values()))
    )
    return (
        records.select(*columns)
        if row_number is None
        else _add_row_numbers(records, record_splits, header_ids, row_number, columns)
    )


@dataclass(frozen=True)
class _CsvLayout:
    """The header, selected columns and null markers used to parse CSV records."""

    header: list[str]
    columns: Sequence[str]
    markers: Sequence[str]

    def parse(self, records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        fields = F.col("_fields")
        values = (
            null_if_missing(F.get(fields, self.header.index(name)), self.markers)
            for name in self.columns
        )
        return records.withColumn("_fields", split_record(F.col("_text"))).select(
            *(*_SPLIT_KEYS, "_id", *passthrough_cols),
            (F.lit(len(self.header) == 1) | ~_is_blank()).alias("_is_record"),
            (fields == F.lit(self.header)).alias("_is_header"),
            (F.size(fields) > len(self.header)).alias("_is_long"),
            *(value.alias(name) for name, value in zip(self.columns, values)),
        )


def _is_blank() -> Column:
    return F.btrim("_text", F.lit(" \t")) == ""


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with its line ending and quote state flags.

    ``_opens`` is true if the line ends inside quotes when it starts outside them, and ``_stays_open``
    is true if it ends inside quotes when it starts inside them.
    """
    line, text = F.col("_line"), F.col("_text")
    terminated = F.concat("value", F.lit("\n"))
    cr_lines = F.when(
        terminated.contains("\r"),
        F.regexp_extract_all(terminated, F.lit(r"[^\r\n]*+(?:\r\n|\r|\n)"), 0),
    )
    ending = (
        F.when(line.endswith("\r\n"), "\r\n")
        .when(line.endswith("\r"), "\r")
        .otherwise("\n")
    )
    record_pattern = rf"\A(?:{_FIELD},)*+{_FIELD}\z"
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.explode(cr_lines.otherwise(F.array(terminated))),
        )
        .toDF(*_SPLIT_KEYS, "_line")
        .withColumns(
            {
                "_id": F.monotonically_increasing_id(),
                "_ending": ending,
                "_text": F.replace(line, ending),
            }
        )
        .withColumn("_opens", text.contains('"') & ~text.rlike(record_pattern))
        .withColumn(
            "_stays_open",
            ~text.contains('"') | ~F.concat(F.lit('"'), text).rlike(record_pattern),
        )
    )


def _describe_splits(records: DataFrame) -> list[Row]:
    """Collect one row of statistics per file split, sorted by file and offset.

    This is safe to collect because the driver already listed every split to plan the scan.
    """
    return sorted(
        records.groupBy(F.col("_file").alias("file"), F.col("_start").alias("start"))
        .agg(
            F.count("*").alias("lines"),
            F.min("_id").alias("first_id"),
            F.bool_or("_opens").alias("opens"),
            F.count_if("_is_record").alias("records"),
            *(
                F.min(F.when(F.col(f"_is_{kind}"), F.col("_id"))).alias(kind)
                for kind in ("record", "header", "long")
            ),
        )
        .collect()
    )


def _validate_splits(
    record_splits: list[Row], line_splits: list[Row]
) -> dict[tuple, int]:
    """Raise on the first mismatched header or overlong record; return each file's header ``_id`` keyed by split."""
    header_ids = {}
    for _, file_splits in groupby(
        (split for split in record_splits if split.records), lambda split: split.file
    ):
        first, *remaining = file_splits
        if first.record != first.header:
            raise _build_input_error(
                line_splits,
                first,
                first.record,
                "the header differs from that of the other files",
            )
        header_ids[first.file, first.start] = first.header
        for split in (first, *remaining):
            if split.long is not None:
                raise _build_input_error(
                    line_splits,
                    split,
                    split.long,
                    "the record has more fields than the header",
                )
    return header_ids


def _build_input_error(
    splits: list[Row], error_split: Row, line_id: int, message: str
) -> InputError:
    *preceding, current = (
        split
        for split in splits
        if split.file == error_split.file and split.start <= error_split.start
    )
    return InputError(
        f"{error_split.file}, line {sum(split.lines for split in preceding) + line_id - current.first_id + 1}: {message}"
    )


def _merge_multiline_records(
    lines: DataFrame, first_pass_df: DataFrame, splits: list[Row], layout: _CsvLayout
) -> DataFrame:
    """Reassemble and parse multiline records, then union them with the single-line records."""
    quote_state_df = _track_quote_state(
        _join_split_metadata(lines, _resolve_split_quote_states(first_pass_df, splits))
    )
    is_fragment = F.col("_starts_inside") | F.col("_ends_inside")
    fragment = F.concat(
        "_text", F.when(F.col("_ends_inside"), F.col("_ending")).otherwise("")
    )
    span_id = F.col("_earlier_spans") + F.col("_spans")
    parsed_df = layout.parse(
        quote_state_df,
        F.when(is_fragment, fragment).alias("_piece"),
        span_id.alias("_span"),
    )
    materialized_df = materialize(parsed_df, compression="zstd")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("_start", "_id", "_piece")))["_piece"], ""
    )
    by_span = materialized_df.filter("_piece IS NOT NULL").groupBy("_span")
    multiline_df = by_span.agg(
        F.min(F.struct(*_SPLIT_KEYS, "_id")).alias("first"), text.alias("_text")
    ).select("first.*", "_text")
    single_line_df = materialized_df.filter("_piece IS NULL").drop("_piece", "_span")
    return single_line_df.union(materialize(layout.parse(multiline_df))).withColumn(
        "_opens", F.lit(False)
    )


def _track_quote_state(lines: DataFrame) -> DataFrame:
    """Flag whether each line starts and ends inside quotes, given its split's initial state ``_entered_inside``.

    Each line either sets the quote state to a fixed value, preserves it or toggles it. ``_spans`` is
    the running count of multiline records started in the split.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS, "_entered_inside").orderBy("_id")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    base_state = F.last(
        F.expr("CASE WHEN _opens = _stays_open THEN _opens <> _flipped END"),
        ignorenulls=True,
    )
    return (
        lines.withColumn(
            "_flipped",
            F.count_if(F.expr("_opens AND NOT _stays_open")).over(running_window) % 2
            == 1,
        )
        .withColumn(
            "_ends_inside",
            F.coalesce(base_state.over(running_window), "_entered_inside")
            != F.col("_flipped"),
        )
        .withColumn(
            "_starts_inside",
            F.coalesce(F.lag("_ends_inside").over(split_window), "_entered_inside"),
        )
        .withColumn(
            "_spans",
            F.count_if(F.expr("_ends_inside AND NOT _starts_inside")).over(
                running_window
            ),
        )
    )


def _resolve_split_quote_states(
    first_pass_df: DataFrame, splits: list[Row]
) -> list[dict]:
    """Determine whether each split starts inside quotes.

    Tasks evaluate both possible initial states, and the driver chains the transitions in split order.
    """
    both_states_df = first_pass_df.filter("_opens OR NOT _stays_open").withColumn(
        "_entered_inside", F.explode(F.lit([False, True]))
    )
    last_opening_id = F.max(
        F.expr("CASE WHEN _ends_inside AND NOT _starts_inside THEN _id END")
    )
    end_states = _track_quote_state(both_states_df).groupBy(
        *_SPLIT_KEYS, "_entered_inside"
    )
    end_states = end_states.agg(
        F.max_by("_ends_inside", "_id"), F.max("_spans"), last_opening_id
    )
    transitions = {row[:3]: row[3:] for row in end_states.collect()}
    states, span_offset = [], 0
    for file, file_splits in groupby(splits, lambda split: split.file):
        in_quotes, span_start = False, None
        for split in file_splits:
            states.append(
                {
                    "_file": file,
                    "_start": split.start,
                    "_entered_inside": in_quotes,
                    "_earlier_spans": span_offset,
                }
            )
            in_quotes, span_count, opening_id = transitions.get(
                (file, split.start, in_quotes), (in_quotes, 0, None)
            )
            span_offset = span_offset + span_count
            span_start = (split, opening_id) if span_count else span_start
        if in_quotes:
            raise _build_input_error(splits, *span_start, "a quote is never closed")
    return states


def _add_row_numbers(
    records: DataFrame,
    splits: list[Row],
    header_ids: dict,
    output_col: str,
    columns: Sequence[str],
) -> DataFrame:
    offsets, row_offset = [], 0
    for split in splits:
        offsets.append(
            {"_file": split.file, "_start": split.start, "_earlier": row_offset}
        )
        row_offset += split.records - ((split.file, split.start) in header_ids)
    row_number = F.col("_earlier") + F.row_number().over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("_id")
    )
    return materialize(
        _join_split_metadata(records, offsets).select(
            row_number.alias(output_col), *columns
        )
    )


def _join_split_metadata(df: DataFrame, metadata: list[dict]) -> DataFrame:
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(metadata))),
        list(_SPLIT_KEYS),
    )
