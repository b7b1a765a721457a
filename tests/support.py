"""Helpers for building small test inputs and comparing results against DuckDB."""

import csv
import math
import os
import tracemalloc
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerhound.sources.tables import LEDGER_COLUMNS, SCHEMAS

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_transfer(
    sender, receiver, amount="100", day="1", time="120000", **overrides
) -> tuple:
    """Build a ledger row, defaulting to a regular transfer within the home bank."""
    values = (sender, "01", receiver, "01", "N", amount, day, time, "TWD", "01")
    return tuple((dict(zip(LEDGER_COLUMNS, values)) | overrides).values())


def make_arrow_table(name: str, rows) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_training_df(spark: SparkSession, labels, features=None) -> DataFrame:
    """Build a training DataFrame with zero-padded row numbers as account IDs."""
    columns = {"acct": pa.array([f"{i:05}" for i in range(len(labels))], pa.string())}
    columns["label"] = pa.array(np.asarray(labels, np.int32))
    if features is not None:
        columns["features"] = pa.array(
            np.asarray(features, float).tolist(), pa.list_(pa.float64())
        )
    return spark.createDataFrame(pa.table(columns))


def write_tables(folder: Path, **tables) -> str:
    """Write all five tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(
    path: Path, rows, line_terminator: str = "\n", encoding: str = "utf-8"
) -> str:
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(query).arrow())


def sql_rows(query: str, folder: str) -> list[tuple]:
    return _to_tuples(run_sql(query, folder))


def assert_matches_sql(result_df: DataFrame, query: str, folder: str) -> None:
    assert_same_table(result_df.toArrow(), run_sql(query, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert _column_types(actual) == _column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected))
    ):
        diffs = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert not diffs, f"in the row {expected_row[:3]}: {diffs}"


def collect_by_account(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_account = {row.acct: row for row in rows}
    assert len(rows_by_account) == len(rows), "an account has several rows"
    return rows_by_account


def auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle bytes written while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input rows that tasks read while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def measure_peak_memory(action: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while ``action`` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _column_types(table: pa.Table) -> list[tuple]:
    """Return column names and types, ignoring the field names of list elements."""
    return [
        (field.name, [field.type.value_type] if field.type.num_fields else field.type)
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
