"""Materialize intermediate results so that they survive executor loss.

Results are written as Parquet tables under the shared folder set by ``spark.checkpoint.dir``.
Besides truncating the lineage, this gives the planner accurate size statistics and enables column
pruning in later steps. Only folders created by this module are ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.sources.files import TemporaryFolder

_scoped_scratch_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scratch folders"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(
        TemporaryFolder(spark, tempfile.gettempdir(), "ledgerhound").path
    )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the scope or application ends."""
    return _create_scratch_folder(spark, name).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit, so they do not accumulate in long-running jobs."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(
    rows: DataFrame, folder: str | None = None, **options: str | int
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result.

    To keep the result beyond the current scope, pass an empty ``folder`` created before entering that scope.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(
        rows, folder or scratch_path(rows.sparkSession, "step"), **options
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the result on exit. Intended for large, short-lived tables."""
    folder = TemporaryFolder(
        rows.sparkSession, shared_folder(rows.sparkSession), "step"
    )
    try:
        yield _write_and_read_back(rows, folder.path)
    finally:
        folder.remove()


def run_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Chain ``steps``, materializing each result. After each step, delete its scratch data and the previous result."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = _create_scratch_folder(spark, "step")
        with scratch_scope():
            rows = _write_and_read_back(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


def _create_scratch_folder(spark: SparkSession, name: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), name)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def _write_and_read_back(
    rows: DataFrame, empty_folder: str, **options: str | int
) -> DataFrame:
    rows.write.options(**options).mode("append").parquet(empty_folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
