"""Helpers for choosing task counts and running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_HEAVY_TASK_BYTES = 4 << 20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, derived from its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(spark: SparkSession, desired_tasks: float) -> int:
    """Round ``desired_tasks`` up and cap it at the shuffle partition count, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(min(desired_tasks, shuffle_partitions(spark))),
    )


def tasks_for_heavy_work(df: DataFrame) -> int:
    """Return the task count for compute-intensive work on ``df``, which Spark would under-parallelize."""
    return task_count(df.sparkSession, estimate_size_bytes(df) // _HEAVY_TASK_BYTES)


def coalesce_for_summary(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to the maximum :func:`task_count`, because one task merges all the partial aggregates."""
    return df.coalesce(task_count(df.sparkSession, math.inf))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one action's stages use executors that another leaves idle. All actions inherit the
    caller's scratch scope and job group, so they can be cancelled together.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
