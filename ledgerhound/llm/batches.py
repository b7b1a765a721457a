"""Batch size controls for text sent to Python workers."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already configures a size.

    Full documents fill Spark's default 64 MB batches, using off-heap buffers that executors are slow
    to release. The setting must remain in place because Spark only reads it at execution time.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "2m")


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Split texts into consecutive slices, each holding one text plus fewer than ``chunk_bytes`` extra bytes."""
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )
