"""Ranks and running totals over groups that are too large for one task.

A standard window sorts each group in a single task. These operators split the sort order into
consecutive buckets, run a window within each bucket, and add offsets from a small table of bucket totals.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.parallelism import shuffle_partitions
from ledgerhound.workspace import materialize


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each entry in ``values``, grouped by ``by``.

    ``order_by`` must be unique within a group, so aggregate ties first. The ``by`` columns must be
    non-null and low-cardinality, such as class labels or feature names.
    """
    bucketed_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_bucket", F.spark_partition_id()
    )
    # Range boundaries are resampled on every evaluation, so the buckets must be materialized.
    return _accumulate_buckets(materialize(bucketed_df), order_by, values, by)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, which must be unique."""
    numbered_df = add_running_totals(df, order_by, {"rows": F.lit(1)})
    return numbered_df.withColumnRenamed("running_rows", output_col).drop("total_rows")


def add_random_ranks(
    df: DataFrame, key: str, seed: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based pseudo-random ``rank`` within each group by hashing the unique ``key``.

    Ranks depend only on the seed and the keys, not on row order or partitioning.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    bucket_bits = (4 * shuffle_partitions(df.sparkSession)).bit_length()
    bucketed_df = df.withColumns(
        {"_draw": key_hash, "_bucket": F.shiftright(key_hash, 64 - bucket_bits)}
    )
    numbered_df = _accumulate_buckets(
        bucketed_df, ["_draw", key], {"rows": F.lit(1)}, by
    )
    return numbered_df.select(*df.columns, (F.col("running_rows") - 1).alias("rank"))


def _add_bucket_offsets(
    df: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``before_<name>`` (the sum over the group's preceding buckets) and ``total_<name>``.

    A group has at most eight buckets per shuffle partition, regardless of row count.
    """
    join_keys = [*by, "_bucket"]
    bucket_sums = (
        df.groupBy(*join_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .toArrow()
    )
    bucket_sums = bucket_sums.sort_by("_bucket")
    sums_pdf = bucket_sums.drop_columns("_bucket").to_pandas()
    groups = sums_pdf.groupby(list(by) or (lambda _: 0))
    offsets = bucket_sums.select(join_keys)
    for name in values:
        offsets = offsets.append_column(
            f"before_{name}", pa.array(groups[name].cumsum() - sums_pdf[name])
        )
        offsets = offsets.append_column(
            f"total_{name}", pa.array(groups[name].transform("sum"))
        )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(offsets)), join_keys)


def _accumulate_buckets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"before_{name}") + F.sum(value).over(window)
        for name, value in values.items()
    }
    return (
        _add_bucket_offsets(df, values, by)
        .withColumns(running_totals)
        .drop("_bucket", *(f"before_{name}" for name in values))
    )
