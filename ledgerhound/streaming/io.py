"""Streaming ledger source and exactly-once table sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerhound.session import default_settings
from ledgerhound.sources.csv_files import InputError
from ledgerhound.sources.tables import LEDGER, SCHEMAS
from ledgerhound.sources.versioned import (
    KeyedTable,
    VersionedFolder,
    merged_version_kind,
)
from ledgerhound.workspace import materialize, scratch_scope

BatchStep = Callable[[DataFrame], DataFrame]

# State grows with the number of accounts and never expires, so keep it off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_ledger_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream, using the ledger schema."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts a single file only as a glob pattern.
    pattern = f"{folder}{separator}{{{name}}}"
    return (
        spark.readStream.schema(SCHEMAS[LEDGER])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table, or raise the query's error if it failed."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Sink:
    """A sink that stores a job's output table and checkpoint in ``folder``. Reusing the folder resumes the job.

    Without a trigger ``interval`` (e.g. "1 minute"), the job processes all available data and then stops.
    """

    folder: str
    interval: str | None = None

    def append(self, stream_df: DataFrame) -> StreamJob:
        """Append every row of a stream to a Parquet table."""
        path = f"{self.folder}/table"
        query = self._writer(stream_df).format("parquet").start(path)
        return StreamJob(
            query,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
        )

    def append_each(
        self, stream_df: DataFrame, transform: BatchStep, merge_every: int = 16
    ) -> StreamJob:
        """Apply ``transform`` to each micro-batch and append the result as a new table version.

        Compaction is tiered: every ``merge_every`` versions in a tier are merged into one, so the
        number of live versions grows logarithmically with the number of batches.
        """
        spark = stream_df.sparkSession
        table = VersionedFolder(spark, f"{self.folder}/table")

        @scratch_scope()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if _is_replayed(table, batch_id):
                return
            version_number, span, output_df = batch_id + 1, 1, transform(batch_df)
            while version_number % (span * merge_every) == 0:
                span *= merge_every
            if span > 1:
                paths_to_merge = (
                    version.path
                    for version in table.current()
                    if version.number > version_number - span
                )
                output_df = output_df.union(
                    batch_df.sparkSession.read.parquet(*paths_to_merge)
                )
            with table.new_version(
                merged_version_kind(version_number - span), version_number
            ) as path:
                output_df.write.parquet(path)

        def read() -> DataFrame:
            paths = [version.path for version in table.current()]
            return (
                spark.read.parquet(*paths)
                if paths
                else transform(spark.createDataFrame([], stream_df.schema))
            )

        return StreamJob(
            self._writer(stream_df).foreachBatch(write_batch).start(), read
        )

    def accumulate(
        self,
        stream_df: DataFrame,
        key: Sequence[str],
        aggregate: BatchStep,
        merge_exprs: Sequence[Column],
        finalize: BatchStep = lambda df: df,
    ) -> StreamJob:
        """Maintain one row per key by merging each micro-batch's aggregates into the table, which is the only state.

        The aggregate expressions ``merge_exprs`` combine a stored row with a new one. ``finalize`` may add columns.
        """
        spark = stream_df.sparkSession
        table = KeyedTable(spark, f"{self.folder}/table", key)

        @scratch_scope()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if _is_replayed(table.folder, batch_id):
                return
            totals_df = materialize(aggregate(batch_df))
            if table.version:
                existing_df = (
                    table.read()
                    .join(totals_df, list(key), "left_semi")
                    .select(*totals_df.columns)
                )
                totals_df = materialize(
                    totals_df.union(existing_df).groupBy(*key).agg(*merge_exprs)
                )
            table.upsert(finalize(totals_df), version=batch_id + 1)

        def read() -> DataFrame:
            return (
                table.read()
                if table.version
                else finalize(aggregate(spark.createDataFrame([], stream_df.schema)))
            )

        return StreamJob(
            self._writer(stream_df).foreachBatch(write_batch).start(), read
        )

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot a static input of distinct rows, and raise ``InputError`` if it has changed when the job resumes."""
        table = KeyedTable(df.sparkSession, f"{self.folder}/{name}", df.columns)
        if not table.version:
            table.replace(df)
        elif (
            not df.union(table.read())
            .groupBy(*df.columns)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            raise InputError(
                f"The {name} has changed since the job in {self.folder} began; name a new folder"
            )
        return table.read()

    def upsert(self, aggregated_df: DataFrame, key: Sequence[str]) -> StreamJob:
        """Upsert the output of a streaming aggregation into a table with one row per key."""
        spark = aggregated_df.sparkSession
        table = KeyedTable(spark, f"{self.folder}/table", key)

        @scratch_scope()
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if _is_replayed(table.folder, batch_id):
                # A replayed batch must still run to rebuild the aggregation state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, version=batch_id + 1)

        def read() -> DataFrame:
            return (
                table.read()
                if table.version
                else spark.createDataFrame([], aggregated_df.schema)
            )

        with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
            return StreamJob(
                self._writer(aggregated_df)
                .outputMode("update")
                .foreachBatch(write_batch)
                .start(),
                read,
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def _is_replayed(table: VersionedFolder, batch_id: int) -> bool:
    """Return whether a previous run committed this batch to the table but stopped before checkpointing it."""
    committed_batches = table.last_number()
    if committed_batches > batch_id + 1:
        raise RuntimeError(
            f"{table.path} is ahead of the job's recorded progress; start again in a new folder"
        )
    return committed_batches == batch_id + 1
