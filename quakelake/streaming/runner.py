"""Shared infrastructure for streaming jobs: query startup, storage paths and sinks.

No job uses a watermark, because rows can arrive days late and must not be dropped. State therefore
grows with the number of events and is stored in RocksDB or in tables, not on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructType

from quakelake.schema import build_struct
from quakelake.scratch import new_scratch_path, reusing
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.keyed_table import KeyedTable

# Defaults, applied only to keys that are not already set on the session.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingResult(NamedTuple):
    """A streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for an `availableNow` query to finish and return its output. Raises if it failed."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchLog:
    """An append-only sink partitioned by batch ID, so that replaying a batch is idempotent."""

    folder: PartitionedDataset

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting its partition."""
        self.folder.replace(df.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self.folder.read().drop("batch_id")


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with its checkpoint and outputs under `folder`.

    With a trigger `interval` such as `"1 minute"`, the job runs until stopped. Without one, it
    processes all available input and terminates. Restarting with the same folder resumes from the
    checkpoint. Each batch overwrites the previous batch's intermediate results.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the directory of the named output."""
        return f"{self.folder}/{name}"

    def log(self, name: str, schema: StructType) -> BatchLog:
        """Return an append-only sink."""
        log_schema = build_struct(schema, batch_id=LongType())
        return BatchLog(
            PartitionedDataset(self.spark, self.path(name), log_schema, ["batch_id"])
        )

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        cluster_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return an output table with one row per key."""
        return KeyedTable(self.spark, self.path(name), schema, keys, cluster_by)

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch of new or updated rows to `handler`, which must be idempotent."""
        scratch_path = new_scratch_path(self.spark, "batches")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with reusing(scratch_path):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=self.path("checkpoint"))

    def keep_current(
        self, aggregate_df: DataFrame, table: KeyedTable
    ) -> StreamingResult:
        """Materialize a streaming aggregate by upserting each batch's updated rows into `table`."""
        query = self.for_each_batch(
            aggregate_df, lambda batch_df, _: table.merge(batch_df)
        )
        return StreamingResult(query, table.read)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    Spark shuffles all duplicates of a row to the task that holds its state. Deduplicating each
    Arrow batch before that shuffle keeps heavily duplicated rows from causing skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    # The state store compares keys bytewise, so add zero to normalize -0.0 to 0.0.
    double_cols = [
        field.name for field in stream_df.schema if field.dataType == DoubleType()
    ]
    stream_df = stream_df.withColumns({name: F.col(name) + 0.0 for name in double_cols})
    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply the RocksDB defaults temporarily, since a query copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
