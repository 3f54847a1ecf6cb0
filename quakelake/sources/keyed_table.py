"""A merge-on-read Parquet table with one row per key. Merge cost scales with the changed rows.

    <folder>/rows/segment=0/bucket=17/   the initial load, or the changes from one or more merges
    <folder>/live-0.json, live-1.json    manifests listing the active segments, oldest first

A merge writes only its changes to a new segment, then commits it to the inactive manifest. Until
then, readers see the previous snapshot, so an interrupted merge has no effect. The current row
for a key comes from the newest segment containing it. Large segments are split into hash buckets
of bounded size, so a lookup of a few keys reads only a few buckets. The newest segments are
compacted once their total size reaches that of an older one, so each row is rewritten a
logarithmic number of times. Concurrent writers are not supported.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from quakelake.algorithms.groups import last_per_key, null_safe_join_condition
from quakelake.schema import build_struct
from quakelake.scratch import materialize
from quakelake.sources.files import AtomicJsonState, PartitionedDataset, write_and_count

ROWS_PER_BUCKET = 250_000

# Minimum number of segments merged in one compaction.
_MIN_SEGMENTS_TO_COMPACT = 4


class _Segment(NamedTuple):
    number: int
    rows: int
    # A power of two, so each bucket of a larger segment maps to one bucket of a smaller segment.
    buckets: int


class KeyedTable:
    """A table with one row per combination of `keys`, compared with null-safe equality.

    Rows are bucketed and looked up by `cluster_keys`, a subset of `keys` (all of them by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        cluster_keys: Sequence[str] | None = None,
        bucket_rows: int = ROWS_PER_BUCKET,
    ):
        self._columns = schema.names
        self._keys = list(keys)
        self._cluster = list(cluster_keys or keys)
        self._bucket_rows = bucket_rows
        self._state = AtomicJsonState(spark, folder)
        partition_schema = build_struct(segment=IntegerType(), bucket=IntegerType())
        storage_schema = build_struct(
            schema, build_struct(deleted=BooleanType()), partition_schema
        )
        self._rows = PartitionedDataset(
            spark, f"{folder}/rows", storage_schema, partition_schema.names
        )

    def exists(self) -> bool:
        """Return whether the table's initial commit has completed."""
        return self._state.read() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a merge with this `batch_id` or a later one has been committed."""
        return (self._state.read() or {}).get("batch_id", -1) >= batch_id

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`. Does nothing if the table already exists."""
        if not self.exists():
            self.merge(df)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._live_rows(self._segments())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose cluster keys appear in `keys_df`, which may be evaluated twice."""
        segments = self._segments()
        keys_df = keys_df.select(*self._cluster)
        buckets = max((segment.buckets for segment in segments), default=1)
        bucket_ids = (
            keys_df.agg(F.collect_set(self._bucket(buckets))).first()[0]
            if buckets > 1
            else None
        )
        return self._live_rows(segments, bucket_ids, keys_df)

    def merge(
        self,
        source_df: DataFrame,
        *,
        delete: Column | bool = False,
        replace_if: Column | None = None,
        update: Mapping[str, Column] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert `source_df`, which must have at most one row per key, creating the table if needed.

        Rows matching `delete` remove their key, and other rows with a new key are inserted. The
        rest replace the existing row when `replace_if` is true (always by default), with the
        expressions in `update` overriding their column values. `replace_if` and `update` can refer
        to the source row as `new` and the existing row as `old`.
        Merging an already committed `batch_id` is a no-op.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        changes_df = source_df.withColumn("deleted", F.lit(delete))
        if self.exists() and (replace_if is not None or update):
            changes_df = self.compare(
                source_df, delete=delete, replace_if=replace_if, update=update
            )
            if changes_df.isEmpty():
                return
        self.apply(changes_df, batch_id)

    def compare(
        self,
        source_df: DataFrame,
        *,
        delete: Column | bool = False,
        replace_if: Column | None = None,
        update: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the changes `merge` would apply: upserts, and tombstones flagged as `deleted`."""
        source_df = materialize(source_df.withColumn("deleted", F.lit(delete)))
        target_df = self.lookup(source_df).withColumn("known", F.lit(True)).alias("old")
        joined_df = source_df.alias("new").join(
            target_df, null_safe_join_condition("new", "old", self._keys), "left"
        )

        is_matched = F.col("old.known").isNotNull()
        is_deleted = F.col("new.deleted")
        should_replace = F.lit(True) if replace_if is None else replace_if
        output_cols = {
            name: F.col(f"new.{name}") for name in (*self._columns, "deleted")
        }
        for name, expr in (update or {}).items():
            output_cols[name] = F.when(is_matched, expr).otherwise(output_cols[name])
        changes_df = joined_df.filter(
            F.when(is_matched, is_deleted | should_replace).otherwise(~is_deleted)
        )
        return materialize(
            changes_df.select(*[expr.alias(name) for name, expr in output_cols.items()])
        )

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Write changes in the format returned by `compare` and commit them atomically."""
        old_segments = self._segments()
        used_ids = {segment.number for segment in old_segments}
        free_ids = (segment_id for segment_id in count() if segment_id not in used_ids)
        segments = [*old_segments, self._write(changes_df, next(free_ids), buckets=1)]

        row_counts = [segment.rows for segment in segments]
        candidate_starts = range(len(row_counts) - _MIN_SEGMENTS_TO_COMPACT + 1)
        compact_from = next(
            (i for i in candidate_starts if row_counts[i] <= sum(row_counts[i + 1 :])),
            len(old_segments),
        )
        buckets = (
            1
            << (
                max(sum(row_counts[compact_from:]) - 1, 0) // self._bucket_rows
            ).bit_length()
        )
        if compact_from < len(old_segments) or buckets > 1:
            # Tombstones mask older rows, so drop them only when compaction includes the oldest segment.
            compacted_df = self._newest(segments[compact_from:]).filter(
                ~F.col("deleted") | F.lit(compact_from > 0)
            )
            segments[compact_from:] = [
                self._write(compacted_df, next(free_ids), buckets)
            ]

        state = (self._state.read() or {}) | {
            "segments": [segment for segment in segments if segment.rows]
        }
        self._state.commit(
            state if batch_id is None else state | {"batch_id": batch_id}
        )

    def _segments(self) -> list[_Segment]:
        return [
            _Segment(*entry) for entry in (self._state.read() or {}).get("segments", [])
        ]

    def _bucket(self, buckets: int) -> Column:
        typed_keys = [
            F.col(name).cast(self._rows.schema[name].dataType) for name in self._cluster
        ]
        return F.pmod(F.xxhash64(*typed_keys), F.lit(buckets)).cast("int")

    def _write(self, df: DataFrame, segment_id: int, buckets: int) -> _Segment:
        df = df.select(*self._columns, "deleted")
        if buckets == 1:
            bucketed_df = df.withColumn("bucket", F.lit(0))
        else:
            # Rebalancing writes one file per bucket and splits skewed buckets across tasks.
            bucketed_df = df.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
        row_count = write_and_count(
            bucketed_df, self._rows.path((segment_id,)), "bucket"
        )
        return _Segment(segment_id, row_count, buckets)

    def _live_rows(self, *args) -> DataFrame:
        return self._newest(*args).filter(~F.col("deleted")).select(*self._columns)

    def _newest(
        self,
        segments: Sequence[_Segment],
        buckets: Collection[int] | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key across the segments, including tombstones."""

        def read_segments(selected_segments: Sequence[_Segment]) -> DataFrame:
            partitions = [(segment.number,) for segment in selected_segments]
            if buckets is not None:
                partitions = {
                    (segment.number, bucket_id % segment.buckets)
                    for segment in selected_segments
                    for bucket_id in buckets
                }
            df = self._rows.read(partitions)
            if keys_df is None:
                return df
            cluster_keys_match = null_safe_join_condition(
                "stored", "wanted", self._cluster
            )
            return df.alias("stored").join(
                keys_df.alias("wanted"), cluster_keys_match, "left_semi"
            )

        columns = [*self._columns, "deleted"]
        base_df = read_segments(segments[:1]).select(*columns)
        if len(segments) < 2:
            return base_df
        # The oldest segment is by far the largest, so anti-join it instead of deduplicating it.
        changes_df = read_segments(segments[1:])
        keys_match = null_safe_join_condition("oldest", "newer", self._keys)
        unchanged_df = base_df.alias("oldest").join(
            changes_df.alias("newer"), keys_match, "left_anti"
        )
        if len(segments) > 2:
            segment_order = F.array_position(
                F.lit([segment.number for segment in segments]), F.col("segment")
            )
            changes_df = last_per_key(changes_df, self._keys, [segment_order], columns)
        return unchanged_df.unionByName(changes_df.select(*columns))
