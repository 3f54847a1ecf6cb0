"""Partitioned datasets and small marker files on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quakelake.scratch import observe_metrics

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List sorted entry names not starting with `_` or `.`; empty if the directory is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = [entry.getPath().getName() for entry in entries]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI for use by non-Spark readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


@dataclass(frozen=True)
class AtomicJsonState:
    """A small JSON value stored in a directory and updated atomically.

    Commits alternate between two state files, so an interrupted write leaves the other intact.
    """

    spark: SparkSession
    folder: str

    def read(self) -> Any:
        """Return the last committed value, or None if nothing has been committed."""
        return self._last()[1]

    def commit(self, value: Any) -> None:
        """Atomically replace the stored value."""
        version = self._last()[0] + 1
        write_text_file(
            self.spark, self._note(version), json.dumps([version, value]) + "\n"
        )

    def _last(self) -> list:
        payloads = [
            read_text_file(self.spark, self._note(version)) for version in (0, 1)
        ]
        return max(
            (json.loads(payload) for payload in payloads if payload.endswith("\n")),
            default=[0, None],
        )

    def _note(self, version: int) -> str:
        return f"{self.folder}/live-{version % 2}.json"


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the DataFrame as Parquet and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, path: str, *partition_cols: str) -> int:
    """Overwrite `path` with Parquet partitioned by `partition_cols` and return the row count."""
    df, observation = observe_metrics(df, n=F.count("*"))
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_cols)
    )
    return observation.get["n"]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class PartitionedDataset:
    """A file-based dataset with an explicit schema, Hive-partitioned by the columns in `by`.

    A partition is identified by the tuple of its partition column values.
    """

    spark: SparkSession
    root: str
    schema: StructType
    by: Sequence[str]
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)

    def path(self, partition: tuple) -> str:
        """Return the directory for a partition, or for a prefix of its values."""
        dir_names = [
            f"{column}={_escape_partition_value(value)}"
            for column, value in zip(self.by, partition)
        ]
        return "/".join([self.root, *dir_names])

    def has(self, partition: tuple = ()) -> bool:
        """Return whether the partition directory exists."""
        return exists(self.spark, self.path(partition))

    def read(
        self, partitions: Iterable[tuple] = ((),), *, as_stored: bool = False
    ) -> DataFrame:
        """Read the given partitions (all by default), listing only their directories.

        If `as_stored` is set, infer the schema from the files instead of using the declared one.
        """
        paths = sorted(
            {self.path(partition) for partition in partitions if self.has(partition)}
        )
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.root, **self.read_options)
        if as_stored:
            return reader.load(paths, self.file_format)
        return reader.load(paths, self.file_format, self.schema).select(
            *self.schema.names
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        self._write(df, "append")

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with `df`."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace(self, df: DataFrame, partitions: Iterable[tuple] = ()) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Listed `partitions` that receive no rows are truncated; all others are left untouched.
        Spark stages the new files and then moves each partition directory into place, so `df`
        can safely be read from this same dataset.
        """
        existing_partitions = (
            set(map(tuple, filter(self.has, partitions))) if self.has() else set()
        )
        df, observation = observe_metrics(
            df, n=F.count("*"), filled=F.collect_set(F.struct(*self.by))
        )
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        for partition in existing_partitions.difference(
            map(tuple, observation.get["filled"])
        ):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.by)
            empty_df.write.save(self.path(partition), self.file_format, "overwrite")
        return observation.get["n"]

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.select(*self.schema.names).write.partitionBy(*self.by)
        writer.save(self.root, self.file_format, mode, **options)


def _escape_partition_value(value: object) -> str:
    if value is None or value == "":
        return _HIVE_DEFAULT_PARTITION
    return _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", str(value)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
