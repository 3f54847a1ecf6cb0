"""A raw download archive: one document per file, in one directory per feed and run date.

    <root>/all_day/20240817/anything.json

Following Spark's convention, files whose names start with `_` or `.` are ignored as marker files.
"""

import datetime as dt
import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType

from quakelake.schema import build_struct
from quakelake.scratch import materialize_measured
from quakelake.sources.files import (
    exists,
    to_qualified_uri,
    list_names,
    empty_dataframe,
)
from quakelake.sources.landing import RUN_SCHEMA, Run

_DOCUMENT_SCHEMA = build_struct(
    RUN_SCHEMA, request_id=LongType(), url=StringType(), document=StringType()
)
_BUNDLE_SCHEMA = build_struct(
    folder=StringType(), bundle=LongType(), names=ArrayType(StringType())
)
# Directory name for a feed whose name is empty.
_UNNAMED_FEED_DIR = "%"
# Paths that Spark's readers skip: marker files, hidden directories and in-progress copies.
_IGNORED_PATH_PATTERN = re.compile(r"(\A|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\Z)")
# Characters that Spark percent-encodes in file URIs.
_URI_UNSAFE_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')

# Target bundle size and per-file open cost. Each file counts as its size plus the open cost.
_BUNDLE_BYTES, _OPENING_BYTES = 1 << 20, 2 << 10
# Maximum number of bundles read by one task.
_BUNDLES_PER_TASK = 32


def read_document_files(spark: SparkSession, *directories: str) -> DataFrame:
    """Recursively read each file, single-line or multiline, as a `path` and `document` row.

    `document` is an empty string for an empty file and null for a file that is not valid UTF-8.

    Files are listed and read on the executors with PyArrow. Spark's built-in reader keeps the full
    file listing on the driver and starts a task for every few dozen files, however small they are,
    so it is only used as a fallback for locations that PyArrow cannot open.
    """
    uris = sorted(
        {to_qualified_uri(spark, directory).rstrip("/") for directory in directories}
    )
    if all(map(_is_pyarrow_readable_dir, uris)):
        files_df = _read_bundles(_list_bundles(spark, uris))
    else:
        files_df = _read_with_hadoop(spark, directories)
    text = F.try_validate_utf8(F.col("content").cast("string"))
    return files_df.select("path", text.alias("document"))


class DocumentArchive:
    """A directory of raw document files that load jobs can read like a landing zone."""

    # Unlike landed documents, archived files are not guaranteed to be valid JSON.
    only_json = False

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def runs(self) -> list[Run]:
        """List the runs that have a directory, ordered by feed and date."""
        return [
            Run(
                "" if feed_dir == _UNNAMED_FEED_DIR else unquote(feed_dir),
                dt.date.fromisoformat(date_dir),
            )
            for feed_dir in list_names(self._spark, self._root)
            for date_dir in list_names(self._spark, f"{self._root}/{feed_dir}")
            if re.fullmatch("[0-9]{8}", date_dir)
        ]

    def documents(self, runs: Sequence[Run]) -> DataFrame:
        """Read the runs' files, with each file's URI in `url` and its text in `document`."""
        run_dirs = [
            f"{self._root}/{_feed_dir_name(feed)}/{run_date:%Y%m%d}"
            for feed, run_date in runs
        ]
        for run_dir in run_dirs:
            if not exists(self._spark, run_dir):
                raise FileNotFoundError(f"The archive has no run at {run_dir}")
        if not run_dirs:
            return empty_dataframe(self._spark, _DOCUMENT_SCHEMA)
        root_depth = (
            to_qualified_uri(self._spark, self._root).replace(":///", ":/").count("/")
        )
        feed_dir, date_dir = (
            F.get(F.split("path", "/"), root_depth + offset) for offset in (1, 2)
        )
        feed_by_dir = {quote(_feed_dir_name(run.feed)): run.feed for run in runs}
        return read_document_files(self._spark, *run_dirs).select(
            F.map_from_arrays(
                F.lit(list(feed_by_dir)), F.lit(list(feed_by_dir.values()))
            )[feed_dir].alias("feed"),
            F.to_date(date_dir, "yyyyMMdd").alias("run_date"),
            F.lit(None).cast("long").alias("request_id"),
            F.col("path").alias("url"),
            "document",
        )

    def write(self, documents_df: DataFrame) -> None:
        """Write each `document` unchanged to the file `name` under its `feed` and `run_date`.

        Files are written on the executors with PyArrow. A retried task overwrites its own files.
        """
        root_uri = to_qualified_uri(self._spark, self._root)

        # Nested functions are pickled by value, so executors don't need this package installed.
        def write_files(batches):
            file_system, root = FileSystem.from_uri(root_uri)
            for batch in batches:
                for row in batch.to_pylist():
                    run_dir = (
                        f"{root}/{_feed_dir_name(row['feed'])}/{row['run_date']:%Y%m%d}"
                    )
                    file_system.create_dir(run_dir)
                    with file_system.open_output_stream(
                        f"{run_dir}/{row['name']}", None
                    ) as file:
                        file.write(row["document"].encode())
                yield batch.select(["name"])

        files_df = documents_df.select(*Run._fields, "name", "document")
        files_df.mapInArrow(write_files, "name string").write.save(
            format="noop", mode="append"
        )


def _make_feed_dir_namer() -> Callable[[str], str]:
    """Build the directory naming function, nested so that it is pickled by value for executors."""

    def encode_feed_name(feed: str) -> str:
        """Percent-encode a feed name into a valid, non-hidden directory name."""
        name = quote(feed, safe="") or _UNNAMED_FEED_DIR
        return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "_." else name

    return encode_feed_name


_feed_dir_name = _make_feed_dir_namer()


def _is_pyarrow_readable_dir(uri: str) -> bool:
    """Return whether the URI is a directory on a file system PyArrow supports and can read."""
    try:
        file_system, dir_path = FileSystem.from_uri(uri)
        return file_system.get_file_info(dir_path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_bundles(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """List the file `names` under each `folder`, grouped into bundles of similar read cost.

    Bundles are range-partitioned so that each task writes output to only a few runs.
    """

    def list_files(batches):
        for uri in (uri for batch in batches for uri in batch["folder"].to_pylist()):
            file_system, dir_path = FileSystem.from_uri(uri)
            names_by_bundle, total_cost = defaultdict(list), 0
            for file_info in file_system.get_file_info(
                FileSelector(dir_path, recursive=True)
            ):
                name = file_info.path.removeprefix(dir_path).lstrip("/")
                if file_info.is_file and not _IGNORED_PATH_PATTERN.search(name):
                    names_by_bundle[total_cost // _BUNDLE_BYTES].append(name)
                    total_cost += file_info.size + _OPENING_BYTES
            # A large file is followed by empty bundles that account for the rest of its cost.
            bundle_ids = range(math.ceil(total_cost / _BUNDLE_BYTES))
            rows = [
                {"folder": uri, "bundle": i, "names": names_by_bundle[i]}
                for i in bundle_ids
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    arrow_schema = to_arrow_schema(_BUNDLE_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    dirs_df = spark.createDataFrame(pa.table({"folder": pa.array(uris, pa.string())}))
    bundles_df, metrics = materialize_measured(
        dirs_df.mapInArrow(list_files, _BUNDLE_SCHEMA), bundles=F.count("*")
    )
    num_partitions = max(math.ceil(metrics["bundles"] / _BUNDLES_PER_TASK), parallelism)
    return bundles_df.repartitionByRange(num_partitions, "folder", "bundle")


def _read_bundles(bundles_df: DataFrame) -> DataFrame:
    """Read each file's `path` and `content`. A task holds one bundle in memory at a time."""

    def read_files(batches):
        for row in (
            row for batch in batches for row in batch.to_pylist() if row["names"]
        ):
            file_system, dir_path = FileSystem.from_uri(row["folder"])
            base_uri = unquote(row["folder"]).replace(":///", ":/")
            paths, contents = [], []
            for name in row["names"]:
                paths.append(
                    _URI_UNSAFE_CHARS.sub(
                        lambda match: quote(match[0]), f"{base_uri}/{name}"
                    )
                )
                with file_system.open_input_file(f"{dir_path}/{name}") as file:
                    contents.append(file.read())
            yield pa.record_batch({"path": paths, "content": contents})

    return bundles_df.mapInArrow(read_files, "path string, content binary")


def _read_with_hadoop(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Read each file's `path` and `content` from any Hadoop-compatible file system."""

    def normalize_path(uri_col: str) -> Column:
        return F.regexp_replace(uri_col, ":///", ":/").alias("path")

    files_df = spark.read.load(
        list(directories), "binaryFile", recursiveFileLookup=True
    )
    non_empty_files_df = files_df.select(
        normalize_path("_metadata.file_path"), "content"
    )
    # Spark lists empty files but returns no rows for them.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    empty_files_df = listing_df.select(normalize_path("uri")).join(
        non_empty_files_df, "path", "left_anti"
    )
    return non_empty_files_df.union(empty_files_df.withColumn("content", F.lit(b"")))
