"""Materialize intermediate results on shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"

# Broadcast threshold in rows: tens of megabytes for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000

_MAX_WRITERS_CONFIG = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITIONED_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    # Half the default row group size, so two open writers buffer no more than one normally would.
    "parquet.block.size": 64 << 20,
    "partitionOverwriteMode": "static",
}

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_reused_paths: ContextVar[Iterator[str] | None] = ContextVar(
    "reused_paths", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONFIG, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quakelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the scratch directory."""
    app_dir = f"quakelake-{spark.sparkContext.applicationId}"
    return f"{get_scratch_dir(spark)}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def reusing(folder: str) -> Iterator[None]:
    """Make `materialize` overwrite earlier results in `folder`, a path from `new_scratch_path`.

    This prevents unbounded growth of scratch directories in jobs that repeat indefinitely.
    Results from one `with` block must not be used in the next.
    """
    token = _reused_paths.set(f"{folder}/step-{step}" for step in count())
    try:
        yield
    finally:
        _reused_paths.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame that reads the stored copy.

    Writing to Parquet truncates the lineage like a checkpoint. It also gives Spark accurate size
    statistics for choosing broadcast joins. Dictionary encoding is disabled because it would
    understate that size and cost more time than it saves.
    """
    reused_paths = _reused_paths.get()
    folder = (
        next(reused_paths)
        if reused_paths
        else new_scratch_path(rows.sparkSession, "step")
    )
    rows.write.option("parquet.enable.dictionary", False).parquet(folder, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_partitioned(rows: DataFrame, flag_col: str) -> DataFrame:
    """Like `materialize`, but partition by the boolean `flag_col` to enable partition pruning.

    The partition column becomes the last column.
    """
    spark = rows.sparkSession
    reused_paths = _reused_paths.get()
    folder = next(reused_paths) if reused_paths else new_scratch_path(spark, "step")
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONFIG)
    # Below this limit, a task writes both partition files concurrently and avoids a sort.
    spark.conf.set(_MAX_WRITERS_CONFIG, 3)
    try:
        rows.write.options(**_PARTITIONED_WRITE_OPTIONS).parquet(
            folder, "overwrite", partitionBy=flag_col
        )
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG, previous_max_writers)
    return spark.read.schema(rows.schema).parquet(folder)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation to `rows` that collects `metrics` during the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with `metrics` computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_lookup_table(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table, with a broadcast hint if it has at most `max_rows` rows."""
    lookup_df, metrics = materialize_measured(rows, rows=F.count("*"))
    return F.broadcast(lookup_df) if metrics["rows"] <= max_rows else lookup_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
