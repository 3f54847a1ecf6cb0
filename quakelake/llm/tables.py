"""Readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.sources.files import get_size_bytes

# A file below this size usually has one row group, so one task reads it regardless of splits.
_SINGLE_TASK_BYTES = 64 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read_repartitioned(spark, f"{data_dir}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _read_repartitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a table, repartitioning a single small file so costly per-row work uses every core."""
    df = spark.read.parquet(path)
    if len(df.inputFiles()) == 1 and get_size_bytes(spark, path) < _SINGLE_TASK_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
