"""Input table definitions. Each table is stored as `<name>.parquet` in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from quakelake.schema import EVENT_SCHEMA, FEATURE_SCHEMA, build_struct


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory with an explicit schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return spark.read.parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
        """Read the table as a file stream.

        A backlog is processed in a single micro-batch, which is cheapest, unless `options` sets
        `maxBytesPerTrigger`.
        """
        reader = spark.readStream.schema(self.schema).options(**options)
        # A literal path must be a directory, whereas a glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


# One row per URL to fetch in a run.
FEED_REQUESTS = InputTable(
    "feed_requests",
    build_struct(
        request_id=LongType(), feed=StringType(), run_date=DateType(), url=StringType()
    ),
)

# One row per recorded request attempt.
FEED_RESPONSES = InputTable(
    "feed_responses",
    build_struct(
        response_id=LongType(),
        request_id=LongType(),
        fetched_at=TimestampType(),
        status=IntegerType(),
        body=StringType(),
    ),
)

# One row per parsed feature received in a poll of the live feed.
FEED_FEATURES = InputTable(
    "feed_features",
    build_struct(
        build_struct(receipt_id=LongType(), received_at=TimestampType()), FEATURE_SCHEMA
    ),
)

# Flattened events from daily runs, staged for loading.
QUAKE_BATCH = InputTable(
    "quake_batch", build_struct(build_struct(run_date=DateType()), EVENT_SCHEMA)
)

# Append-only event history, including every duplicate and revision ever loaded.
QUAKE_HISTORY = InputTable(
    "quake_history", build_struct(EVENT_SCHEMA, insert_dt=TimestampType())
)

INPUT_TABLES = (
    FEED_REQUESTS,
    FEED_RESPONSES,
    FEED_FEATURES,
    QUAKE_BATCH,
    QUAKE_HISTORY,
)
