"""Read and write JSON Lines for external systems, with a lossless round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format truncates timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Fail on records that don't match the schema, and allow strings of any length. By default, Spark
# returns nulls for malformed records and for records with a string over 20 million characters.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite `path` with one JSON object per row, including null fields."""
    df.write.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite"
    )


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema."""
    return (
        spark.read.schema(schema)
        .options(**STRICT_READ_OPTIONS, **_TIMESTAMP_OPTIONS)
        .json(path)
    )
