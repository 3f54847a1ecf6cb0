"""The silver layer and its side outputs, stored as Parquet partitioned by feed and run date."""

from pyspark.sql import SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from quakelake.schema import SILVER_SCHEMA, build_struct
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.landing import RUN_SCHEMA

# Lineage columns that trace a feature back to its position in a landed document.
_LINEAGE_SCHEMA = build_struct(
    request_id=LongType(), position=IntegerType(), id=StringType()
)


def silver_events(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return the dataset of flattened events enriched with their area."""
    return _run_partitioned_dataset(spark, root, SILVER_SCHEMA)


def rejected_documents(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return the dataset of landed documents rejected during a load, with rejection reasons."""
    schema = build_struct(request_id=LongType(), url=StringType(), reason=StringType())
    return _run_partitioned_dataset(spark, root, schema)


def accepted_features(spark: SparkSession, root: str) -> PartitionedDataset:
    """Return the dataset of flattened events with their area, source document and position."""
    return _run_partitioned_dataset(
        spark, root, build_struct(_LINEAGE_SCHEMA, SILVER_SCHEMA)
    )


def quarantined_features(spark: SparkSession, root: str) -> PartitionedDataset:
    """Broken features, each with the reason and its JSON text."""
    return _run_partitioned_dataset(
        spark,
        root,
        build_struct(_LINEAGE_SCHEMA, reason=StringType(), raw=StringType()),
    )


def _run_partitioned_dataset(
    spark: SparkSession, root: str, schema: StructType
) -> PartitionedDataset:
    return PartitionedDataset(
        spark, root, build_struct(RUN_SCHEMA, schema), RUN_SCHEMA.names
    )
