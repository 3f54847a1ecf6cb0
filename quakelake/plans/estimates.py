"""Plans that run approximate queries using sketches of the warehouse table."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators import sketches
from quakelake.plans.common import read_warehouse_rows
from quakelake.scratch import new_scratch_path
from quakelake.sources.files import write_and_reload
from quakelake.sources.inputs import QUAKE_BATCH, QUAKE_HISTORY


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per network and load date, then estimate distinct events from those alone."""
    daily_sketches = sketches.build_event_sketches(QUAKE_HISTORY.read(spark, data_dir))
    return sketches.estimate_distinct_events(
        write_and_reload(daily_sketches, new_scratch_path(spark, "sketches"))
    )


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of magnitude and depth for each region."""
    return sketches.region_quantiles(QUAKE_HISTORY.read(spark, data_dir))


def approx_frequent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that account for roughly 0.5% or more of the rows, without counting every area."""
    return sketches.frequent_areas(read_warehouse_rows(spark, data_dir))


def approx_seen_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the table's revisions and check the pending runs against it."""
    bloom_filter = sketches.build_revision_bloom_filter(
        QUAKE_HISTORY.read(spark, data_dir)
    )
    stored_filter = write_and_reload(bloom_filter, new_scratch_path(spark, "filter"))
    return sketches.probe_revision_bloom_filter(
        QUAKE_BATCH.read(spark, data_dir), stored_filter
    )
