"""Input readers shared across plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.algorithms.groups import prefiltered_semi_join
from quakelake.operators.flatten import with_area
from quakelake.operators.neighbours import DECLUSTER_FROM_MAG
from quakelake.operators.revisions import get_latest_events
from quakelake.schema import EVENT_KEY
from quakelake.sources.fetch import ArchiveSource
from quakelake.sources.inputs import FEED_RESPONSES, QUAKE_HISTORY


def read_warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all warehouse rows, including duplicates and revisions, and add the `area` column."""
    return with_area(QUAKE_HISTORY.read(spark, data_dir))


def events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the key and `columns` of each event's latest row. `columns` may include `area`."""
    return get_latest_events(read_warehouse_rows(spark, data_dir), *columns)


def read_declustering_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest rows of the few events that reach `DECLUSTER_FROM_MAG` in any revision."""
    history = QUAKE_HISTORY.read(spark, data_dir)
    candidate_keys = (
        history.filter(F.col("mag") >= DECLUSTER_FROM_MAG).select(*EVENT_KEY).distinct()
    )
    candidates = prefiltered_semi_join(history, candidate_keys)
    return get_latest_events(candidates, "type", "time", "mag", "geometry")


def archive(spark: SparkSession, data_dir: str) -> ArchiveSource:
    """Return a feed source backed by the recorded responses."""
    return ArchiveSource(FEED_RESPONSES.read(spark, data_dir))


def read_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses with HTTP status 200, renaming `body` to `document`."""
    responses = FEED_RESPONSES.read(spark, data_dir)
    return responses.filter(F.col("status") == 200).withColumnRenamed(
        "body", "document"
    )
