"""Streaming jobs that maintain the event and revision tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from quakelake.algorithms.groups import last_per_key
from quakelake.functions.times import utc_text
from quakelake.operators.documents import parse_documents, explode_valid_features
from quakelake.operators.flatten import get_invalid_features, flatten, with_area
from quakelake.operators.revisions import (
    ARRIVAL_ORDER_COLUMNS,
    get_latest_events,
    is_newer,
)
from quakelake.schema import EVENT_KEY, WAREHOUSE_SCHEMA, build_struct
from quakelake.scratch import cached, new_scratch_path
from quakelake.sources.fetch import status_failure_reason
from quakelake.sources.keyed_table import KeyedTable
from quakelake.sources.landing import DAILY_FEED
from quakelake.streaming.runner import StreamingResult, StreamRunner, deduplicate_stream

# Together with the ID, these properties form the deduplication key for revisions.
REVISION_PROPERTIES = ("updated", "time", "mag", "place", "status")

UNKNOWN_REQUEST = "unknown_request"


def load_responses(
    responses: DataFrame,
    requests: DataFrame,
    runner: StreamRunner,
    feed: str = DAILY_FEED,
) -> StreamingResult:
    """Append the events from every valid response for `feed` to the `events` table.

    Failed or invalid responses, and those with no matching request, go to `refused` with a reason.
    """
    lineage_schema = build_struct(response_id=LongType(), run_date=DateType())
    event_log = runner.log("events", build_struct(lineage_schema, WAREHOUSE_SCHEMA))
    rejected_log = runner.log(
        "refused",
        build_struct(lineage_schema, request_id=LongType(), reason=StringType()),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        skip_reason = F.when(F.col("feed").isNull(), UNKNOWN_REQUEST).otherwise(
            status_failure_reason()
        )
        documents = batch_df.withColumn(
            "document", F.when(skip_reason.isNull(), F.col("body"))
        )
        parsed_df = parse_documents(documents, known_json=False).drop(
            "body", "document"
        )
        metadata_cols = [*lineage_schema.names, "insert_dt"]
        with cached(
            parsed_df.withColumn("reason", F.coalesce(skip_reason, "reason"))
        ) as cached_df:
            event_log.write(
                with_area(
                    flatten(
                        explode_valid_features(cached_df, *metadata_cols),
                        *metadata_cols,
                    )
                ),
                batch_id,
            )
            rejected_log.write(cached_df.filter(F.col("reason").isNotNull()), batch_id)

    feed_responses = (
        responses.join(
            requests.select("request_id", "feed", "run_date"), "request_id", "left"
        )
        .filter(F.col("feed").isNull() | (F.col("feed") == feed))
        .withColumn("insert_dt", F.current_timestamp())
    )
    return StreamingResult(
        runner.for_each_batch(feed_responses, process_batch), event_log.read
    )


def log_revisions(features: DataFrame, runner: StreamRunner) -> StreamingResult:
    """Append each distinct revision to `revisions` exactly once, when it first arrives."""
    revisions = features.filter(F.col("properties").isNotNull()).select(
        "id", *[f"properties.{name}" for name in REVISION_PROPERTIES]
    )
    revision_log = runner.log("revisions", revisions.schema)
    return StreamingResult(
        runner.for_each_batch(deduplicate_stream(revisions), revision_log.write),
        revision_log.read,
    )


def track_catalog(features: DataFrame, runner: StreamRunner) -> StreamingResult:
    """Upsert the latest flattened event per ID into `catalog` and write invalid rows to `broken`.

    The table doubles as the job's state: it stores `updated_ms` and `received_at`, which later
    batches use to determine whether an incoming record is newer.
    """
    order_cols = ["updated_ms", *ARRIVAL_ORDER_COLUMNS]
    new_version, old_version = (
        F.struct(*[f"{alias}.{name}" for name in order_cols])
        for alias in ("new", "old")
    )

    def flatten_events(df: DataFrame) -> DataFrame:
        return flatten(
            df,
            "id",
            F.col("properties.updated").alias("updated_ms"),
            *ARRIVAL_ORDER_COLUMNS,
        )

    schema = flatten_events(features).schema
    catalog_table = runner.table("catalog", schema, ["id"])
    invalid_log = runner.log("broken", get_invalid_features(features).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_log.write(get_invalid_features(batch_df), batch_id)
        latest_events = last_per_key(
            flatten_events(batch_df), ["id"], order_cols, schema.names
        )
        catalog_table.merge(latest_events, replace_if=new_version > old_version)

    return StreamingResult(
        runner.for_each_batch(features, process_batch), catalog_table.read
    )


def tag_changes(
    features: DataFrame, history: DataFrame, runner: StreamRunner
) -> StreamingResult:
    """Append each incoming record to `changes`, tagged as `new`, `newer`, `same` or `older`.

    Records are compared with a snapshot of the warehouse table taken at job start. The snapshot is
    partitioned by key, so each batch reads only the partitions that may contain its events.
    """
    latest_events = get_latest_events(history, "updated", "mag")
    snapshot_table = KeyedTable(
        runner.spark,
        new_scratch_path(runner.spark, "events"),
        latest_events.schema,
        EVENT_KEY,
    )
    snapshot_table.create(latest_events)
    incoming_df = features.select(
        "receipt_id",
        *[f"properties.{name}" for name in EVENT_KEY],
        utc_text("properties.updated").alias("delivered"),
    ).dropna(subset=EVENT_KEY)
    change_log = runner.log(
        "changes", _classify_changes(incoming_df, latest_events).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log.write(
            _classify_changes(batch_df, snapshot_table.lookup(batch_df)), batch_id
        )

    return StreamingResult(
        runner.for_each_batch(incoming_df, process_batch), change_log.read
    )


def _classify_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("known").isNull(), "new")
        .when(is_newer(F.col("delivered"), F.col("updated")), "newer")
        .when(is_newer(F.col("updated"), F.col("delivered")), "older")
        .otherwise("same")
    )
    return incoming_df.join(
        stored_df.withColumn("known", F.lit(True)), list(EVENT_KEY), "left"
    ).select(
        "receipt_id",
        *EVENT_KEY,
        change_type.alias("change"),
        F.col("mag").alias("stored_mag"),
    )
