"""Streaming aggregations over the live feed, each materialized in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from quakelake.functions import places
from quakelake.functions.events import STRONG_MAG
from quakelake.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date
from quakelake.operators.revisions import ARRIVAL_ORDER_COLUMNS
from quakelake.schema import build_struct
from quakelake.scratch import materialize
from quakelake.streaming.runner import StreamingResult, StreamRunner, deduplicate_stream

_ACTIVITY_SCHEMA = build_struct(
    net=StringType(),
    window_start=TimestampType(),
    events=LongType(),
    max_mag=DoubleType(),
)


def report_daily_deliveries(
    features: DataFrame, runner: StreamRunner
) -> StreamingResult:
    """Maintain total and late (by over a day) delivery counts per day and area in `report`."""
    event_time = F.timestamp_millis("properties.time")
    is_late = (
        F.unix_micros("received_at") - F.unix_micros(event_time)
        > SECONDS_PER_DAY * 1_000_000
    )
    group_cols = {
        "earthquake_date": utc_date(event_time),
        "area": places.area("properties.place"),
    }
    report = (
        features.filter(event_time.isNotNull())
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_late).alias("late"),
            F.avg(F.col("properties.mag").cast("float")).alias("avg_mag"),
        )
    )
    return runner.keep_current(
        report, runner.table("report", report.schema, list(group_cols))
    )


def alert_on_strong_events(
    features: DataFrame, runner: StreamRunner, mag_threshold: float = STRONG_MAG
) -> StreamingResult:
    """Maintain one row in `alerts` per event ever reported as strong, flagging retractions."""
    mag = F.col("properties.mag")
    alert_details = F.struct(
        *ARRIVAL_ORDER_COLUMNS, mag, places.area("properties.place").alias("area")
    )
    events = (
        features.filter(F.col("properties").isNotNull())
        .groupBy("id")
        .agg(
            F.min(F.when(mag > mag_threshold, alert_details)).alias("alert"),
            F.max_by(mag, F.struct("properties.updated", *ARRIVAL_ORDER_COLUMNS)).alias(
                "current_mag"
            ),
        )
    )
    alerts = events.filter(F.col("alert").isNotNull()).select(
        "id",
        F.col("alert.received_at").alias("alerted_at"),
        F.col("alert.mag").alias("alert_mag"),
        "alert.area",
        "current_mag",
        (F.col("current_mag").isNull() | (F.col("current_mag") <= mag_threshold)).alias(
            "retracted"
        ),
    )
    return runner.keep_current(alerts, runner.table("alerts", alerts.schema, ["id"]))


def monitor_network_activity(
    features: DataFrame, runner: StreamRunner, window_hours: int = 6
) -> StreamingResult:
    """Maintain the distinct event count and maximum magnitude per network and window in `activity`.

    Windows span `window_hours` and slide on the hour. State is keyed by window and ID instead of
    holding one set of IDs per window, which spreads a busy network across all tasks to avoid skew.
    Each batch increments a window's count by the number of previously unseen IDs.
    """
    keys = ["net", "window_start"]
    activity_table = runner.table("activity", _ACTIVITY_SCHEMA, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_window = batch_df.groupBy(*keys)
        deltas = by_window.agg(
            F.count("id").alias("events"), F.max("mag").alias("max_mag")
        )
        update_exprs = {
            "events": F.col("old.events") + F.col("new.events"),
            "max_mag": F.greatest("old.max_mag", "new.max_mag"),
        }
        # The merge skips a replayed batch, but it must still be consumed to update the state store.
        activity_table.merge(
            materialize(deltas), update=update_exprs, batch_id=batch_id
        )

    epoch_hour = F.floor(F.col("properties.time") / (SECONDS_PER_HOUR * 1000))
    windowed_df = features.withColumn(
        "hour", F.explode(F.sequence(epoch_hour - (window_hours - 1), epoch_hour))
    ).select(
        "properties.net",
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("window_start"),
        "id",
        "properties.mag",
    )
    new_ids = deduplicate_stream(windowed_df.drop("mag"))
    updates = new_ids.unionByName(windowed_df.drop("id"), allowMissingColumns=True)
    return StreamingResult(
        runner.for_each_batch(updates, process_batch), activity_table.read
    )
