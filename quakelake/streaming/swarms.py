"""Streaming swarm detection using gap-based sessionization of the events in each area.

Spark's session windows require a watermark, which drops late rows, and process each area in a
single task. This job stores its state in tables instead. A *slot* is a time bucket as wide as the
maximum session gap, so all rows in a slot belong to the same session.

- `sessions` stores each session once per *period* (a fixed range of slots) it overlaps. Each batch
  merges its slots with the sessions in nearby periods and adds its new IDs to their counts.
- `sightings` stores the slots of each ID, used to determine whether an ID is new to a session.
- `wanderers` indexes those observations by period for the few IDs whose revisions fall in multiple
  slots. Only these IDs can be double-counted when a late row merges two sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from quakelake.functions import places
from quakelake.functions.times import SECONDS_PER_HOUR
from quakelake.schema import build_struct
from quakelake.scratch import materialize
from quakelake.streaming.runner import StreamingResult, StreamRunner

_SLOTS_PER_PERIOD = 64

_SPAN_SCHEMA = build_struct(
    area=StringType(), first_time=LongType(), last_time=LongType()
)
_SESSION_SCHEMA = build_struct(
    _SPAN_SCHEMA, events=LongType(), max_mag=DoubleType(), period=LongType()
)
_OBSERVATION_SCHEMA = build_struct(
    area=StringType(), id=StringType(), slot=LongType(), period=LongType()
)
_SESSION_KEY = ["area", "first_time"]
_CLUSTER_KEY = ["area", "period"]


def track_swarms(
    features: DataFrame,
    runner: StreamRunner,
    gap_ms: int = 6 * SECONDS_PER_HOUR * 1000,
    min_events: int = 3,
) -> StreamingResult:
    """Maintain sessions per area. The result reads those with at least `min_events` distinct IDs."""
    session_table = runner.table(
        "sessions", _SESSION_SCHEMA, [*_SESSION_KEY, "period"], _CLUSTER_KEY
    )
    observation_table = runner.table(
        "sightings", _OBSERVATION_SCHEMA, _OBSERVATION_SCHEMA.names, ["area", "id"]
    )
    multi_slot_table = runner.table(
        "wanderers", _OBSERVATION_SCHEMA, _OBSERVATION_SCHEMA.names, _CLUSTER_KEY
    )
    first_time = F.col("first_time")
    last_time = F.col("last_time")

    def to_period(time_ms: Column) -> Column:
        return F.floor(time_ms / (gap_ms * _SLOTS_PER_PERIOD))

    def explode_periods(spans: DataFrame, margin_ms: int = 0) -> DataFrame:
        periods = F.sequence(
            to_period(first_time - margin_ms), to_period(last_time + margin_ms)
        )
        return spans.withColumn("period", F.explode(periods))

    def compute_session_changes(
        batch_observations: DataFrame, prior_observations: DataFrame
    ) -> DataFrame:
        slots = batch_observations.groupBy("area", "slot").agg(
            *_session_aggregates("first_time", "last_time", "max_mag")
        )
        stored_sessions = (
            session_table.lookup(explode_periods(slots, gap_ms))
            .drop("period")
            .distinct()
        )
        parts = materialize(
            explode_periods(
                _get_affected_session_parts(stored_sessions, slots.drop("slot"), gap_ms)
            )
        )
        stored_observations = prior_observations.unionByName(
            multi_slot_table.lookup(parts)
        ).withColumn("is_old", F.lit(True))
        observations = batch_observations.select(
            *_OBSERVATION_SCHEMA.names, F.lit(False).alias("is_old")
        ).unionByName(stored_observations)
        slot_in_span = F.col("slot").between(
            F.floor(first_time / gap_ms), F.floor(last_time / gap_ms)
        )
        count_deltas = _compute_event_count_deltas(
            observations.join(parts, _CLUSTER_KEY).filter(slot_in_span)
        )

        merged_sessions = (
            parts.filter(F.col("period") == to_period(first_time))
            .unionByName(count_deltas, allowMissingColumns=True)
            .groupBy("area", "session")
            .agg(
                *_session_aggregates("first_time", "last_time", "max_mag"),
                F.sum("events").alias("events")
            )
        )
        tombstones = parts.filter(
            F.col("events").isNotNull() & (first_time != F.col("session"))
        )
        tombstones = tombstones.select(*_SESSION_KEY, "period")
        return explode_periods(merged_sessions).unionByName(
            tombstones, allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("time")
        bucketed_df = batch_df.withColumns(
            {"slot": F.floor(event_time / gap_ms), "period": to_period(event_time)}
        )
        batch_observations = materialize(
            bucketed_df.groupBy(*_OBSERVATION_SCHEMA.names).agg(
                *_session_aggregates("time", "time", "mag")
            )
        )
        prior_observations = materialize(observation_table.lookup(batch_observations))
        # Merge sessions first, and only once: the deltas require the pre-batch observation state.
        if not session_table.has_batch(batch_id):
            changes = compute_session_changes(batch_observations, prior_observations)
            session_table.merge(
                changes, delete=F.col("events").isNull(), batch_id=batch_id
            )
        observations = (
            batch_observations.select(*_OBSERVATION_SCHEMA.names)
            .union(prior_observations)
            .distinct()
        )
        slot_count = F.count("*").over(Window.partitionBy("area", "id"))
        multi_slot_table.merge(
            observations.withColumn("slots", slot_count).filter(F.col("slots") > 1)
        )
        observation_table.merge(batch_observations)

    def read_swarms() -> DataFrame:
        distinct_sessions = (
            session_table.read()
            .filter(F.col("period") == to_period(first_time))
            .drop("period")
        )
        return distinct_sessions.filter(F.col("events") >= min_events)

    events = features.select(
        "id",
        "properties.time",
        "properties.mag",
        places.area("properties.place").alias("area"),
    )
    return StreamingResult(
        runner.for_each_batch(events.dropna(subset=["time", "area"]), process_batch),
        read_swarms,
    )


def _get_affected_session_parts(
    stored_sessions: DataFrame, slots: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the parts of sessions containing a new slot, labeled with their `session` start time.

    `events` is set for stored sessions and null for new slots. The window functions run over time
    spans rather than individual events, so they process at most two rows per area and slot.
    """
    area_window = Window.partitionBy("area").orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        area_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prior_end.isNull() | (
        F.col("first_time") - max_prior_end > gap_ms
    )
    has_new_slot = F.bool_or(F.col("events").isNull()).over(
        Window.partitionBy("area", "session")
    )
    return (
        stored_sessions.unionByName(slots, allowMissingColumns=True)
        .withColumn("starts", is_session_start)
        .withColumn(
            "session",
            F.max(F.when(F.col("starts"), F.col("first_time"))).over(area_window),
        )
        .withColumn("touched", has_new_slot)
        .filter("touched")
        .drop("starts", "touched")
    )


def _compute_event_count_deltas(observations: DataFrame) -> DataFrame:
    """Return the `events` delta per session and ID: 1 minus the number of stored parts counting it."""
    counted_part_start = F.when(
        F.col("is_old") & F.col("events").isNotNull(), F.col("first_time")
    )
    by_id = observations.groupBy("area", "session", "id")
    return by_id.agg((1 - F.count_distinct(counted_part_start)).alias("events")).drop(
        "id"
    )


def _session_aggregates(start_col: str, end_col: str, mag_col: str) -> list[Column]:
    time_bounds = [
        F.min(start_col).alias("first_time"),
        F.max(end_col).alias("last_time"),
    ]
    return [*time_bounds, F.max(mag_col).alias("max_mag")]
