"""Incremental maintenance of a table with one current row per event, and of its summary.

Each job combines any number of runs into a single idempotent merge. It prunes its reads of the
stored table using the incoming keys, and writes only the rows that change.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
)

from quakelake.algorithms.groups import first_per_key, null_safe_join_condition
from quakelake.operators import snapshots
from quakelake.operators.flatten import LoadTime, with_area, with_load_time
from quakelake.operators.reports import event_date
from quakelake.operators.revisions import get_latest_events, is_newer, deduplicate_runs
from quakelake.schema import EVENT_KEY, WAREHOUSE_SCHEMA, build_struct
from quakelake.scratch import materialize
from quakelake.sources.keyed_table import KeyedTable

_CURRENT_SCHEMA = build_struct(WAREHOUSE_SCHEMA, written_on=DateType())

_GROUP_KEY = ["earthquake_date", "area"]
_SUMMARY_SCHEMA = build_struct(
    earthquake_date=DateType(),
    area=StringType(),
    events=LongType(),
    avg_mag=DoubleType(),
    max_mag=FloatType(),
)
_MEMBER_SCHEMA = build_struct(
    StructType([WAREHOUSE_SCHEMA[name] for name in (*EVENT_KEY, "updated", "mag")]),
    StructType([_SUMMARY_SCHEMA[name] for name in _GROUP_KEY]),
)
_MEMBER_KEY = [*_GROUP_KEY, *EVENT_KEY]


class CurrentEvents:
    """A stored table with the warehouse columns of each event's latest revision.

    `written_on` is the date of the run that wrote a row, or null for rows from the initial load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, _CURRENT_SCHEMA, EVENT_KEY)

    def read(self) -> DataFrame:
        """Read the stored events."""
        return self._table.read()

    def start_from_history(self, history: DataFrame) -> None:
        """Initialise the table from the append-only history, unless it is already populated."""
        events = with_area(get_latest_events(history))
        self._table.create(events.withColumn("written_on", F.lit(None).cast("date")))

    def upsert_runs(self, batch: DataFrame, load_time: LoadTime = None) -> None:
        """Upsert flattened events with a `run_date`. Only strictly newer revisions replace rows."""
        self._table.merge(
            _with_load_columns(deduplicate_runs(batch), load_time),
            replace_if=_is_newer_revision(),
        )

    def sync_snapshots(
        self,
        documents: DataFrame,
        run_dates: Sequence[dt.date],
        load_time: LoadTime = None,
    ) -> None:
        """Insert, update and delete events based on consecutive snapshots of the past-month feed.

        An event is deleted when it is missing from a run but was in the previous one, provided it
        is recent enough and its URL returned a valid document in both. Always pass a new run
        together with the previous run.
        """
        documents = documents.filter(F.col("run_date").isin(list(run_dates)))
        changes = snapshots.net_changes(
            materialize(snapshots.build_listing(documents)), run_dates
        )
        self._table.merge(
            _with_load_columns(changes, load_time),
            delete=F.col("withdrawn") & ~F.col("relisted"),
            replace_if=F.col("new.withdrawn") | _is_newer_revision(),
        )


class DailySummary:
    """Stored counts and magnitude statistics of current events, per day and area.

    A revision can move an event to another group or lower a maximum, which a running aggregate
    cannot handle. The summary's few input columns are therefore stored with it, keyed once by event
    and once by group, and the affected groups are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._events = KeyedTable(spark, f"{folder}/events", _MEMBER_SCHEMA, EVENT_KEY)
        self._members = KeyedTable(
            spark, f"{folder}/members", _MEMBER_SCHEMA, _MEMBER_KEY, _GROUP_KEY
        )
        self._summary = KeyedTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, _GROUP_KEY
        )

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self._summary.read()

    def start_from_history(self, history: DataFrame) -> None:
        """Initialise the summary from the append-only history, unless it already exists."""
        self._events.create(
            get_latest_events(_with_group_key(history), "updated", "mag", *_GROUP_KEY)
        )
        self._members.create(self._events.read())
        self._summary.create(_summarise(self._events.read()))

    def refresh(self, batch: DataFrame) -> None:
        """Apply daily runs, updating only the old and new groups of the changed events."""
        incoming = _with_group_key(batch).select("run_date", *_MEMBER_SCHEMA.names)
        upserts = self._events.compare(
            deduplicate_runs(incoming), replace_if=_is_newer_revision()
        )
        if upserts.isEmpty():
            return
        deletes = self._events.lookup(upserts).withColumn("deleted", F.lit(True))
        member_changes = first_per_key(
            upserts.unionByName(deletes), _MEMBER_KEY, ["deleted"], upserts.columns
        )
        member_changes = materialize(member_changes)
        # Write the events table last, so a retry after a partial failure detects the same changes.
        self._members.apply(member_changes)
        self._summary.merge(
            self._recount(member_changes), delete=F.col("events").isNull()
        )
        self._events.apply(upserts)

    def _recount(self, member_changes: DataFrame) -> DataFrame:
        """Recompute the summary row of each affected group; empty groups get null aggregates."""
        affected = member_changes.select(*_GROUP_KEY).distinct().alias("affected")
        recounted = _summarise(self._members.lookup(member_changes)).alias("recounted")
        return affected.join(
            recounted,
            null_safe_join_condition("affected", "recounted", _GROUP_KEY),
            "left",
        ).select("affected.*", "events", "avg_mag", "max_mag")


def _with_group_key(events: DataFrame) -> DataFrame:
    return with_area(events).select("*", event_date())


def _summarise(events: DataFrame) -> DataFrame:
    return events.groupBy(*_GROUP_KEY).agg(
        F.count("*").alias("events"),
        F.avg("mag").alias("avg_mag"),
        F.max("mag").alias("max_mag"),
    )


def _with_load_columns(events: DataFrame, load_time: LoadTime) -> DataFrame:
    return with_load_time(with_area(events), load_time).withColumnRenamed(
        "run_date", "written_on"
    )


def _is_newer_revision() -> Column:
    return is_newer(F.col("new.updated"), F.col("old.updated"))
