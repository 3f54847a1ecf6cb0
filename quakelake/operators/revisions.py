"""Event deduplication and revision history.

The warehouse table has multiple rows per event: exact duplicates and out-of-order revisions.
Most analyses start by deduplicating it to one row per event with `get_latest_events`.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import first_per_key, last_per_key
from quakelake.algorithms.ordering import integer_chunks, with_lag_lead
from quakelake.functions import places
from quakelake.functions.events import has_plausible_mag
from quakelake.functions.times import extract_month
from quakelake.schema import EVENT_KEY

# Sort order of an event's stored rows. A null `updated` sorts first.
STORED_ORDER_COLUMNS = ("updated", "insert_dt")

# Arrival order of rows from the live feed.
ARRIVAL_ORDER_COLUMNS = ("received_at", "receipt_id")

# Properties tracked for changes in the version history.
TRACKED_COLUMNS = ("mag", "place", "status")


def is_newer(updated: Column, other: Column) -> Column:
    """Return whether `updated` is strictly later than `other`, treating null as the earliest."""
    return updated.isNotNull() & (other.isNull() | (updated > other))


def get_latest_events(history: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per event, with its key and the given columns (all by default).

    Pass `columns` when only a few are needed to avoid reading and shuffling the rest.
    """
    output_cols = [*EVENT_KEY, *columns] if columns else history.columns
    return last_per_key(history, EVENT_KEY, STORED_ORDER_COLUMNS, output_cols).select(
        *output_cols
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Return the latest row per event, adding `event_month` and a `rows_merged` count."""
    rows_merged = F.count("*").alias("rows_merged")
    events = last_per_key(
        history, EVENT_KEY, STORED_ORDER_COLUMNS, history.columns, rows_merged
    )
    return events.select(
        *history.columns, extract_month("time").alias("event_month"), "rows_merged"
    )


def deduplicate_runs(batch: DataFrame) -> DataFrame:
    """Keep the latest revision per event, breaking ties by earliest run.

    This is equivalent to merging the runs one at a time, oldest first.
    """
    order_by = ["updated", -F.unix_date("run_date")]
    return last_per_key(batch, EVENT_KEY, order_by, batch.columns)


def build_version_history(features: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per event version.

    Each version is valid from its `updated` time until the next version's, and takes its values
    from the first record received. `changed` lists the tracked properties that differ from the
    previous version.
    """
    updates = features.filter(F.col("properties.updated").isNotNull()).select(
        "id",
        F.col("properties.updated").alias("valid_from"),
        *ARRIVAL_ORDER_COLUMNS,
        *[f"properties.{name}" for name in TRACKED_COLUMNS],
    )
    versions = first_per_key(
        updates, ["id", "valid_from"], ARRIVAL_ORDER_COLUMNS, TRACKED_COLUMNS
    )
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(F.col(f"previous.{name}")), name)
        for name in TRACKED_COLUMNS
    ]
    return with_lag_lead(versions, ["id"], "valid_from", integer_chunks(22)).select(
        "id",
        F.col("ordinal").cast("int").alias("version"),
        "valid_from",
        F.col("next_position").alias("valid_to"),
        *TRACKED_COLUMNS,
        F.when(F.col("ordinal") > 1, F.concat_ws(",", *changed_columns)).alias(
            "changed"
        ),
    )


def get_versions_as_of(versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return the versions valid at `as_of`, giving a point-in-time view of the catalog."""
    epoch_ms = F.unix_millis(F.lit(as_of))
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > epoch_ms)
    return versions.filter((F.col("valid_from") <= epoch_ms) & still_valid)


def revision_drift(history: DataFrame) -> DataFrame:
    """Summarize the changes between each event's first and latest revision, per network."""
    revision = F.struct(
        *STORED_ORDER_COLUMNS, "mag", "type", places.area().alias("area")
    )
    first_and_last = history.groupBy(*EVENT_KEY).agg(
        F.min(revision).alias("first"), F.max(revision).alias("last")
    )

    def has_changed(name: str) -> Column:
        return ~F.col(f"first.{name}").eqNullSafe(F.col(f"last.{name}"))

    is_comparable = (
        has_changed("updated")
        & has_plausible_mag("first.mag")
        & has_plausible_mag("last.mag")
    )
    mag_delta = F.when(
        is_comparable,
        F.col("last.mag").cast("double") - F.col("first.mag").cast("double"),
    )
    return first_and_last.groupBy("net").agg(
        F.count("*").alias("events"),
        F.count_if(has_changed("updated")).alias("revised"),
        F.count_if(has_changed("area")).alias("area_changed"),
        F.count_if(has_changed("type")).alias("type_changed"),
        F.avg(mag_delta).alias("mean_shift"),
        F.avg(F.abs(mag_delta)).alias("mean_abs_shift"),
        F.max(F.abs(mag_delta)).alias("max_abs_shift"),
    )
