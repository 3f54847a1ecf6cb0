"""Diff past-month snapshots and reconcile them with the warehouse table.

The input is a *listing*: the `run_date`, `feed_url`, `id`, `properties` and `geometry` of every
feature in the valid documents of a set of runs, plus one row of nulls per valid document with no
features. If a URL has no rows in a run, it failed or was rejected, so deletions cannot be inferred.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import last_per_key
from quakelake.functions.times import make_utc_timestamp, utc_text
from quakelake.operators.documents import parse_documents, explode_valid_features
from quakelake.operators.flatten import flatten
from quakelake.operators.revisions import is_newer
from quakelake.schema import EVENT_KEY, EVENT_SCHEMA
from quakelake.scratch import materialize

# The feed covers 30 days. Events up to this age on the run date are safely within that window.
GUARANTEED_COVERAGE_DAYS = 28


def build_listing(documents: DataFrame) -> DataFrame:
    """Build a listing from valid JSON documents with `run_date` and `url` columns."""
    parsed = parse_documents(documents).withColumnRenamed("url", "feed_url")
    return explode_valid_features(parsed, "run_date", "feed_url", keep_empty=True)


def diff_snapshots(
    listing: DataFrame, old_date: dt.date | None, new_date: dt.date | None
) -> DataFrame:
    """Classify each feature ID's `change` between two runs, using only URLs valid in both.

    An ID in both runs is `same` or `revised`, depending on `updated`. An ID only in the newer run
    is `added`. An ID only in the older run is `withdrawn` (deleted at the source) if it is still
    within the feed's coverage window, and `expired` otherwise.
    """
    in_older = F.col("run_date") == old_date
    in_newer = F.col("run_date") == new_date
    # Materialize so that Spark can split the skewed join when one URL has most of the features.
    common_urls = materialize(
        listing.groupBy("feed_url")
        .agg((F.bool_or(in_older) & F.bool_or(in_newer)).alias("in_both"))
        .filter("in_both")
    )
    events = (
        listing.filter(F.col("id").isNotNull() & (in_older | in_newer))
        .join(common_urls, "feed_url", "left_semi")
        .groupBy("id")
        .agg(
            F.bool_or(in_older).alias("was_listed"),
            F.bool_or(in_newer).alias("is_listed"),
            F.max(F.when(in_older, F.col("properties.time"))).alias("old_time"),
            F.max(F.when(in_older, F.col("properties.updated"))).alias("old_updated"),
            F.max(F.when(in_newer, F.col("properties.updated"))).alias("new_updated"),
        )
    )
    is_unchanged = F.col("old_updated").eqNullSafe(F.col("new_updated"))
    change = (
        F.when(~F.col("was_listed"), "added")
        .when(F.col("is_listed"), F.when(is_unchanged, "same").otherwise("revised"))
        .when(_should_be_listed(F.col("old_time"), F.lit(new_date)), "withdrawn")
        .otherwise("expired")
    )
    return events.select("id", "old_updated", "new_updated", change.alias("change"))


def reconcile(listing: DataFrame, history: DataFrame) -> DataFrame:
    """Check whether the table has the latest revision of each listed event up to the last load.

    `state` is `missing` if the event is not in the table. Otherwise it is `stale`, `current` or
    `ahead` when the table's latest `updated` is before, equal to or after the feed's, respectively.
    """
    last_load_ms = history.agg(F.unix_millis(F.max("insert_dt"))).scalar()
    feed_events = materialize(
        _select_keyed_features(listing)
        .filter(F.col("properties.time") <= last_load_ms)
        .groupBy(*EVENT_KEY)
        .agg(utc_text(F.max("properties.updated")).alias("feed_updated"))
    )
    # The table is much larger than a snapshot, so filter to the listed events before aggregating.
    matched_history = history.join(
        feed_events.select(*EVENT_KEY), list(EVENT_KEY), "left_semi"
    )
    table_events = matched_history.groupBy(*EVENT_KEY).agg(
        F.max("updated").alias("table_updated"), F.count("*").alias("table_rows")
    )
    feed_updated = F.col("feed_updated")
    table_updated = F.col("table_updated")
    state = (
        F.when(F.col("table_rows") == 0, "missing")
        .when(is_newer(feed_updated, table_updated), "stale")
        .when(is_newer(table_updated, feed_updated), "ahead")
        .otherwise("current")
    )
    joined = feed_events.join(table_events, list(EVENT_KEY), "left").fillna(
        {"table_rows": 0}
    )
    return joined.withColumn("state", state)


def net_changes(listing: DataFrame, run_dates: Sequence[dt.date]) -> DataFrame:
    """Compute the net change per event from applying consecutive snapshots in order.

    Each row is a flattened event with the `run_date` that wrote it. `withdrawn` means a run deleted
    the event, which invalidates any stored row. `relisted` means it reappeared in a later run.
    """
    flattened = flatten(
        _select_keyed_features(listing),
        "run_date",
        F.col("properties.updated").alias("updated_ms"),
    )
    deletions = materialize(_find_latest_deletions(listing, run_dates))
    flagged = flattened.join(deletions, list(EVENT_KEY), "left").withColumns(
        {
            "withdrawn": F.col("withdrawn_on").isNotNull(),
            "relisted": (F.col("run_date") > F.col("withdrawn_on")).eqNullSafe(True),
        }
    )
    # The hash is only a deterministic tiebreaker for rows that differ but share the same `updated`.
    event_cols = EVENT_SCHEMA.names
    order_by = [
        "relisted",
        "updated",
        -F.unix_date("run_date"),
        "updated_ms",
        F.xxhash64(*event_cols),
    ]
    return last_per_key(
        flagged, EVENT_KEY, order_by, [*event_cols, "run_date", "withdrawn", "relisted"]
    )


def _find_latest_deletions(
    listing: DataFrame, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Find the latest run in which each event was missing but expected from the previous run."""
    dates = F.lit(sorted(run_dates)).cast("array<date>")
    # `array_position` is 1-based and `get` is 0-based, so this returns the next run date.
    next_run = F.get(dates, F.array_position(dates, F.col("run_date")).cast("int"))
    keyed_features = _select_keyed_features(listing)
    expected = (
        keyed_features.withColumn("run_date", next_run)
        .filter(_should_be_listed(F.col("properties.time"), F.col("run_date")))
        .select("run_date", "feed_url", *EVENT_KEY)
    )
    valid_urls = materialize(listing.select("run_date", "feed_url").distinct())
    actual = keyed_features.select("run_date", *EVENT_KEY).distinct()
    return (
        expected.distinct()
        .join(actual, actual.columns, "left_anti")
        .join(valid_urls, valid_urls.columns, "left_semi")
        .groupBy(*EVENT_KEY)
        .agg(F.max("run_date").alias("withdrawn_on"))
    )


def _select_keyed_features(listing: DataFrame) -> DataFrame:
    """Promote the event key to top-level columns and drop features with a null key column."""
    keys = {name: F.col(f"properties.{name}") for name in EVENT_KEY}
    return listing.withColumns(keys).dropna(subset=EVENT_KEY)


def _should_be_listed(time_ms: Column, run_date: Column) -> Column:
    return time_ms >= F.unix_millis(
        make_utc_timestamp(F.date_sub(run_date, GUARANTEED_COVERAGE_DAYS), dt.time())
    )
