"""Plans that maintain the latest row per event and reconcile it with the source."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.jobs import merge
from quakelake.jobs.publish import write_catalog
from quakelake.jobs.schedule import SCHEDULED_LOAD_TIME
from quakelake.operators import revisions, snapshots
from quakelake.operators.flatten import flatten_geometry
from quakelake.plans import sql
from quakelake.plans.common import archive
from quakelake.scratch import materialize, new_scratch_path
from quakelake.sources.fetch import fetch_documents
from quakelake.sources.files import write_and_reload
from quakelake.sources.inputs import (
    FEED_FEATURES,
    FEED_REQUESTS,
    QUAKE_BATCH,
    QUAKE_HISTORY,
)
from quakelake.sources.landing import MONTHLY_FEED, in_runs, list_runs

# Default timestamp for the point-in-time query in `catalog_as_of`.
AS_OF = dt.datetime(2024, 8, 6, tzinfo=dt.UTC)


def compact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only table to the latest row per event, partitioned by event month."""
    history = QUAKE_HISTORY.read(spark, data_dir)
    return flatten_geometry(write_catalog(history, new_scratch_path(spark, "catalog")))


COMPACT_CATALOG_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, loaded_at AS insert_dt, time[:7] AS event_month, rows_merged
FROM {sql.EVENTS}
JOIN (SELECT net, code, count(*) AS rows_merged FROM quake_history GROUP BY ALL) USING (net, code)
"""


def daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending runs into a table of current events and return its rows."""
    table = merge.CurrentEvents(spark, new_scratch_path(spark, "current"))
    table.start_from_history(QUAKE_HISTORY.read(spark, data_dir))
    table.upsert_runs(QUAKE_BATCH.read(spark, data_dir), SCHEDULED_LOAD_TIME)
    return flatten_geometry(table.read().drop("written_on"))


DAILY_UPSERT_SQL = f"""
SELECT * EXCLUDE turn FROM (
    SELECT 1 AS turn, {sql.WAREHOUSE_COLUMNS} FROM {sql.EVENTS}
    UNION ALL SELECT 2, {sql.WAREHOUSE_COLUMNS} FROM {sql.BATCH})
QUALIFY row_number() OVER (
    PARTITION BY net, code ORDER BY updated DESC NULLS LAST, turn, insert_dt) = 1
"""


def monthly_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every past-month snapshot to a table of current events, including deletions."""
    table = merge.CurrentEvents(spark, new_scratch_path(spark, "current"))
    table.start_from_history(QUAKE_HISTORY.read(spark, data_dir))
    requests = _read_monthly_requests(spark, data_dir)
    run_dates = [run.run_date for run in list_runs(requests)]
    documents = fetch_documents(requests, archive(spark, data_dir))
    table.sync_snapshots(documents, run_dates, SCHEDULED_LOAD_TIME)
    return table.read().select("net", "code", "updated", "written_on")


_SOUND_URLS_SQL = f"""(
    SELECT DISTINCT run_date, url AS feed_url FROM {sql.LANDED} JOIN {sql.VALID_DOCUMENTS} USING (response_id)
    WHERE feed = 'all_month')"""

MONTHLY_SYNC_SQL = f"""
WITH listed AS MATERIALIZED (
    FROM {sql.LANDED_ROWS} WHERE feed = 'all_month' AND net IS NOT NULL AND code IS NOT NULL),
runs AS (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_run
    FROM (SELECT DISTINCT run_date FROM feed_requests WHERE feed = 'all_month')),
deleted AS (
    SELECT net, code, max(next_run) AS deleted_on
    FROM listed l JOIN runs USING (run_date)
    JOIN {_SOUND_URLS_SQL} u ON u.run_date = next_run AND u.feed_url = l.feed_url
    WHERE time::TIMESTAMP >= next_run - 28 AND NOT EXISTS (
        FROM listed n WHERE n.run_date = next_run AND n.net = l.net AND n.code = l.code)
    GROUP BY ALL)
SELECT net, code, updated, written_on
FROM (SELECT net, code, updated, NULL::DATE AS written_on FROM quake_history
    UNION ALL SELECT net, code, updated, run_date FROM listed)
LEFT JOIN deleted USING (net, code)
WHERE deleted_on IS NULL OR written_on > deleted_on
QUALIFY row_number() OVER (
    PARTITION BY net, code ORDER BY updated DESC NULLS LAST, written_on NULLS FIRST) = 1
"""


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of current events by day and area, then refresh it with the pending runs."""
    summary = merge.DailySummary(spark, new_scratch_path(spark, "summary"))
    summary.start_from_history(QUAKE_HISTORY.read(spark, data_dir))
    summary.refresh(QUAKE_BATCH.read(spark, data_dir))
    return summary.read()


INCREMENTAL_REPORT_REFRESH_SQL = f"""
SELECT time[:10]::DATE AS earthquake_date, area, count(*) AS events,
    avg(mag::DOUBLE) AS avg_mag, max(mag) AS max_mag
FROM ({DAILY_UPSERT_SQL}) GROUP BY ALL
"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each event with its validity interval (SCD Type 2)."""
    versions = revisions.build_version_history(FEED_FEATURES.read(spark, data_dir))
    return write_and_reload(versions, new_scratch_path(spark, "versions"))


REVISION_HISTORY_SQL = """
WITH versions AS (
    SELECT id, properties.updated AS valid_from, properties.mag, properties.place, properties.status
    FROM feed_features WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY received_at, receipt_id) = 1)
SELECT id, (row_number() OVER w)::INT AS version, valid_from, lead(valid_from) OVER w AS valid_to,
    mag, place, status,
    CASE WHEN row_number() OVER w > 1 THEN concat_ws(',',
        CASE WHEN mag IS DISTINCT FROM lag(mag) OVER w THEN 'mag' END,
        CASE WHEN place IS DISTINCT FROM lag(place) OVER w THEN 'place' END,
        CASE WHEN status IS DISTINCT FROM lag(status) OVER w THEN 'status' END) END AS changed
FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from)
"""


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Return the version of each event that was current at `as_of`, to reproduce a past report."""
    versions = revisions.build_version_history(FEED_FEATURES.read(spark, data_dir))
    return revisions.get_versions_as_of(versions, as_of)


CATALOG_AS_OF_SQL = f"""
FROM ({REVISION_HISTORY_SQL}) WHERE valid_from <= epoch_ms(TIMESTAMP '2024-08-06')
QUALIFY version = max(version) OVER (PARTITION BY id)
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest past-month snapshots to find added, revised and withdrawn events."""
    requests = _read_monthly_requests(spark, data_dir)
    runs = list_runs(requests)[-2:]
    documents = fetch_documents(
        requests.filter(in_runs(runs)), archive(spark, data_dir)
    )
    # With fewer than two runs, no URL has a valid document on both dates, so the result is empty.
    *_, old_date, new_date = [None, None, *[run.run_date for run in runs]]
    return snapshots.diff_snapshots(
        materialize(snapshots.build_listing(documents)), old_date, new_date
    )


SNAPSHOT_DIFF_SQL = f"""
WITH runs AS (
    SELECT DISTINCT run_date FROM feed_requests WHERE feed = 'all_month' ORDER BY 1 DESC LIMIT 2),
urls AS (
    SELECT feed_url AS url FROM {_SOUND_URLS_SQL} JOIN runs USING (run_date)
    GROUP BY ALL HAVING count(*) = 2),
listed AS MATERIALIZED (
    SELECT run_date, id, max(properties.updated) AS updated, max(properties.time) AS time
    FROM {sql.LANDED_FEATURES} JOIN urls USING (url)
    WHERE feed = 'all_month' AND id IS NOT NULL GROUP BY ALL)
SELECT id, o.updated AS old_updated, n.updated AS new_updated,
    CASE WHEN o.id IS NULL THEN 'added'
        WHEN n.id IS NOT NULL THEN if(o.updated IS DISTINCT FROM n.updated, 'revised', 'same')
        WHEN o.time >= (SELECT epoch_ms((max(run_date) - 28)::TIMESTAMP) FROM runs)
            THEN 'withdrawn'
        ELSE 'expired' END AS change
FROM (FROM listed WHERE run_date = (SELECT min(run_date) FROM runs)) o
FULL JOIN (FROM listed WHERE run_date = (SELECT max(run_date) FROM runs)) n USING (id)
"""


def table_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table with the past-month feed, flagging events that are missing or stale."""
    documents = fetch_documents(
        _read_monthly_requests(spark, data_dir), archive(spark, data_dir)
    )
    return snapshots.reconcile(
        snapshots.build_listing(documents), QUAKE_HISTORY.read(spark, data_dir)
    )


TABLE_FEED_RECONCILE_SQL = f"""
WITH in_feed AS (
    SELECT properties.net, properties.code,
        {sql.utc_text("max(properties.updated)")} AS feed_updated
    FROM {sql.LANDED_FEATURES}
    WHERE feed = 'all_month' AND properties.net IS NOT NULL AND properties.code IS NOT NULL
        AND properties.time * 1000 <= (SELECT epoch_us(max(insert_dt)) FROM quake_history)
    GROUP BY ALL)
SELECT net, code, feed_updated, max(updated) AS table_updated, count(insert_dt) AS table_rows,
    CASE WHEN table_rows = 0 THEN 'missing'
        WHEN table_updated IS NOT DISTINCT FROM feed_updated THEN 'current'
        WHEN coalesce(table_updated, '') < feed_updated THEN 'stale' ELSE 'ahead' END AS state
FROM in_feed LEFT JOIN quake_history USING (net, code) GROUP BY net, code, feed_updated
"""


def _read_monthly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEED_REQUESTS.read(spark, data_dir).filter(F.col("feed") == MONTHLY_FEED)
