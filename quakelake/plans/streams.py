"""Query plans that run the streaming jobs until the recorded feed is fully processed."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators.flatten import flatten_geometry
from quakelake.plans import sql
from quakelake.scratch import new_scratch_path
from quakelake.sources.inputs import (
    FEED_FEATURES,
    FEED_REQUESTS,
    FEED_RESPONSES,
    QUAKE_HISTORY,
)
from quakelake.streaming import aftershocks, ingest, monitors, swarms
from quakelake.streaming.runner import StreamRunner

_DELIVERIES_SQL = f"""(
    SELECT id, receipt_id, received_at, properties.*, {sql.area("properties.place")} AS area,
        geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat,
        len(geometry.coordinates) AS coordinates
    FROM feed_features WHERE properties IS NOT NULL)"""


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid past-day response exactly once as it arrives, and return the table."""
    responses_df = FEED_RESPONSES.stream(spark, data_dir)
    requests_df = FEED_REQUESTS.read(spark, data_dir)
    loaded_df = ingest.load_responses(responses_df, requests_df, _runner(spark)).drain()
    return flatten_geometry(loaded_df.drop("insert_dt"))


STREAM_FEED_LOAD_SQL = f"""
SELECT response_id, run_date, {sql.FLATTENED_COLUMNS}, {sql.area("properties.place")} AS area
FROM feed_requests JOIN feed_responses USING (request_id)
JOIN {sql.VALID_DOCUMENTS} USING (response_id) JOIN {sql.FEATURES} USING (response_id)
WHERE feed = 'all_day'
"""


def stream_distinct_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping polls into a change log with one row per revision."""
    return ingest.log_revisions(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()


STREAM_DISTINCT_REVISIONS_SQL = f"""
SELECT DISTINCT id, updated, time, mag, place, status FROM {_DELIVERIES_SQL}
"""


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a table of each event's latest revision from the live feed."""
    catalog_df = ingest.track_catalog(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()
    return flatten_geometry(catalog_df.drop("updated_ms", "received_at"))


STREAM_CURRENT_CATALOG_SQL = f"""
SELECT id, receipt_id, {sql.FLATTENED_COLUMNS} FROM feed_features WHERE {sql.IS_COMPLETE_FEATURE}
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY properties.updated DESC NULLS LAST, received_at DESC, receipt_id DESC) = 1
"""


def stream_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each delivery as `new`, `newer`, `same` or `older` relative to the warehouse table."""
    features_df = FEED_FEATURES.stream(spark, data_dir)
    history_df = QUAKE_HISTORY.read(spark, data_dir)
    return ingest.tag_changes(features_df, history_df, _runner(spark)).drain()


STREAM_TABLE_CHANGES_SQL = f"""
SELECT receipt_id, net, code,
    CASE WHEN e.insert_dt IS NULL THEN 'new' WHEN delivered = coalesce(e.updated, '') THEN 'same'
        WHEN delivered < e.updated THEN 'older' ELSE 'newer' END AS change,
    e.mag AS stored_mag
FROM (SELECT *, coalesce({sql.utc_text("updated")}, '') AS delivered FROM {_DELIVERIES_SQL})
LEFT JOIN {sql.EVENTS} e USING (net, code)
WHERE net IS NOT NULL AND code IS NOT NULL
"""


def stream_day_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the report by date and area, including a count of rows more than a day late."""
    return monitors.report_daily_deliveries(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()


STREAM_DAY_AREA_REPORT_SQL = f"""
SELECT make_timestamp(time * 1000)::DATE AS earthquake_date, area, count(*) AS n,
    count(*) FILTER (epoch_us(received_at) > (time + 86400000) * 1000) AS late,
    avg(mag::FLOAT::DOUBLE) AS avg_mag
FROM {_DELIVERIES_SQL} WHERE time IS NOT NULL GROUP BY ALL
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and max magnitude per network over six-hour windows sliding hourly."""
    return monitors.monitor_network_activity(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()


STREAM_SLIDING_ACTIVITY_SQL = f"""
SELECT net, date_trunc('hour', make_timestamp(time * 1000)) - to_hours(back) AS window_start,
    count(DISTINCT id) AS events, max(mag) AS max_mag
FROM (SELECT *, unnest(range(6)) AS back FROM {_DELIVERIES_SQL} WHERE time IS NOT NULL)
GROUP BY ALL
"""


def stream_strong_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per event ever reported above magnitude 5, flagging later retractions."""
    return monitors.alert_on_strong_events(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()


STREAM_STRONG_ALERTS_SQL = f"""
SELECT id, {sql.utc("a.received_at")} AS alerted_at, a.mag AS alert_mag, a.area,
    c.mag AS current_mag, coalesce(c.mag <= 5, true) AS retracted
FROM (FROM {_DELIVERIES_SQL} WHERE mag > 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, receipt_id) = 1) a
JOIN (FROM {_DELIVERIES_SQL} QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY updated DESC NULLS LAST, received_at DESC, receipt_id DESC) = 1) c USING (id)
"""


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms: sessions of three or more events in one area with no gap over six hours."""
    return swarms.track_swarms(
        FEED_FEATURES.stream(spark, data_dir), _runner(spark)
    ).drain()


STREAM_SWARM_SESSIONS_SQL = f"""
SELECT area, min(time) AS first_time, max(time) AS last_time, count(DISTINCT id) AS events,
    max(mag) AS max_mag
FROM (
    SELECT *, count(*) FILTER (pause > 21600000) OVER (PARTITION BY area ORDER BY time) AS burst
    FROM (
        SELECT *, time - lag(time) OVER (PARTITION BY area ORDER BY time) AS pause
        FROM {_DELIVERIES_SQL} WHERE time IS NOT NULL AND area IS NOT NULL))
GROUP BY area, burst HAVING events >= 3
"""


def stream_aftershock_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each strong event to subsequent events within one day and 50 km."""
    features_df = FEED_FEATURES.stream(spark, data_dir)
    return aftershocks.detect_aftershocks(features_df, _runner(spark)).drain()


STREAM_AFTERSHOCK_WATCH_SQL = f"""
WITH used AS (FROM {_DELIVERIES_SQL} WHERE coordinates >= 3 AND abs(lat) <= 90 AND abs(lon) <= 180)
SELECT DISTINCT a.id AS main_id, b.id AS follower_id
FROM used a JOIN used b ON b.time > a.time AND b.time <= a.time + 86400000
WHERE a.mag > 5 AND a.id <> b.id AND {sql.km("a", "b")} <= 50
"""


def _runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(spark, new_scratch_path(spark, "stream"))
