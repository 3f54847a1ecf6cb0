"""Plans that run the load jobs end to end on the recorded feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.jobs.land import land_runs
from quakelake.jobs.load import Folders, load_archive, load_daily, load_history
from quakelake.jobs.repair import load_with_area_rule, roll_back_replays
from quakelake.jobs.schedule import (
    SCHEDULED_LOAD_TIME,
    build_warehouse,
    catch_up,
    run_daily,
)
from quakelake.operators.flatten import flatten_geometry, with_area, with_load_time
from quakelake.operators.quality import count_by_load_date
from quakelake.plans import sql
from quakelake.plans.common import read_accepted_responses, archive, read_warehouse_rows
from quakelake.scratch import new_scratch_path
from quakelake.sources.document_files import DocumentArchive
from quakelake.sources.fetch import ReplaySource
from quakelake.sources.inputs import FEED_REQUESTS, FEED_RESPONSES, QUAKE_BATCH
from quakelake.sources.landing import DAILY_FEED, MONTHLY_FEED, list_runs
from quakelake.sources.warehouse import FolderTable, create_if_missing


def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with each past-month run in order and return its final rows."""
    folders, table = _create_lake(spark)
    requests = FEED_REQUESTS.read(spark, data_dir)
    runs = list_runs(requests, MONTHLY_FEED)
    land_runs(requests, archive(spark, data_dir), runs, folders.landing)
    for run in runs:
        load_history(spark, run.run_date, folders, table, SCHEDULED_LOAD_TIME)
    if not table.exists():
        create_if_missing(spark, table)
    return flatten_geometry(table.read())


HISTORICAL_LOAD_SQL = f"""
SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.LANDED_ROWS}
WHERE feed = 'all_month' AND run_date = (
    SELECT max(run_date) FROM {sql.LANDED} JOIN {sql.VALID_DOCUMENTS} USING (response_id)
    WHERE feed = 'all_month')
"""


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every past-day run to a copy of the warehouse table and return its final rows."""
    folders, table = _create_lake(spark)
    table.replace(read_warehouse_rows(spark, data_dir))
    requests = FEED_REQUESTS.read(spark, data_dir)
    runs = list_runs(requests, DAILY_FEED)
    land_runs(requests, archive(spark, data_dir), runs, folders.landing)
    load_daily(
        spark, [run.run_date for run in runs], folders, table, SCHEDULED_LOAD_TIME
    )
    return flatten_geometry(table.read())


DAILY_LOAD_SQL = f"""
SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.ROWS}
UNION ALL SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.LANDED_ROWS} WHERE feed = 'all_day'
"""


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each accepted response as a plain file and load a new table from only those files."""
    root = new_scratch_path(spark, "lake")
    folders = Folders.under(root, f"{root}/archive")
    table = FolderTable(spark, f"{root}/warehouse")
    bodies = read_accepted_responses(spark, data_dir).filter(
        F.col("document").isNotNull()
    )
    downloads = bodies.join(FEED_REQUESTS.read(spark, data_dir), "request_id")
    archive_files = downloads.withColumn(
        "name", F.format_string("%s.json", "response_id")
    )
    DocumentArchive(spark, folders.archive).write(archive_files)
    load_archive(spark, folders, table, SCHEDULED_LOAD_TIME)
    return flatten_geometry(table.read())


ARCHIVE_LOAD_SQL = f"""
SELECT {sql.FLATTENED_COLUMNS}, {sql.area("properties.place")} AS area,
    run_date + INTERVAL 6 HOUR AS insert_dt
FROM feed_requests JOIN feed_responses USING (request_id)
JOIN {sql.VALID_DOCUMENTS} USING (response_id) JOIN {sql.FEATURES} USING (response_id)
"""


def area_rule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending runs and set `area` to the state or country on existing and new rows."""
    table = _copy_warehouse(spark, data_dir)
    batch = QUAKE_BATCH.read(spark, data_dir)
    load_with_area_rule(batch, table, SCHEDULED_LOAD_TIME, places.region_or_unknown)
    return flatten_geometry(table.read())


AREA_RULE_LOAD_SQL = f"""
SELECT * REPLACE (coalesce({sql.suffix(also=sql.SEPARATORS)}, 'Unknown') AS area)
FROM (SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.ROWS}
    UNION ALL SELECT {sql.WAREHOUSE_COLUMNS} FROM {sql.BATCH})
"""


def replay_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back duplicate loads appended by reruns and report rows kept and removed per load."""
    return roll_back_replays(
        _copy_warehouse(spark, data_dir), new_scratch_path(spark, "replays")
    )


REPLAY_ROLLBACK_SQL = f"""
WITH loads AS (
    SELECT loaded_at, count(*) AS n, list_sort(list(DISTINCT to_json([net, code, updated]))) AS held
    FROM {sql.ROWS} GROUP BY ALL),
judged AS (
    SELECT *, nullif(min(loaded_at) OVER (PARTITION BY held), loaded_at) AS replay_of FROM loads)
SELECT loaded_at AS insert_dt, replay_of, if(replay_of IS NULL, n, 0) AS rows_kept,
    n - rows_kept AS rows_removed
FROM judged
"""


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load every past-day run with one retry, and return a summary of each run."""
    requests = FEED_REQUESTS.read(spark, data_dir)
    source = ReplaySource(FEED_RESPONSES.read(spark, data_dir))
    run_dates = [run.run_date for run in list_runs(requests, DAILY_FEED)]
    return run_daily(requests, source, run_dates, *_create_lake(spark)).summary


SCHEDULED_DAILY_RUN_SQL = f"""
WITH attempts AS (
    SELECT request_id, response_id, {sql.IS_VALID_RESPONSE} AS good,
        row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) AS attempt
    FROM feed_responses),
landed AS (
    SELECT request_id, min(attempt) AS attempt, arg_min(response_id, attempt) AS response_id
    FROM attempts WHERE good AND attempt <= 2 GROUP BY ALL),
sound AS (
    SELECT response_id, count(position) AS features
    FROM {sql.VALID_DOCUMENTS} LEFT JOIN {sql.FEATURES} USING (response_id) GROUP BY ALL)
SELECT run_date, count(*) AS requests, count(*) FILTER (attempt IS DISTINCT FROM 1) AS retried,
    count(attempt) AS landed, count(attempt) - count(features) AS rejected,
    coalesce(sum(features), 0)::BIGINT AS rows_loaded
FROM feed_requests LEFT JOIN landed USING (request_id) LEFT JOIN sound USING (response_id)
WHERE feed = 'all_day' GROUP BY ALL
"""


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three warehouse layers from scratch and return a summary by day and area."""
    requests = FEED_REQUESTS.read(spark, data_dir)
    return build_warehouse(
        requests, archive(spark, data_dir), *_create_lake(spark)
    ).summary


FEED_TO_REPORTS_SQL = f"""
WITH base AS (SELECT min(run_date) FROM feed_requests WHERE feed = 'all_month')
SELECT time[:10]::DATE AS earthquake_date, area, count(*) AS n,
    count(*) FILTER (type = 'earthquake') AS earthquakes, count(*) FILTER (mag > 5) AS strong,
    avg(mag::DOUBLE) AS avg_mag, max(mag) AS max_mag
FROM {sql.LANDED_ROWS}
WHERE feed = 'all_month' AND run_date = (FROM base)
    OR feed = 'all_day' AND coalesce(run_date > (FROM base), true)
GROUP BY ALL
"""


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pending runs missing from the table and count the rows per load date."""
    table = _copy_warehouse(spark, data_dir)
    backfilled_dates = catch_up(QUAKE_BATCH.read(spark, data_dir), table)
    return count_by_load_date(table.read()).withColumn(
        "caught_up", F.col("load_date").isin(backfilled_dates)
    )


CATCH_UP_RUNS_SQL = f"""
WITH stored AS (SELECT loaded_at::DATE AS load_date, net, code, false AS caught_up FROM {sql.ROWS})
SELECT load_date, count(*) AS n, count(DISTINCT (net, code)) AS events, caught_up
FROM (FROM stored UNION ALL SELECT run_date, net, code, true FROM quake_batch
    WHERE run_date NOT IN (SELECT load_date FROM stored))
GROUP BY ALL
"""


def load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending runs as they would be loaded, with the area and load timestamp added."""
    batch = with_area(QUAKE_BATCH.read(spark, data_dir))
    return flatten_geometry(with_load_time(batch, SCHEDULED_LOAD_TIME))


LOAD_STAMP_SQL = f"SELECT run_date, {sql.WAREHOUSE_COLUMNS} FROM {sql.BATCH}"


def _copy_warehouse(spark: SparkSession, data_dir: str) -> FolderTable:
    table = FolderTable(spark, new_scratch_path(spark, "warehouse"))
    table.replace(read_warehouse_rows(spark, data_dir))
    return table


def _create_lake(spark: SparkSession) -> tuple[Folders, FolderTable]:
    root = new_scratch_path(spark, "lake")
    return Folders.under(root), FolderTable(spark, f"{root}/warehouse")
