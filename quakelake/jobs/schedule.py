"""End-to-end jobs for a scheduler to call. All can be safely interrupted and restarted."""

import datetime as dt
import json
import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.places import AreaRule
from quakelake.jobs.land import land_runs
from quakelake.jobs.load import Folders, load_daily, load_history
from quakelake.operators.flatten import with_area, with_load_time
from quakelake.operators.quality import load_date
from quakelake.operators.reports import day_area_overview
from quakelake.sources.fetch import FeedSource
from quakelake.sources.landing import DAILY_FEED, MONTHLY_FEED, Landing, Run, list_runs
from quakelake.sources.silver import rejected_documents
from quakelake.sources.warehouse import WarehouseTable, build_load_id_prefix

log = logging.getLogger(__name__)

# Scheduled loads use this UTC time on their run date as the load timestamp, regardless of when
# they actually run, so that a restart writes identical rows.
SCHEDULED_LOAD_TIME = dt.time(6)
_DAILY_LOAD_PREFIX = build_load_id_prefix(DAILY_FEED, SCHEDULED_LOAD_TIME)


class RunReport(NamedTuple):
    """A job's `summary`, `failed` requests and `rejected` documents."""

    summary: DataFrame
    failed: DataFrame
    rejected: DataFrame


def run_daily(
    requests: DataFrame,
    source: FeedSource,
    run_dates: Sequence[dt.date],
    folders: Folders,
    table: WarehouseTable,
    *,
    retries: int = 1,
    retry_delay_s: float = 0.0,
    area_rule: AreaRule = places.area,
) -> RunReport:
    """Land and load the past-day feed for the given run dates, and report metrics per run.

    The summary counts each run's `requests`, those `retried` after a failure, those `landed`, the
    landed ones `rejected` as invalid, and the run's rows now in the table (`rows_loaded`).
    """
    spark = requests.sparkSession
    runs = [Run(DAILY_FEED, run_date) for run_date in run_dates]
    failed = land_runs(
        requests,
        source,
        runs,
        folders.landing,
        retries=retries,
        retry_delay_s=retry_delay_s,
        resume=True,
    )
    load_report = load_daily(
        spark, run_dates, folders, table, SCHEDULED_LOAD_TIME, area_rule, once=True
    )
    rejected = load_report.rejected

    landed = Landing(spark, folders.landing).documents(runs)
    row_counts = table.count_loads(f"{_DAILY_LOAD_PREFIX}{day}" for day in run_dates)
    row_count_map = F.from_json(F.lit(json.dumps(row_counts)), "map<string, long>")
    rows_loaded = F.coalesce(
        F.try_element_at(row_count_map, _daily_load_id()), F.lit(0)
    )
    summary = _summarise_stage_counts(landed, failed, rejected).withColumn(
        "rows_loaded", rows_loaded
    )
    return RunReport(summary, failed, rejected)


def build_warehouse(
    requests: DataFrame, source: FeedSource, folders: Folders, table: WarehouseTable
) -> RunReport:
    """Load a table from the first past-month run and all later past-day runs, and summarise it."""
    spark = requests.sparkSession
    runs = list_runs(requests)
    baseline_runs = [run for run in runs if run.feed == MONTHLY_FEED][:1]
    baseline_date = baseline_runs[0].run_date if baseline_runs else dt.date.min
    daily_runs = [
        run for run in runs if run.feed == DAILY_FEED and run.run_date > baseline_date
    ]

    failed = land_runs(requests, source, baseline_runs + daily_runs, folders.landing)
    if baseline_runs:
        load_history(spark, baseline_date, folders, table, SCHEDULED_LOAD_TIME)
    run_dates = [run.run_date for run in daily_runs]
    load_daily(spark, run_dates, folders, table, SCHEDULED_LOAD_TIME, once=True)
    rejected = rejected_documents(spark, folders.rejected).read(
        baseline_runs + daily_runs
    )
    return RunReport(day_area_overview(table.read()), failed, rejected)


def catch_up(
    batch: DataFrame, table: WarehouseTable, area_rule: AreaRule = places.area
) -> list[dt.date]:
    """Backfill the runs in `batch` whose dates have no load in the table, and return those dates.

    Each run is appended atomically, so a restart loads exactly the runs that are still missing.
    """
    loaded_dates = table.read().select(load_date().alias("run_date")).distinct()
    missing_dates = (
        batch.select("run_date").distinct().join(loaded_dates, "run_date", "left_anti")
    )
    run_dates = sorted(row.run_date for row in missing_dates.collect())
    if run_dates:
        events = with_area(batch.filter(F.col("run_date").isin(run_dates)), area_rule)
        table.append_once(with_load_time(events, SCHEDULED_LOAD_TIME), _daily_load_id())
    log.info("Caught up on %d runs", len(run_dates))
    return run_dates


def _daily_load_id() -> Column:
    return F.concat(F.lit(_DAILY_LOAD_PREFIX), "run_date")


def _summarise_stage_counts(
    landed: DataFrame, failed: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the records at each stage per run date, using each stage's stored output."""
    true_lit = F.lit(True)
    request_columns = [
        "run_date",
        true_lit.alias("requests"),
        (F.col("attempts") > 1).alias("retried"),
    ]
    stage_flags = [
        landed.select(*request_columns, true_lit.alias("landed")),
        failed.select(*request_columns),
        rejected.select("run_date", true_lit.alias("rejected")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_flags
    )
    counts = [
        F.count_if(name).alias(name) for name in combined.drop("run_date").columns
    ]
    return combined.groupBy("run_date").agg(*counts)
