"""Load landed documents: parse, flatten, add area, write silver, add load time, write the table.

Jobs raise on failure. A rerun overwrites the partitions previously written for the same run.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.places import AreaRule
from quakelake.operators.documents import (
    explode_all_features,
    parse_documents,
    explode_valid_features,
)
from quakelake.operators.flatten import (
    LoadTime,
    get_invalid_features,
    flatten,
    with_area,
    with_load_time,
)
from quakelake.schema import EVENT_KEY
from quakelake.scratch import cached, observe_metrics
from quakelake.sources import silver
from quakelake.sources.document_files import DocumentArchive
from quakelake.sources.files import write_and_reload
from quakelake.sources.landing import DAILY_FEED, MONTHLY_FEED, Landing, Run
from quakelake.sources.warehouse import WarehouseTable, build_load_id_prefix

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folders:
    """Storage paths for the layers upstream of the warehouse table.

    If an `archive` of plain files is set, loads read from it instead of the landing folder.
    """

    landing: str
    silver: str
    rejected: str
    archive: str | None = None

    @classmethod
    def under(cls, root: str, archive: str | None = None) -> "Folders":
        """Build the default layout, with one subfolder of `root` per layer."""
        return cls(f"{root}/landing", f"{root}/silver", f"{root}/rejected", archive)


class LoadReport(NamedTuple):
    """The result of a load. `rejected` holds the invalid documents and their rejection reasons."""

    rows_loaded: int
    sound_documents: int
    rejected: DataFrame


class FlattenResult(NamedTuple):
    """Features split into flattened events and invalid features with a `reason`."""

    events: DataFrame
    broken: DataFrame


def load_history(
    spark: SparkSession,
    run_date: dt.date,
    folders: Folders,
    table: WarehouseTable,
    load_time: LoadTime = None,
    area_rule: AreaRule = places.area,
) -> LoadReport:
    """Overwrite the table with one run of the past-month feed.

    A run with no valid documents is not a usable snapshot, so it leaves the table unchanged.
    """
    runs = [Run(MONTHLY_FEED, run_date)]
    events, report = build_silver(spark, runs, folders, area_rule)
    if report.sound_documents:
        table.replace(with_load_time(events, load_time))
        log.info("Replaced the table by %d rows of %s", report.rows_loaded, run_date)
    else:
        log.warning(
            "The run of %s has no sound document; the table is unchanged", run_date
        )
    return report


def load_daily(
    spark: SparkSession,
    run_dates: Sequence[dt.date],
    folders: Folders,
    table: WarehouseTable,
    load_time: LoadTime = None,
    area_rule: AreaRule = places.area,
    *,
    once: bool = False,
) -> LoadReport:
    """Append runs of the past-day feed to the table, without deduplicating or merging.

    Reloading a run duplicates its rows unless `once` is set.
    """
    runs = [Run(DAILY_FEED, day) for day in run_dates]
    return _append_runs(spark, runs, folders, table, load_time, area_rule, once)


def load_archive(
    spark: SparkSession,
    folders: Folders,
    table: WarehouseTable,
    load_time: LoadTime = None,
    area_rule: AreaRule = places.area,
) -> LoadReport:
    """Idempotently append every run of every feed in `folders.archive`.

    A file that is not exactly one valid document is rejected entirely, with its location as `url`.
    """
    runs = DocumentArchive(spark, folders.archive).runs()
    return _append_runs(spark, runs, folders, table, load_time, area_rule, once=True)


def build_silver(
    spark: SparkSession,
    runs: Sequence[Run],
    folders: Folders,
    area_rule: AreaRule = places.area,
) -> tuple[DataFrame, LoadReport]:
    """Write the runs' silver partitions from their valid documents and read the events back."""
    silver_dataset = silver.silver_events(spark, folders.silver)
    rejected_dataset = silver.rejected_documents(spark, folders.rejected)
    archive = folders.archive and DocumentArchive(spark, folders.archive)
    with cached(
        _parse_documents(archive or Landing(spark, folders.landing), runs)
    ) as parsed:
        events = with_area(
            flatten(explode_valid_features(parsed, *Run._fields), *Run._fields),
            area_rule,
        )
        row_count = silver_dataset.replace(events, runs)
        documents, observation = observe_metrics(
            parsed, sound=F.count_if(F.col("reason").isNull())
        )
        if rejected_count := rejected_dataset.replace(
            documents.filter(F.col("reason").isNotNull()), runs
        ):
            log.warning(
                "Rejected %d documents; the reasons are in %s",
                rejected_count,
                folders.rejected,
            )
    return silver_dataset.read(runs), LoadReport(
        row_count, observation.get["sound"], rejected_dataset.read(runs)
    )


def load_with_quarantine(
    spark: SparkSession,
    runs: Sequence[Run],
    landing_folder: str,
    events_folder: str,
    quarantine_folder: str,
) -> FlattenResult:
    """Load the valid features of every landed document and quarantine the invalid ones."""
    accepted_dataset = silver.accepted_features(spark, events_folder)
    quarantine_dataset = silver.quarantined_features(spark, quarantine_folder)
    lineage_columns = [*Run._fields, "request_id"]
    with cached(_parse_documents(Landing(spark, landing_folder), runs)) as parsed:
        features = explode_all_features(parsed, *lineage_columns)
        is_valid = F.col("reason").isNull()
        events = flatten(features.filter(is_valid), *lineage_columns, "position", "id")
        accepted_dataset.replace(with_area(events), runs)
        if invalid_count := quarantine_dataset.replace(
            features.filter(~is_valid), runs
        ):
            log.warning(
                "Put %d features in quarantine in %s", invalid_count, quarantine_folder
            )
    return FlattenResult(accepted_dataset.read(runs), quarantine_dataset.read(runs))


def flatten_deliveries(
    features: DataFrame, quarantine_folder: str, *, strict: bool = False
) -> FlattenResult:
    """Flatten already parsed features, recording the invalid ones in `quarantine_folder`.

    With `strict`, any invalid feature raises a `ValueError` after that folder is written.
    """
    id_columns = ["receipt_id", "id", *[f"properties.{name}" for name in EVENT_KEY]]
    invalid_features, observation = observe_metrics(
        get_invalid_features(features).select(*id_columns, "reason"), n=F.count("*")
    )
    invalid_features = write_and_reload(invalid_features, quarantine_folder)
    if invalid_count := observation.get["n"]:
        message = f"{invalid_count} features are broken; the reasons are in {quarantine_folder}"
        if strict:
            raise ValueError(message)
        log.warning(message)
    return FlattenResult(flatten(features, "receipt_id"), invalid_features)


def _append_runs(
    spark: SparkSession,
    runs: Sequence[Run],
    folders: Folders,
    table: WarehouseTable,
    load_time: LoadTime,
    area_rule: AreaRule,
    once: bool,
) -> LoadReport:
    events, report = build_silver(spark, runs, folders, area_rule)
    rows = with_load_time(events, load_time)
    if once and runs:
        for feed in sorted({run.feed for run in runs}):
            load_id = F.concat(F.lit(build_load_id_prefix(feed, load_time)), "run_date")
            table.append_once(
                rows.filter(F.col("feed").eqNullSafe(feed or None)), load_id
            )
    else:
        table.append(rows)
    log.info("Appended %d rows of %d runs", report.rows_loaded, len(runs))
    return report


def _parse_documents(
    source: Landing | DocumentArchive, runs: Sequence[Run]
) -> DataFrame:
    parsed = parse_documents(source.documents(runs), known_json=source.only_json)
    return parsed.select(*Run._fields, "request_id", "url", "entries", "reason")
