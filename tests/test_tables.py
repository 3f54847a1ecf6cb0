"""Warehouse tables lose no data during appends, overwrites, repairs or interrupted writes."""

import datetime as dt
import json
from unittest import mock

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quakelake.cli import main
from quakelake.functions import places
from quakelake.jobs.load import Folders, load_archive
from quakelake.jobs.publish import run_reports
from quakelake.jobs.repair import load_with_area_rule, roll_back_replays
from quakelake.operators.quality import check_table
from quakelake.sources.document_files import DocumentArchive
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.inputs import QUAKE_BATCH
from quakelake.sources.warehouse import (
    ConnectorTable,
    FolderTable,
    build_load_id_prefix,
)
from tests.builders import (
    START,
    document,
    make_event,
    make_events_df,
    feature,
    make_input_df,
    timestamp_at,
    collect_sorted_rows,
)
from tests.costs import costs
from tests.stops import stopped_after


@pytest.fixture(params=["folder", "connector"])
def table(request, spark, tmp_path):
    if request.param == "folder":
        return FolderTable(spark, str(tmp_path / "table"))
    return ConnectorTable(
        spark, source_format="orc", options={"path": str(tmp_path / "table")}
    )


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(make_events_df(spark, [make_event("old")]))
    failing_expr = F.when(F.col("id") < 3, "new").otherwise(F.raise_error("lost"))
    replacement_df = (
        make_events_df(spark, [make_event(1)])
        .join(spark.range(4))
        .withColumn("code", failing_expr)
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(replacement_df)
    assert collect_sorted_rows(table.read(), "code") == ["old"]


def test_loads_with_same_timestamp_are_each_appended_once(spark, table):
    table.replace(make_events_df(spark, [make_event(1)]))
    for load_id in ("monday", "monday", "tuesday"):
        table.append_once(
            make_events_df(spark, [make_event(1), make_event(load_id)]), F.lit(load_id)
        )
    assert collect_sorted_rows(table.read(), "code") == [
        "1",
        "1",
        "1",
        "monday",
        "tuesday",
    ]
    assert table.count_loads(["monday", "sunday"]) == {"monday": 2}


def test_connector_retry_skips_written_but_unrecorded_load(spark, tmp_path):
    table = ConnectorTable(
        spark, source_format="orc", options={"path": str(tmp_path / "table")}
    )
    events_df = make_events_df(spark, [make_event(1)])
    # Fail after the second write, because the first creates the table.
    with stopped_after(ConnectorTable, "_write", 2):
        table.append_once(events_df, F.lit("monday"))
    table.append_once(events_df, F.lit("monday"))
    assert table.read().count() == 1


def test_folder_table_checks_and_reports_use_stored_schema(spark, tmp_path):
    drifted_df = make_events_df(spark, [make_event(1)]).drop("tz", "felt", "area")
    drifted_df = drifted_df.withColumns({"stray": F.lit(1), "sig": F.lit("high")})
    drifted_df.write.parquet(str(tmp_path), "overwrite")
    table = FolderTable(spark, str(tmp_path))
    failed_checks_df = check_table(table.read()).filter(~F.col("passed")).drop("passed")
    assert collect_sorted_rows(failed_checks_df) == [
        ("column_count", "table", "26"),
        ("column_type", "felt", "missing"),
        ("column_type", "sig", "string"),
        ("column_type", "tz", "missing"),
        ("not_null", "area", "missing"),
    ]
    assert collect_sorted_rows(
        run_reports(spark, table, START.date())["count_by_area"]
    ) == [(" Alpha, XX", 1)]


def make_downloads(spark, feeds, text):
    """Build a DataFrame with one downloaded file per feed, each containing the given text."""
    return spark.range(len(feeds)).select(
        F.lit(feeds).cast("array<string>")[F.col("id")].alias("feed"),
        F.lit(dt.date(2024, 8, 19)).alias("run_date"),
        F.format_string("%s.json", "id").alias("name"),
        F.lit(text).alias("document"),
    )


def test_archive_writes_in_single_pass_without_package_on_executors(spark, tmp_path):
    downloads_df = make_downloads(spark, ["all_day", "all_month"] * 5, "")
    df_class = type(downloads_df)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_spy:
        with costs(spark) as metrics:
            DocumentArchive(spark, str(tmp_path)).write(downloads_df)
    assert (metrics["rows_read"], metrics["rows_shuffled"]) == (10, 0)
    assert len(list(tmp_path.glob("all_*/20240819/*.json"))) == 10
    pickled = cloudpickle.dumps(map_spy.call_args.args[1])
    with mock.patch.dict("sys.modules", {DocumentArchive.__module__: None}):
        assert callable(cloudpickle.loads(pickled))


def test_archive_rejects_null_feed(spark, tmp_path):
    with pytest.raises((TypeError, PySparkException)):
        DocumentArchive(spark, str(tmp_path)).write(make_downloads(spark, [None], ""))
    assert not list(tmp_path.iterdir())


def test_feeds_with_edge_case_names_are_archived_and_loaded_separately(
    spark, tmp_path, table
):
    feeds = ["all_day", "", "_hidden", "a/b é", "007"]
    folders = Folders.under(str(tmp_path), str(tmp_path / "archive"))
    text = document(feature(1), feature(1), feature(2, place=None))
    DocumentArchive(spark, folders.archive).write(make_downloads(spark, feeds, text))
    assert load_archive(spark, folders, table, dt.time(6)).rows_loaded == 15
    assert collect_sorted_rows(table.read(), "code") == ["1"] * 10 + ["2"] * 5
    load_ids = [f"{build_load_id_prefix(feed, dt.time(6))}2024-08-19" for feed in feeds]
    assert table.count_loads(load_ids) == dict.fromkeys(load_ids, 3)


def test_archive_load_is_idempotent_and_reports_all_invalid_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    files = {
        "all_day/20240819/one line.gz": document(feature(1, place="Ridge")).encode(),
        "all_day/20240819/pretty": json.dumps(
            {"features": [feature(2)]}, indent=2
        ).encode(),
        "all_day/20240819/empty": b"",
        "all_day/20240819/twice": document(feature(3)).encode() * 2,
        "all_day/20240819/latin": document(feature(4)).encode().replace(b"XX", b"\xe9"),
        "all_month/20240819/unsound": document(feature(5, mag="high")).encode(),
        "all_month/20240819/same": document(feature(2)).encode(),
    }
    archive_dir = tmp_path / "the archive"
    for name, content in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(content)
    table = FolderTable(spark, str(tmp_path / "table"))
    for _ in range(2):
        report = load_archive(
            spark, Folders.under(str(tmp_path), str(archive_dir)), table, dt.time(6)
        )
    assert (report.rows_loaded, collect_sorted_rows(table.read(), "code")) == (
        3,
        ["1", "2", "2"],
    )
    assert collect_sorted_rows(
        report.rejected, F.substring_index("url", "/", -1), "reason"
    ) == [
        ("empty", "not_json"),
        ("latin", "not_json"),
        ("twice", "not_json"),
        ("unsound", "bad_number"),
    ]

    table_args = ["--table", f"{tmp_path}/daily"]
    load_args = f"--run-date 2024-08-19 --area-rule suffix-unknown --lake {tmp_path}/lake".split()
    assert (
        main(["load-daily", "--archive", str(archive_dir), *load_args, *table_args])
        == 0
    )
    assert main(["check", "--rows", "2", *table_args]) == 0


def test_new_area_rule_backfills_existing_rows_and_preserves_load_ids(spark, table):
    existing_df = make_events_df(
        spark, [make_event("stored", place="of A,\x1f B\N{NO-BREAK SPACE}")]
    )
    table.append_once(existing_df, F.lit("monday"))
    batch_df = make_input_df(spark, QUAKE_BATCH, [make_event("new", place=None)] * 2)
    checks_df = load_with_area_rule(batch_df, table, START, places.region_or_unknown)
    assert all(collect_sorted_rows(checks_df, "passed"))
    assert collect_sorted_rows(table.read(), "code", "area") == [
        *[("new", "Unknown")] * 2,
        ("stored", "B"),
    ]
    assert table.count_loads(["monday"]) == {"monday": 1}


def test_only_loads_with_identical_revisions_are_rolled_back(spark, table, tmp_path):
    events = [make_event(1), make_event(2, updated=None)]
    loads = [
        events,
        events[:1],
        [*events, events[0]],
        [make_event(1), make_event(2)],
        events,
    ]
    rows = [
        row | {"insert_dt": timestamp_at(n)}
        for n, load in enumerate(loads)
        for row in load
    ]
    table.replace(make_events_df(spark, rows))
    quarantine_path = str(tmp_path / "aside")
    with stopped_after(PartitionedDataset, "replace"):
        roll_back_replays(table, quarantine_path)
    assert table.read().count() == len(rows)
    for _ in range(2):
        report_df = roll_back_replays(table, quarantine_path)
        report_df = report_df.withColumn("replay_of", F.col("replay_of") == START)
        assert [row[1:] for row in collect_sorted_rows(report_df)] == [
            (None, 2, 0),
            (None, 1, 0),
            (True, 0, 3),
            (None, 2, 0),
            (True, 0, 2),
        ]
