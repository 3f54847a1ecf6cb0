"""Tests for fetching, landing and loading a synthetic feed, including reruns and restarts."""

import datetime as dt
import io
import json
import urllib.error
import urllib.response

import pytest
from pyspark.sql import functions as F

from quakelake.jobs.land import fetch_with_cache, land_feed
from quakelake.jobs.load import (
    Folders,
    flatten_deliveries,
    load_daily,
    load_history,
    load_with_quarantine,
)
from quakelake.jobs.schedule import SCHEDULED_LOAD_TIME, catch_up, run_daily
from quakelake.schema import SILVER_SCHEMA, WAREHOUSE_SCHEMA
from quakelake.sources.fetch import ArchiveSource, ReplaySource, WebSource, fetch
from quakelake.sources.files import PartitionedDataset
from quakelake.sources.inputs import (
    FEED_FEATURES,
    FEED_REQUESTS,
    FEED_RESPONSES,
    QUAKE_BATCH,
)
from quakelake.sources.json_lines import read_json_lines, write_json_lines
from quakelake.sources.landing import Landing, Run
from quakelake.sources.warehouse import ConnectorTable, FolderTable
from tests.builders import (
    START,
    list_data_files,
    make_delivery,
    document,
    make_event,
    make_events_df,
    feature,
    make_input_df,
    make_request,
    response,
    collect_sorted_rows,
)
from tests.stops import stopped_after

MONDAY = dt.date(2024, 8, 19)
TUESDAY = dt.date(2024, 8, 20)
INVALID_DOCUMENT = document(feature(8), feature(9, mag="high"))


@pytest.fixture
def folders(tmp_path):
    return Folders.under(str(tmp_path))


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table"))


@pytest.fixture
def land(spark, folders):
    """Return a helper that lands a run with one request per body and returns failed requests."""

    def land_run(feed, run_date, *bodies):
        requests = [make_request(index, run_date, feed) for index in range(len(bodies))]
        responses = [response(index, index, body) for index, body in enumerate(bodies)]
        source = ArchiveSource(make_input_df(spark, FEED_RESPONSES, responses))
        requests_df = make_input_df(spark, FEED_REQUESTS, requests)
        return land_feed(requests_df, source, feed, run_date, folders.landing)

    return land_run


def test_web_source_returns_failures_as_rows(spark, tmp_path):
    contents = {"good": b'{"a": 1}', "page": b"<html>", "binary": b"\xff\xfe"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    urls = [(tmp_path / name).as_uri() for name in (*contents, "missing")] + [
        "not an address"
    ]
    rows = [make_request(index, MONDAY, url=url) for index, url in enumerate(urls)]
    requests_df = make_input_df(spark, FEED_REQUESTS, rows)

    source = WebSource(schemes=("file",), connections=2)
    cache_dir = str(tmp_path / "answers")
    expected = [
        (0, "ok"),
        (1, "not_json"),
        (2, "not_json"),
        (3, "no_answer"),
        (4, "no_answer"),
    ]
    assert (
        collect_sorted_rows(
            fetch_with_cache(requests_df, source, cache_dir), "request_id", "outcome"
        )
        == expected
    )
    (tmp_path / "good").write_bytes(b"{}")
    assert collect_sorted_rows(
        fetch_with_cache(requests_df, source, cache_dir).dropna(subset="body"), "body"
    ) == ['{"a": 1}']
    # Local files are blocked unless the file scheme is explicitly allowed.
    assert set(
        collect_sorted_rows(fetch(requests_df, WebSource(connections=1)), "outcome")
    ) == {"no_answer"}


def test_web_source_retries_only_failed_requests(spark, tmp_path):
    def open_url(url, timeout):
        name = url.rsplit("/")[-1]
        with open(tmp_path / name, "a+") as call_log:
            is_first_attempt = call_log.tell() == 0
            call_log.write("x")
        if name == "gone" or (name == "busy" and is_first_attempt):
            raise urllib.error.HTTPError(
                url, 404 if name == "gone" else 503, "", {}, None
            )
        return urllib.response.addinfourl(io.BytesIO(b"{}"), {}, url, 200)

    names = ("fine", "busy", "gone")
    rows = [
        make_request(i, MONDAY, url=f"https://feeds.example/{name}")
        for i, name in enumerate(names)
    ]
    source = WebSource(connections=1, open_url=open_url)
    responses_df = fetch(make_input_df(spark, FEED_REQUESTS, rows), source, retries=1)
    assert collect_sorted_rows(responses_df, "request_id", "status", "attempts") == [
        (0, 200, 1),
        (1, 200, 2),
        (2, 404, 2),
    ]
    assert [(tmp_path / name).read_text() for name in names] == ["x", "xx", "xx"]


def test_landing_rerun_overwrites_one_run_and_keeps_earlier_successes(
    spark, land, folders
):
    land("all_day", MONDAY, '{"run": "other"}')
    other_run_files = list_data_files(folders.landing)
    failed_df = land("all_day", TUESDAY, "[1]", "[2]", "[3")
    assert collect_sorted_rows(failed_df, "request_id", "outcome") == [(2, "not_json")]

    assert land("all_day", TUESDAY, "[10]", None, "[30]").isEmpty()
    landed_df = Landing(spark, folders.landing).documents([Run("all_day", TUESDAY)])
    assert collect_sorted_rows(landed_df, "document") == ["[10]", "[2]", "[30]"]
    assert other_run_files < list_data_files(folders.landing)


def test_large_document_is_fully_loaded(spark, land, folders, table):
    land("all_day", MONDAY, document(*[feature(1, title="x" * 100_000)] * 210))
    assert load_daily(spark, [MONDAY], folders, table).rows_loaded == 210


def test_historical_load_overwrites_table_unless_all_documents_are_invalid(
    spark, land, folders, table
):
    table.replace(make_events_df(spark, [make_event("old")]))
    land("all_month", MONDAY, document(feature(1), feature(1)), INVALID_DOCUMENT)
    report = load_history(spark, MONDAY, folders, table, START)
    assert (report.rows_loaded, report.sound_documents) == (2, 1)
    assert collect_sorted_rows(report.rejected, "request_id", "reason") == [
        (1, "bad_number")
    ]
    silver_df = spark.read.parquet(f"{folders.silver}/feed=all_month/run_date={MONDAY}")
    assert (silver_df.schema, table.read().schema) == (SILVER_SCHEMA, WAREHOUSE_SCHEMA)

    land("all_month", TUESDAY, INVALID_DOCUMENT)
    load_history(spark, TUESDAY, folders, table)
    assert collect_sorted_rows(
        table.read().filter(F.col("insert_dt") == START), "code"
    ) == ["1", "1"]

    land("all_month", TUESDAY, document())
    assert load_history(spark, TUESDAY, folders, table).rejected.isEmpty()
    assert table.read().isEmpty()


def test_daily_load_rerun_duplicates_rows_in_table_but_not_silver(
    spark, land, folders, table
):
    with pytest.raises(FileNotFoundError, match="was not landed"):
        load_daily(spark, [MONDAY], folders, table)
    land("all_day", MONDAY, document(feature(1)))
    for _ in range(2):
        assert load_daily(spark, [MONDAY], folders, table).rows_loaded == 1
    assert (spark.read.parquet(folders.silver).count(), table.read().count()) == (1, 2)


def test_scheduled_run_loads_exactly_once_after_interruptions(spark, folders, table):
    requests_df = make_input_df(
        spark, FEED_REQUESTS, [make_request(index, MONDAY) for index in range(1, 6)]
    )
    responses = [
        response(1, 1, document(feature(1))),
        response(2, 1, document(feature("after success"))),
        response(3, 2, "{}", status=503),
        response(4, 2, document(feature(2), feature(2))),
        *[response(index, 3, None, status=None) for index in (5, 6)],
        response(7, 3, document(feature("third attempt"))),
        response(8, 4, INVALID_DOCUMENT),
    ]

    def run_job():
        source = ReplaySource(make_input_df(spark, FEED_RESPONSES, responses))
        return run_daily(requests_df, source, [MONDAY], folders, table)

    # The job writes four times: to the landing, silver, rejected and table directories.
    for write_number in (1, 2, 4):
        with stopped_after(PartitionedDataset, "replace", write_number):
            run_job()
        responses[0] = response(1, 1, document(feature("feed has moved on")))
    report = run_job()
    assert collect_sorted_rows(report.summary) == [(MONDAY, 5, 3, 3, 1, 3)]
    assert collect_sorted_rows(report.failed, "request_id") == [3, 5]
    assert collect_sorted_rows(table.read(), "code") == ["1", "2", "2"]


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_catch_up_backfills_each_missed_run_once(spark, table, kind):
    if kind == "catalog":
        table = ConnectorTable(spark, "caught_up_events")
    late_on_monday = dt.datetime.combine(MONDAY, dt.time(23, 59), dt.UTC)
    table.replace(
        make_events_df(spark, [make_event("stored", insert_dt=late_on_monday)])
    )
    pending_events = [
        make_event("skipped", run_date=MONDAY),
        *[make_event("missed", run_date=TUESDAY)] * 2,
    ]
    batch_df = make_input_df(spark, QUAKE_BATCH, pending_events)
    assert [catch_up(batch_df, table), catch_up(batch_df, table)] == [[TUESDAY], []]
    assert collect_sorted_rows(table.read(), "code") == ["missed", "missed", "stored"]


@pytest.mark.parametrize("once", [False, True])
def test_catch_up_preserves_run_loaded_after_midnight(
    spark, land, folders, table, once
):
    land("all_day", MONDAY, document(feature("late")))
    after_midnight = dt.datetime.combine(TUESDAY, dt.time(0, 30), dt.UTC)
    load_daily(spark, [MONDAY], folders, table, after_midnight, once=once)
    assert catch_up(
        make_input_df(spark, QUAKE_BATCH, [make_event("again", run_date=MONDAY)]), table
    ) == [MONDAY]
    assert collect_sorted_rows(table.read(), "code") == ["again", "late"]


def test_connector_table_loads_monthly_and_daily_runs_for_same_date(
    spark, land, folders
):
    table = ConnectorTable(spark, "monthly_and_daily_events")
    land("all_month", MONDAY, document(feature(1), feature(2)))
    load_history(spark, MONDAY, folders, table, SCHEDULED_LOAD_TIME)
    requests_df = make_input_df(spark, FEED_REQUESTS, [make_request(1, MONDAY)])
    source = ReplaySource(
        make_input_df(spark, FEED_RESPONSES, [response(1, 1, document(feature(1)))])
    )
    for _ in range(2):
        report = run_daily(requests_df, source, [MONDAY], folders, table)
    assert collect_sorted_rows(report.summary, "rows_loaded") == [1]
    assert collect_sorted_rows(table.read(), "code") == ["1", "1", "2"]


def test_quarantine_rerun_overwrites_both_outputs(spark, land, folders):
    def load():
        runs = [Run("all_day", MONDAY)]
        return load_with_quarantine(
            spark, runs, folders.landing, folders.silver, folders.rejected
        )

    land("all_day", MONDAY, INVALID_DOCUMENT)
    events_df, quarantined_df = load()
    assert collect_sorted_rows(events_df, "code", "position", "area") == [
        ("8", 0, " Alpha, XX")
    ]
    assert [
        json.loads(raw)["properties"]["mag"]
        for raw in collect_sorted_rows(quarantined_df, "raw")
    ] == ["high"]

    land("all_day", MONDAY, document(feature(9)))
    events_df, quarantined_df = load()
    assert (collect_sorted_rows(events_df, "code"), quarantined_df.count()) == (
        ["9"],
        0,
    )


def test_strict_flattening_raises_after_writing_rejected_rows(spark, tmp_path):
    features_df = make_input_df(
        spark,
        FEED_FEATURES,
        [make_delivery(1, 1), make_delivery(2, 2) | {"geometry": None}],
    )
    with pytest.raises(ValueError, match="1 features are broken"):
        flatten_deliveries(features_df, str(tmp_path), strict=True)
    rejected_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(rejected_df, "receipt_id", "reason") == [
        (2, "no_geometry")
    ]


def test_json_lines_export_is_idempotent(spark, tmp_path):
    events_df = make_events_df(
        spark, [make_event("007", place=""), make_event(2, place=None, geometry=None)]
    )
    for _ in range(2):
        write_json_lines(events_df, str(tmp_path))
    exported_df = read_json_lines(spark, str(tmp_path), events_df.schema)
    assert exported_df.orderBy("code").collect() == events_df.orderBy("code").collect()
