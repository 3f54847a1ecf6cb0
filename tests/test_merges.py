"""Tests for keyed table merges: changed rows, preserved data and recovery from interruptions."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quakelake.jobs.merge import CurrentEvents, DailySummary
from quakelake.jobs.publish import write_catalog
from quakelake.sources.inputs import QUAKE_BATCH, QUAKE_HISTORY
from quakelake.sources.keyed_table import KeyedTable
from tests.builders import (
    DAY,
    START_MS,
    list_data_files,
    document,
    make_event,
    feature,
    make_input_df,
    collect_sorted_rows,
    text,
)
from tests.stops import stopped_after

JULY_RUN_DATES = [dt.date(2024, 7, day) for day in (5, 10, 15, 20)]

HISTORY = [
    make_event("moves", mag=6.0),
    make_event("stays", mag=1.0),
    make_event("in may", at=-40 * DAY),
]
BATCH = [
    make_event("moves", at=40 * DAY, mag=None, run_date=JULY_RUN_DATES[0]),
    make_event("moves", at=40 * DAY, mag=9.0, run_date=JULY_RUN_DATES[1]),
    make_event("stays", mag=8.0),
    make_event("in may", mag=8.0, updated=None),
    make_event("new", updated=None, place=None),
]


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    table = CurrentEvents(spark, str(tmp_path))
    batch_df = make_input_df(spark, QUAKE_BATCH, BATCH)
    table.start_from_history(make_input_df(spark, QUAKE_HISTORY, HISTORY))
    initial_files = list_data_files(tmp_path)
    table.upsert_runs(batch_df)
    assert collect_sorted_rows(table.read(), "code", "mag", "written_on") == [
        ("in may", 2.0, None),
        ("moves", None, JULY_RUN_DATES[0]),
        ("new", 2.0, dt.date(2024, 8, 11)),
        ("stays", 1.0, None),
    ]
    files_after_upsert = list_data_files(tmp_path)
    assert initial_files and initial_files < files_after_upsert
    table.upsert_runs(batch_df)
    assert list_data_files(tmp_path) == files_after_upsert


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key string, day string")

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"])
    initial_rows = [(None, "2024-05-01"), ("kept", "2024-05-02")]
    table.merge(make_df(*initial_rows))
    with stopped_after(KeyedTable, "_write"):
        table.merge(make_df((None, "2024-06-01")))
    # Simulate a partially written manifest for the new segment.
    (tmp_path / "live-0.json").write_text('[2, {"segments": [[1, 1, 1]]')
    assert collect_sorted_rows(table.read()) == initial_rows

    table.merge(make_df((None, "2024-06-01")))
    table.merge(make_df(("kept", None)))
    assert collect_sorted_rows(table.read()) == [(None, "2024-06-01"), ("kept", None)]


@pytest.mark.parametrize("size", [500, 4_000])
def test_single_row_merge_cost_is_independent_of_table_size(spark, tmp_path, size):
    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    initial_df = spark.range(size).withColumn("value", F.lit(0))
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id"], bucket_rows=250)
    table.create(initial_df)
    initial_files = list_data_files(tmp_path)
    update_df = spark.range(7, 8).withColumn("value", F.lit(1))
    assert count_rows(table.lookup(update_df).inputFiles()) < 300
    table.merge(update_df, replace_if=F.col("new.value") > F.col("old.value"))
    assert count_rows(list_data_files(tmp_path) - initial_files) == 1
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (size, 1)


def test_repeated_merges_compact_segments_and_keep_latest_rows(spark, tmp_path):
    rng, expected = random.Random(1), {}
    schema = spark.createDataFrame([], "key int, value int").schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], bucket_rows=16)
    for batch_id, batch_size in enumerate([30, 3, 3, 3, 3, 2, 25, 2, 2]):
        changes = {
            key: rng.choice([batch_id, None])
            for key in rng.sample(range(32), batch_size)
        }
        batch = pa.table([list(changes), list(changes.values())], schema.names)
        batch = spark.createDataFrame(batch, schema)
        table.merge(batch, delete=F.col("value").isNull(), batch_id=batch_id)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    table.merge(batch.withColumn("value", F.lit(-1)), batch_id=batch_id)
    assert dict(collect_sorted_rows(table.lookup(batch))) == {
        k: v for k, v in expected.items() if k in changes
    }
    assert len(list((tmp_path / "rows").iterdir())) <= 6


def test_snapshot_sync_deletes_only_events_removed_from_valid_documents(
    spark, tmp_path
):
    expired_feature = feature("expired", time=START_MS - 30 * DAY * 1000)
    runs = [
        (
            JULY_RUN_DATES[0],
            "a",
            document(
                feature("withdrawn"), feature("back"), feature("moved"), expired_feature
            ),
        ),
        (JULY_RUN_DATES[0], "b", document(feature("url rejected"))),
        (JULY_RUN_DATES[0], "c", document(feature("url failed"))),
        (JULY_RUN_DATES[1], "a", document()),
        (JULY_RUN_DATES[1], "b", document(None)),
        (JULY_RUN_DATES[1], "d", document(feature("moved"))),
        (JULY_RUN_DATES[2], "a", document(feature("back", updated=0))),
    ]
    documents_df = spark.createDataFrame(
        runs, "run_date date, url string, document string"
    )
    table = CurrentEvents(spark, str(tmp_path))
    existing_events = [
        make_event(code) for code in ("withdrawn", "back", "never listed")
    ]
    table.start_from_history(make_input_df(spark, QUAKE_HISTORY, existing_events))
    for _ in range(2):
        table.sync_snapshots(documents_df, JULY_RUN_DATES)
        assert collect_sorted_rows(table.read(), "code", "written_on") == [
            ("back", JULY_RUN_DATES[2]),
            ("expired", JULY_RUN_DATES[0]),
            ("moved", JULY_RUN_DATES[0]),
            ("never listed", None),
            ("url failed", JULY_RUN_DATES[0]),
            ("url rejected", JULY_RUN_DATES[0]),
        ]


def test_summary_refresh_applies_revisions_after_interruption(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    batch_df = make_input_df(spark, QUAKE_BATCH, BATCH)
    summary.start_from_history(make_input_df(spark, QUAKE_HISTORY, HISTORY))
    initial_files = list_data_files(tmp_path)
    with stopped_after(KeyedTable, "apply"):
        summary.refresh(batch_df)
    summary.refresh(batch_df)
    assert collect_sorted_rows(summary.read()) == [
        (dt.date(2024, 5, 22), " Alpha, XX", 1, 2.0, 2.0),
        (dt.date(2024, 7, 1), None, 1, 2.0, 2.0),
        (dt.date(2024, 7, 1), " Alpha, XX", 1, 1.0, 1.0),
        (dt.date(2024, 8, 10), " Alpha, XX", 1, None, None),
    ]
    files_after_refresh = list_data_files(tmp_path)
    assert initial_files and initial_files < files_after_refresh
    summary.refresh(batch_df)
    assert list_data_files(tmp_path) == files_after_refresh


def test_recompaction_removes_event_from_old_month_partition(spark, tmp_path):
    history = [make_event(1), make_event(2, time=None)]
    write_catalog(make_input_df(spark, QUAKE_HISTORY, history), str(tmp_path))
    history.append(make_event(1, time=text(-DAY), updated=text(DAY)))
    catalog_df = write_catalog(
        make_input_df(spark, QUAKE_HISTORY, history), str(tmp_path)
    )
    expected = [("1", "2024-06", 2), ("2", None, 1)]
    assert (
        collect_sorted_rows(catalog_df, "code", "event_month", "rows_merged")
        == expected
    )
