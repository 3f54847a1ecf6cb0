"""Streaming jobs give the same result regardless of batch boundaries and restarts."""

import datetime as dt
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quakelake.plans import streams
from quakelake.scratch import new_scratch_path
from quakelake.sources.inputs import FEED_FEATURES, FEED_RESPONSES, INPUT_TABLES
from quakelake.streaming.ingest import track_catalog
from quakelake.streaming.runner import StreamRunner
from quakelake.streaming.swarms import track_swarms
from tests import awkward
from tests.builders import (
    DAY,
    HOUR,
    START_MS,
    to_arrow_table,
    make_delivery,
    document,
    feature,
    make_request,
    response,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_matches_sql

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


def append_input_file(data_dir: Path, table, rows) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_commit(runner: StreamRunner) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(runner.path("checkpoint")) / "commits"
    commit_file = max(commits_dir.glob("[0-9]*"))
    commit_file.unlink()
    (commits_dir / f".{commit_file.name}.crc").unlink(missing_ok=True)


def backdate_last_batch(runner: StreamRunner) -> None:
    """Move the last batch's timestamp back one day to simulate clock skew between machines."""
    offsets_dir = Path(runner.path("checkpoint")) / "offsets"
    offset_file = max(offsets_dir.glob("[0-9]*"))
    timestamp_re = re.compile(r'(?<="batchTimestampMs":)[0-9]+')
    offset_file.write_text(
        timestamp_re.sub(
            lambda match: str(int(match[0]) - DAY * 1000), offset_file.read_text()
        )
    )
    (offsets_dir / f".{offset_file.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_two_batches_and_replay(
    spark, tmp_path, monkeypatch, name
):
    runner = StreamRunner(spark, str(tmp_path / "job"))
    data_dir = tmp_path / "data"
    monkeypatch.setattr(streams, "_runner", lambda spark: runner)
    plan = getattr(streams, name)
    tables = awkward.tables(seed=2)
    second_batch = {}
    for table in INPUT_TABLES:
        rows = tables[table.name]
        if table in (FEED_FEATURES, FEED_RESPONSES):
            random.Random(0).shuffle(rows)
            rows, second_batch[table] = rows[::2], rows[1::2]
        append_input_file(data_dir, table, rows)
    plan(spark, str(data_dir))

    for table, rows in second_batch.items():
        append_input_file(data_dir, table, rows)
    plan(spark, str(data_dir))
    delete_last_commit(runner)
    backdate_last_batch(runner)
    reference_sql = getattr(streams, f"{name.upper()}_SQL")
    assert_matches_sql(plan(spark, str(data_dir)), reference_sql, str(data_dir))


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path, monkeypatch):
    run_date = dt.date(2024, 8, 17)
    data_dir = write_tables(
        tmp_path / "data",
        feed_requests=[
            make_request(1, run_date),
            make_request(2, run_date, "all_month"),
        ],
        feed_responses=[
            response(1, 1, document(feature(1))),
            response(2, 1, "{}", status=503),
            response(3, 1, "{"),
            response(4, 1, document(feature(2, coordinates=[]))),
            response(5, 2, "another feed's business"),
            response(6, 3, "{}"),
        ],
        feed_features=[make_delivery(1, 1), make_delivery(2, 2) | {"geometry": None}],
    )
    runners = iter(
        [StreamRunner(spark, str(tmp_path / name)) for name in ("load", "catalog")]
    )
    monkeypatch.setattr(streams, "_runner", lambda spark: next(runners))

    assert collect_sorted_rows(
        streams.stream_feed_load(spark, data_dir), "response_id"
    ) == [1]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/load/refused"), "response_id", "reason"
    ) == [
        (2, "http_error"),
        (3, "not_json"),
        (4, "few_coordinates"),
        (6, "unknown_request"),
    ]
    assert collect_sorted_rows(
        streams.stream_current_catalog(spark, data_dir), "receipt_id"
    ) == [1]
    quarantined_df = spark.read.parquet(f"{tmp_path}/catalog/broken")
    assert collect_sorted_rows(quarantined_df, "receipt_id", "reason") == [
        (2, "no_geometry")
    ]


def test_late_event_merges_two_sessions_in_running_job(spark, tmp_path):
    def make_deliveries_at(*hours):
        return [
            make_delivery(hour, hour, time=START_MS + hour * HOUR * 1000)
            for hour in hours
        ]

    append_input_file(
        tmp_path, FEED_FEATURES, make_deliveries_at(-8, -7, -6, 6, 7, 8, 15)
    )
    runner = StreamRunner(spark, str(tmp_path / "job"), "100 milliseconds")
    job = track_swarms(FEED_FEATURES.stream(spark, str(tmp_path)), runner)
    try:
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "events") == [3, 3]
        append_input_file(tmp_path, FEED_FEATURES, make_deliveries_at(0))
        job.query.processAllAvailable()
        assert collect_sorted_rows(job.read(), "first_time", "events") == [
            (START_MS - 8 * HOUR * 1000, 7)
        ]
    finally:
        job.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_merging_sessions_deduplicates_event_ids(spark, tmp_path):
    def make_delivery_at(code, hour):
        return make_delivery(0, code, time=START_MS + hour * HOUR * 1000)

    # The first session lasts 25 days, so it spans multiple periods.
    long_swarm = [make_delivery_at(hour, hour) for hour in range(-600, 1, 6)]
    runner = StreamRunner(spark, str(tmp_path / "job"))
    first_batch = [
        *long_swarm,
        make_delivery_at(-600, 12),
        make_delivery_at("other", 13),
    ]
    for batch in (first_batch, [make_delivery_at("bridge", 6), make_delivery_at(0, 1)]):
        append_input_file(tmp_path, FEED_FEATURES, batch)
        sessions_df = track_swarms(
            FEED_FEATURES.stream(spark, str(tmp_path)), runner
        ).drain()
    assert collect_sorted_rows(sessions_df, "events") == [len(long_swarm) + 2]


def test_batches_reuse_scratch_directories(spark, tmp_path):
    def list_scratch_dirs():
        return set(
            Path(new_scratch_path(spark, "any").removeprefix("file:")).parent.rglob(
                "*/"
            )
        )

    append_input_file(tmp_path, FEED_FEATURES, [make_delivery(0, 0)])
    runner = StreamRunner(spark, str(tmp_path / "job"), "100 milliseconds")
    job = track_catalog(FEED_FEATURES.stream(spark, str(tmp_path)), runner)
    dirs_per_batch = []
    try:
        for batch_id in range(1, 6):
            job.query.processAllAvailable()
            dirs_per_batch.append(list_scratch_dirs())
            append_input_file(
                tmp_path, FEED_FEATURES, [make_delivery(batch_id, batch_id)]
            )
    finally:
        job.query.stop()
    assert dirs_per_batch[0] < dirs_per_batch[1] == dirs_per_batch[-1]
