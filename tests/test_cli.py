"""End-to-end test of the CLI, from ingestion to reporting."""

import datetime as dt

import pytest

from quakelake.cli import main
from quakelake.jobs.merge import CurrentEvents
from tests.builders import (
    document,
    feature,
    make_request,
    response,
    collect_sorted_rows,
    write_tables,
)

FIRST = dt.date(2024, 7, 1)
SECOND = dt.date(2024, 7, 2)


def test_cli_builds_validates_and_reports_on_warehouse(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        feed_requests=[make_request(1, FIRST, "all_month"), make_request(2, SECOND)],
        feed_responses=[
            response(1, 1, document(feature(1), feature(2, mag=6.0, place="of Beta"))),
            response(2, 2, document(feature(1))),
        ],
    )
    lake_args = f"--lake {tmp_path}/lake"
    table_args = f"--table {tmp_path}/table"
    feed_args = f"--requests {data_dir}/feed_requests.parquet --responses {data_dir}/feed_responses.parquet"
    for command in (
        f"land --feed all_month --run-date {FIRST} {lake_args} {feed_args}",
        f"load-history --run-date {FIRST} --load-time 2024-07-01T12:00 {lake_args} {table_args}",
        f"run-daily --run-date {SECOND} {lake_args} {feed_args} {table_args}",
        f"catch-up --since {FIRST} {lake_args} {table_args}",
        f"check --rows 3 {table_args}",
        f"upsert --run-date {SECOND} --current {tmp_path}/current {lake_args}",
        f"report --as-of {SECOND} --output {tmp_path}/reports {table_args}",
        f"compact {tmp_path}/catalog {table_args}",
        f"query feature_unnest --data {data_dir}",
    ):
        assert main(command.split()) == 0, command
    assert "aa2" in capsys.readouterr().out

    counts_df = spark.read.parquet(f"{tmp_path}/reports/count_by_area")
    assert collect_sorted_rows(counts_df) == [(" Alpha, XX", 2), (" Beta", 1)]
    assert spark.read.parquet(f"{tmp_path}/catalog").count() == 2
    assert collect_sorted_rows(
        CurrentEvents(spark, f"{tmp_path}/current").read(), "code"
    ) == ["1"]
    assert main(f"check --rows 4 {table_args}".split()) == 1
    assert "row_count" in capsys.readouterr().out
    with pytest.raises(ValueError, match="would destroy the table"):
        main(f"export {tmp_path} {table_args}".split())
