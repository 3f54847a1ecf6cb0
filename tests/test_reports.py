"""Tests for the standard reports and data quality checks against hand-computed expected values."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quakelake.jobs.publish import run_reports
from quakelake.operators.quality import check_table
from quakelake.operators.reports import StandardReports
from tests.builders import DAY, START, make_event, make_events_df, collect_sorted_rows


@pytest.fixture(params=["alone", "shared scan"])
def reports(request, spark):
    def build_reports(*rows):
        standard_reports = StandardReports.over(make_events_df(spark, rows))
        return (
            standard_reports
            if request.param == "alone"
            else standard_reports.sharing_one_scan()
        )

    return build_reports


def test_only_count_by_area_filters_on_event_type(reports):
    standard_reports = reports(
        make_event(1),
        make_event(1),
        make_event(2, type="quarry blast"),
        make_event(3, type="Earthquake"),
    )
    assert collect_sorted_rows(standard_reports.count_by_area()) == [(" Alpha, XX", 2)]
    assert collect_sorted_rows(standard_reports.count_by_day()) == [(START.date(), 4)]
    assert collect_sorted_rows(standard_reports.avg_count_by_day_area()) == [
        (START.date(), " Alpha, XX", 4.0)
    ]


def test_averages_include_null_groups_and_exclude_empty_days(reports):
    standard_reports = reports(
        make_event(1, mag=1.0),
        make_event(2, mag=None),
        make_event(3, at=9 * DAY),
        make_event(4, place=None, time=None, mag=None),
    )
    assert collect_sorted_rows(standard_reports.avg_mag_by_area()) == [
        (None, None),
        (" Alpha, XX", 1.5),
    ]
    assert collect_sorted_rows(standard_reports.avg_daily_count()) == [(4 / 3,)]


def test_last_week_window_spans_eight_dates_inclusive(reports):
    out_of_window_events = [
        make_event(offset, at=offset, mag=9, place="of outside")
        for offset in (-7 * DAY - 1, DAY)
    ]
    for offset in (-7 * DAY, DAY - 1):
        standard_reports = reports(
            *out_of_window_events, make_event("inside", at=offset, mag=None)
        )
        assert collect_sorted_rows(
            standard_reports.strongest_recent_area(START.date()), "area"
        ) == [" Alpha, XX"]
    assert standard_reports.strongest_recent_area(dt.date(2023, 1, 1)).isEmpty()


def test_strong_events_threshold_is_exclusive(reports):
    standard_reports = reports(
        make_event(1, mag=5.0), make_event(2, mag=5.4), make_event(3, mag=None)
    )
    assert collect_sorted_rows(standard_reports.strong_events(), "mag") == [
        pytest.approx(5.4)
    ]
    assert standard_reports.strong_events(threshold=5.4).isEmpty()


def test_most_active_area_breaks_ties_by_mean_magnitude(reports):
    standard_reports = reports(
        make_event(1, mag=1),
        make_event(2, place=None, mag=3),
        make_event(3, place="ofA", mag=None),
    )
    assert collect_sorted_rows(standard_reports.most_active_area()) == [(None, 1, 3.0)]


def test_run_reports_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_reports(spark, "no_such_table", START.date())
    with pytest.raises(FileNotFoundError):
        run_reports(spark, str(tmp_path / "nothing"), START.date())


def test_valid_table_passes_all_checks(spark):
    checks_df = check_table(
        make_events_df(spark, [make_event(1), make_event(1)]), row_count=2
    )
    assert collect_sorted_rows(checks_df, "passed") == [True] * 34


def test_every_failed_check_is_reported(spark):
    invalid_df = (
        make_events_df(spark, [make_event(1), make_event(2, place="Mid Ridge")])
        .withColumn("geometry", F.col("geometry").withField("depth", F.lit(1.0)))
        .drop("tz", "insert_dt")
    )
    assert collect_sorted_rows(
        check_table(invalid_df, row_count=3).filter("NOT passed").drop("passed")
    ) == [
        ("column_count", "table", "26"),
        ("column_type", "geometry.depth", "double"),
        ("column_type", "tz", "missing"),
        ("not_null", "area", "1"),
        ("not_null", "insert_dt", "missing"),
        ("row_count", "table", "2"),
    ]
