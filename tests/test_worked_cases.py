"""Small test cases with hand-calculated expected results, independent of the reference SQL."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quakelake.plans import catalog, quality, trends
from tests.builders import (
    DAY,
    HOUR,
    START_MS,
    make_delivery,
    document,
    make_event,
    feature,
    timestamp_at,
    make_request,
    response,
    collect_sorted_rows,
    text,
    write_tables,
)


def july(day: int) -> dt.date:
    return dt.date(2024, 7, day)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on event history rows or other tables passed by name."""

    def run_plan(plan, *history, **tables):
        return plan(spark, write_tables(tmp_path, quake_history=history, **tables))

    return run_plan


def make_monthly_runs(*runs) -> dict:
    """Build requests and responses for one past-month feed URL from (date, *features) tuples."""
    url = "https://feeds.example/month"
    return {
        "feed_requests": [
            make_request(i, run[0], "all_month", url) for i, run in enumerate(runs)
        ],
        "feed_responses": [
            response(i, i, document(*run[1:])) for i, run in enumerate(runs)
        ],
    }


def test_mean_daily_count_by_area(run):
    place_days = [
        ("of A", 0),
        ("of A", 0),
        ("of A", 1),
        ("of A", 4),
        ("of A", 4),
        (None, 9),
    ]
    rows = [make_event(1, place=place, at=day * DAY) for place, day in place_days] + [
        make_event(2, time=None)
    ]
    assert collect_sorted_rows(run(trends.mean_daily_count_by_area, *rows)) == [
        (None, 1, 1, 1.0, 0.25, july(10), 1),
        (" A", 5, 3, 5 / 3, 1.25, july(1), 2),
    ]


def test_strongest_area_each_day(run):
    quakes = [(0, "of B", 6.0), (7, "of C", 3.0), (8, "of A", 3.0), (8, None, 3.0)]
    rows = [
        make_event(1, at=day * DAY, place=place, mag=mag) for day, place, mag in quakes
    ]
    rows.append(make_event(2, at=20 * DAY, place="of D", mag=None))
    assert collect_sorted_rows(run(trends.strongest_area_each_day, *rows)) == [
        (july(1), " B", 6.0),
        (july(8), " B", 6.0),
        (july(9), " A", 3.0),
        (july(21), " D", None),
    ]


def test_rolling_area_activity(run):
    rows = [make_event("first", mag=None), make_event("second", at=23 * DAY, mag=8.0)]
    rows += [make_event(n, at=30 * DAY) for n in range(5)] + [
        make_event("last", at=31 * DAY)
    ]
    assert collect_sorted_rows(
        run(trends.rolling_area_activity, *rows).drop("area")
    ) == [
        (july(1), 1, 1, None, 0, False),
        (july(24), 1, 1, 8.0, 1, False),
        (july(31), 5, 6, 3.0, 2, True),
        (dt.date(2024, 8, 1), 1, 6, 2.0, 6, False),
    ]


def test_interevent_times(run):
    rows = [make_event(n, at=offset) for n, offset in enumerate((0, 0, 40, 60, 100))]
    rows.append(make_event("alone", place="of B"))
    # The gaps are 0, 40, 20 and 40, with a mean of 25 and squared deviations summing to 1,100.
    assert collect_sorted_rows(run(trends.interevent_times, *rows)) == [
        (" Alpha, XX", 4, 25.0, 30.0, pytest.approx(math.sqrt(275) / 25), 40, text(0))
    ]


def test_top_events_by_region(run):
    rows = [
        make_event("revised", mag=9.0),
        make_event("revised", mag=1.0, updated=text(HOUR)),
    ]
    rows += [
        make_event("late", mag=5.0, at=9),
        make_event("early", mag=5.0),
        make_event("a", mag=5.0, time=None),
    ]
    rows += [
        make_event("unrated", mag=None, place=None),
        make_event("lone", place="Ridge"),
    ]
    assert collect_sorted_rows(
        run(trends.top_events_by_region, *rows), "region", "position", "code"
    ) == [
        ("Unknown", 1, "lone"),
        ("XX", 1, "early"),
        ("XX", 2, "late"),
        ("XX", 3, "a"),
    ]


def test_region_month_rollup(run):
    rows = [
        make_event(1, mag=2.5),
        make_event(2, mag=5.0),
        make_event(3, mag=None, time=None),
    ]
    rows += [
        make_event(4, mag=7.5, place="Ridge"),
        make_event(5, mag=1.0, place="Ridge"),
    ]
    assert collect_sorted_rows(run(trends.region_month_rollup, *rows)) == [
        ("all", None, None, 5, 1, 2, 1, 1, 4.0),
        ("month", None, None, 1, 0, 0, 0, 1, None),
        ("month", None, "2024-07", 4, 1, 2, 1, 0, 4.0),
        ("region", "Unknown", None, 2, 1, 0, 1, 0, 4.25),
        ("region", "XX", None, 3, 0, 2, 0, 1, 3.75),
        ("region_month", "Unknown", "2024-07", 2, 1, 0, 1, 0, 4.25),
        ("region_month", "XX", None, 1, 0, 0, 0, 1, None),
        ("region_month", "XX", "2024-07", 2, 0, 2, 0, 0, 3.75),
    ]


def test_impact_by_region(run):
    rows = [
        make_event(
            1, place=", A", felt=3, sig=5, cdi=2.0, mmi=4.5, alert="yellow", tsunami=1
        ),
        make_event(2, place=", A", felt=0, sig=5, cdi=3.0, alert="orange", tsunami=0),
        make_event(3, place=", B", sig=10, alert="RED"),
        make_event(4, place=", C"),
    ]
    assert collect_sorted_rows(run(trends.impact_by_region, *rows)) == [
        ("A", 1, 3, 1, 10, 4.5, "orange", 1),
        ("B", 0, 0, 0, 10, None, None, 1),
        ("C", 0, 0, 0, 0, None, None, 3),
    ]


def test_energy_release(run):
    rows = [
        make_event(1, mag=0.0),
        make_event(2, mag=0.0),
        make_event(3, at=DAY, mag=2.0),
        make_event(4, mag=-9.99),
    ]
    mag_zero_energy = 10**4.8
    assert collect_sorted_rows(run(trends.energy_release, *rows)) == [
        (
            "XX",
            july(1),
            2,
            *map(pytest.approx, (2 * mag_zero_energy, 2 * mag_zero_energy, 2 / 1002)),
        ),
        (
            "XX",
            july(2),
            1,
            *map(pytest.approx, (1000 * mag_zero_energy, 1002 * mag_zero_energy, 1)),
        ),
    ]


def test_magnitude_frequency(run):
    rows = [
        make_event(1, mag=2.0, magType="ML"),
        make_event(2, mag=2.25, magType="ml"),
        make_event(3, mag=-0.25),
    ]
    rows.append(make_event(4, type="explosion", magType="ml"))
    assert collect_sorted_rows(run(trends.magnitude_frequency, *rows).drop("net")) == [
        (None, -2, 1, 1),
        ("ml", 20, 1, 2),
        ("ml", 21, 0, 1),
        ("ml", 22, 0, 1),
        ("ml", 23, 1, 1),
    ]


def test_b_value_by_region(run):
    magnitudes = [1.0] * 20 + [1.5] * 20 + [2.5] * 5
    rows = [make_event(n, mag=mag) for n, mag in enumerate(magnitudes)] + [
        make_event("few", place=", YY")
    ]
    # The 25 events in bin 12 or above have a mean bin of 17.
    b_value = 10 / (math.log(10) * 5.5)
    assert collect_sorted_rows(run(trends.b_value_by_region, *rows)) == [
        ("XX", 45, 12, 25, pytest.approx(b_value), pytest.approx(b_value / 5)),
        ("YY", 1, 22, 0, None, None),
    ]


def test_record_count(run):
    loads = [
        [make_event(1), make_event(1), make_event(1, updated=None)],
        [make_event(1), make_event(1, updated=text(HOUR)), make_event(1, net="bb")],
        [make_event(1, updated=None)],
    ]
    rows = [
        row | {"insert_dt": timestamp_at(n)}
        for n, load in enumerate(loads)
        for row in load
    ]
    counts = [row[1:] for row in collect_sorted_rows(run(quality.record_count, *rows))]
    assert counts == [(3, 1, 2, 1), (3, 1, 2, 1), (1, 0, 0, 1)]


def test_load_gaps(run):
    loads = [("aa", 0), ("aa", 1), ("aa", 5), ("bb", 3), ("bb", 5)]
    rows = [
        make_event(1, net=net, insert_dt=timestamp_at(day * DAY + HOUR))
        for net, day in loads
    ]
    assert collect_sorted_rows(run(quality.load_gaps, *rows)) == [
        ("aa", july(3), july(5), 3, 2),
        ("bb", july(5), july(5), 1, 1),
    ]


def test_column_profile(run):
    rows = [
        make_event(1, place="", mag=0.0),
        make_event(2, place="Ōtaki", mag=-0.0, depth=7.0),
    ]
    profile_df = run(
        quality.column_profile, *rows, make_event(3, place=None, mag=1.5, geometry=None)
    )
    stats_by_column = {
        name: tuple(values) for _, name, *values in collect_sorted_rows(profile_df)
    }
    assert len(stats_by_column) == 29
    assert stats_by_column["place"] == (3, 1, 2, 0, 5)
    assert stats_by_column["mag"] == (3, 0, 2, 0, 1.5)
    assert stats_by_column["geometry.depth"] == (3, 1, 2, 5, 7)
    assert stats_by_column["felt"] == (3, 3, 0, None, None)


def test_value_audit(run):
    rows = [
        make_event("fine", mag=10.0, lat=-90.0, depth=800.0),
        make_event("nulls", mag=None, depth=None),
    ]
    rows += [make_event("blank", time=None, geometry=None)] * 2
    rows += [
        make_event("ahead", at=41 * DAY, updated=text()),
        make_event("deep", depth=801.0, mag=-9.99),
    ]
    assert collect_sorted_rows(
        run(quality.value_audit, *rows), "code", "rule", "n"
    ) == [
        ("ahead", "future_time", 1),
        ("ahead", "updated_early", 1),
        ("blank", "no_time", 2),
        ("blank", "position", 2),
        ("deep", "depth_range", 1),
        ("deep", "mag_range", 1),
    ]


def test_publication_delay(run):
    arrivals = [(1, -5), (2, 10.5), (2, 99), (3, DAY), (4, DAY + 1)]
    rows = [
        make_delivery(n, code, received=offset)
        for n, (code, offset) in enumerate(arrivals)
    ]
    rows.append(make_delivery(9, 5, time=None))
    delays_df = run(quality.publication_delay, feed_features=rows)
    assert collect_sorted_rows(delays_df) == [("aa", 4, 10.5, DAY + 1, 1, 1)]


def test_revision_drift(run):
    revised_at = text(HOUR)
    rows = [
        make_event(1, updated=None),
        make_event(1, mag=9.0),
        make_event(1, mag=3.0, updated=revised_at, place=None),
    ]
    rows += [
        make_event(2),
        make_event(2, mag=0.0, updated=revised_at, type="explosion"),
    ]
    rows += [
        make_event(3),
        make_event(3, mag=-9.99, updated=revised_at),
        make_event(4),
        make_event(4),
    ]
    assert collect_sorted_rows(run(quality.revision_drift, *rows)) == [
        ("aa", 4, 3, 1, 1, -0.5, 1.5, 2.0)
    ]


def test_product_coverage(run):
    rows = [
        make_event(1, types=",a,a,b,", mag=None),
        make_event(2, types="a, b", mag=3.0),
    ]
    rows += [make_event(3, types=",,"), make_event(4)]
    assert collect_sorted_rows(run(quality.product_coverage, *rows).drop("net")) == [
        (" b", 1, 0.25, 3.0),
        ("a", 2, 0.5, 3.0),
        ("b", 1, 0.25, None),
    ]


def test_snapshot_diff(run):
    expired_feature = feature("expired", time=START_MS - 1)
    previous_run = (
        july(15),
        feature("same"),
        feature("revised"),
        feature("withdrawn"),
        expired_feature,
    )
    latest_run = (
        july(29),
        feature("same"),
        feature("revised", updated=None),
        feature("added"),
    )
    changes_df = run(
        catalog.snapshot_diff,
        **make_monthly_runs((july(1), feature("old")), previous_run, latest_run),
    )
    change_types = ["added", "expired", "revised", "same", "withdrawn"]
    assert collect_sorted_rows(changes_df, "id", "change") == [
        (f"aa{change}", change) for change in change_types
    ]


def test_table_feed_reconcile(run):
    rows = [
        make_event("current"),
        make_event("current"),
        make_event("stale", updated=None),
        make_event("unlisted"),
    ]
    rows.append(make_event("ahead", updated=text(HOUR)))
    feed_features = [feature(code) for code in ("stale", "ahead", "missing")]
    feed_features += [feature("current", updated=START_MS + 60_999)]
    feed_features += [feature("too new", time=START_MS + 40 * DAY * 1000 + 1)]
    reconciled_df = run(
        catalog.table_feed_reconcile,
        *rows,
        **make_monthly_runs((july(31), *feed_features)),
    )
    assert collect_sorted_rows(
        reconciled_df, "state", "table_rows", F.col("state") == F.col("code")
    ) == [
        ("ahead", 1, True),
        ("current", 2, True),
        ("missing", 0, True),
        ("stale", 1, True),
    ]


def test_revision_history(run):
    rows = [
        make_delivery(1, 1, updated=30, mag=None, status="reviewed"),
        make_delivery(2, 1, updated=10),
        make_delivery(3, 1, updated=20, received=9, mag=7.0),
        make_delivery(4, 1, updated=20),
        make_delivery(5, 1, updated=None),
    ]
    history_df = run(catalog.revision_history, feed_features=rows)
    assert collect_sorted_rows(
        history_df, "version", "valid_from", "valid_to", "mag", "changed"
    ) == [
        (1, 10, 20, 2.0, None),
        (2, 20, 30, 2.0, ""),
        (3, 30, None, None, "mag,status"),
    ]
