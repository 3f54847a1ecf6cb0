"""Model tests using brute-force references, held-out data and simulations with known ground truth."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.algorithms.cells import SearchConfig, search
from quakelake.models import (
    blasts,
    decay,
    forecast,
    intensity,
    offsets,
    rate_map,
    triggering,
    zones,
)
from quakelake.models.additive_rates import fit_additive_rates
from quakelake.models.period import DateRange, infer_observation_period
from quakelake.plans import clusters, learned, sql
from quakelake.plans.common import events as current_events
from quakelake.scratch import reusing
from tests.builders import (
    DAY,
    HOUR,
    START,
    make_clustered_events,
    make_event,
    make_events_df,
    km,
    collect_sorted_rows,
    count_stored_rows,
    write_tables,
)
from tests.compare import run_sql


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    positive_scores, negative_scores = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_zones_are_compact_and_centred_on_member_events(spark, sample_dir):
    positions_pdf = run_sql(
        f"SELECT net, code, lat, lon FROM {sql.LOCATED}", sample_dir
    ).to_pandas()
    assignments_pdf = learned.seismic_zones(spark, sample_dir).toArrow().to_pandas()
    assert len(assignments_pdf) == len(positions_pdf)
    assignments_pdf = assignments_pdf.merge(positions_pdf)
    centres = set(zip(assignments_pdf.centre_lat, assignments_pdf.centre_lon))
    assert (sorted(set(assignments_pdf.zone)), len(centres)) == (list(range(32)), 32)

    assigned_distances = np.array(
        [
            km(e.lat, e.lon, e.centre_lat, e.centre_lon)
            for e in assignments_pdf.itertuples()
        ]
    )
    nearest_distances = [
        min(km(e.lat, e.lon, *centre) for centre in centres)
        for e in assignments_pdf.itertuples()
    ]
    assert assigned_distances == pytest.approx(nearest_distances, abs=0.01)
    assert math.sqrt(np.mean(assigned_distances**2)) < 1_000
    for centre, members_pdf in assignments_pdf.groupby(["centre_lat", "centre_lon"]):
        lat = np.radians(members_pdf.lat)
        lon = np.radians(members_pdf.lon)
        x, y, z = np.mean(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
        )
        assert (
            km(
                *centre,
                *np.degrees([math.atan2(z, math.hypot(x, y)), math.atan2(y, x)]),
            )
            <= 50
        )


@pytest.mark.parametrize("wanted, expected", [(32, 5), (4, 4)])
def test_zone_count_is_capped_by_distinct_positions(spark, wanted, expected):
    coordinates = [
        (90, 0),
        (90, 77),
        (0, 180),
        (0, -180),
        (10, 20),
        (10, 20.0001),
        (10, 20.0002),
    ]
    rows = [
        make_event(code, lat=lat, lon=lon)
        for code, (lat, lon) in enumerate(coordinates)
    ]
    vectors_df = zones.get_epicentre_vectors(make_events_df(spark, rows))
    assignments_df = zones.assign_zones(vectors_df, zones.fit_zones(vectors_df, wanted))
    assert set(collect_sorted_rows(assignments_df, "zone")) == set(range(expected))


@pytest.mark.parametrize(
    "plan, label, least",
    [
        (learned.blast_classifier, "is_blast", 0.95),
        (learned.revision_risk, "changed", 0.7),
    ],
)
def test_classifiers_meet_minimum_auc_on_held_out_events(
    spark, sample_dir, awkward_dir, plan, label, least
):
    assert (
        compute_roc_auc(collect_sorted_rows(plan(spark, sample_dir), label, "score"))
        >= least
    )
    assert all(
        0 <= score <= 1
        for score in collect_sorted_rows(plan(spark, awkward_dir), "score")
    )


def test_saved_model_trained_on_single_class_scores_new_events(spark, tmp_path):
    training_df = blasts.build_blast_examples(
        make_events_df(spark, [make_event(1), make_event(2, depth=9.0)])
    )
    blasts.blast_model(str(tmp_path)).fit(training_df)
    new_events_df = make_events_df(
        spark, [make_event(3, net="new", mag=None, geometry=None, time=None)]
    )
    assert collect_sorted_rows(
        blasts.blast_model(str(tmp_path)).score(new_events_df), "score"
    ) == [0.0]


def test_intensity_fit_recovers_coefficients_unless_underdetermined(spark):
    def fit(*points):
        rows = [
            make_event(m, mag=m, depth=d, cdi=1 + m / 2 - math.log1p(d) / 4)
            for m, d in points
        ]
        return intensity.fit_intensity(
            intensity.build_intensity_features(make_events_df(spark, rows))
        )

    assert fit((1, 0), (2, 30), (5, 4), (7, 600)) == pytest.approx(
        (1, 0.5, -0.25), abs=1e-6
    )
    assert fit((1, 7.3), (2, 7.3), (5, 7.3)) is None
    assert fit((1.1, 3), (2.3, 70), (2.3, 70)) is None


def test_forecasts_beat_baselines_without_data_leakage(spark, sample_dir):
    start_date, end_date = learned.FORECAST_DATES
    dated_events = run_sql(
        f"SELECT region, day FROM {sql.EVENTS} WHERE day NOT NULL", sample_dir
    )
    counts = Counter(zip(*dated_events.to_pydict().values()))
    events_df = current_events(spark, sample_dir, "place", "time")
    result = forecast.backtest(events_df, start_date, end_date)
    rows = collect_sorted_rows(result.forecasts)

    def get_lagged_count(region, date, lag_days):
        return counts[region, date - dt.timedelta(lag_days)]

    regions = sorted({region for region, date in counts if date < start_date})
    dates = [start_date + dt.timedelta(day) for day in range(21)]
    assert [row[:4] for row in rows] == [
        (
            region,
            date,
            get_lagged_count(region, date, 0),
            get_lagged_count(region, date, 1),
        )
        for region in regions
        for date in dates
    ]
    actual, previous_day, predicted = np.array([row[2:] for row in rows]).T
    four_week_mean = [
        np.mean([get_lagged_count(*row[:2], lag) for lag in range(1, 29)])
        for row in rows
    ]
    errors = [
        np.mean((actual - estimate) ** 2)
        for estimate in (predicted, previous_day, four_week_mean)
    ]
    assert result[1:] == pytest.approx(errors)
    assert errors[0] == min(errors) and predicted.min() >= 0

    history_only_result = forecast.backtest(
        events_df.where(F.col("time") < str(start_date)), start_date, start_date
    )
    first_day_predictions = [row[4] for row in rows if row[1] == start_date]
    assert [
        row[4] for row in collect_sorted_rows(history_only_result.forecasts)
    ] == pytest.approx(first_day_predictions)


@pytest.mark.parametrize(
    "dense_networks", [offsets.MAX_DENSE_NETWORKS, 0], ids=["dense", "iterative"]
)
def test_offsets_equal_ridge_regression_over_all_pairs(
    spark, awkward_dir, dense_networks
):
    statement = f"""SELECT net, code, mag, {sql.entries("ids")} AS ids FROM {sql.EVENTS}
        WHERE mag BETWEEN -3 AND 10"""
    valid_mag_events = list(run_sql(statement, awkward_dir).to_pandas().itertuples())
    networks = sorted({e.net for e in valid_mag_events})
    pairs = [
        (a, b)
        for a, b in combinations(valid_mag_events, 2)
        if a.net != b.net and (a.net + a.code in b.ids or b.net + b.code in a.ids)
    ]
    design_matrix = np.array(
        [[(net == a.net) - (net == b.net) for net in networks] for a, b in pairs]
    )
    mag_diffs = [a.mag - b.mag for a, b in pairs]
    expected_offsets = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(len(networks)),
        design_matrix.T @ mag_diffs,
    )

    events_df = current_events(spark, awkward_dir, "mag", "ids")
    rows = collect_sorted_rows(offsets.fit_magnitude_offsets(events_df, dense_networks))
    assert [row[:2] for row in rows] == list(
        zip(networks, np.abs(design_matrix).sum(axis=0))
    )
    assert [row[2] for row in rows] == pytest.approx(expected_offsets, abs=1e-9)


def test_shock_catalog_deduplicates_reports_and_unifies_magnitudes(spark, tmp_path):
    history = [
        make_event(1, net="aa", mag=4.0, ids=",aa1,bb1,"),
        make_event(1, net="bb", mag=7.0, at=1),
        make_event(2, net="aa", mag=3.0, ids=",gone,", at=DAY),
        make_event(3, net="cc", mag=-9.99, ids=",gone,", at=DAY, updated=None),
        make_event(4, net="cc", mag=None, at=2 * DAY),
    ]
    shocks_df = clusters.shock_catalog(
        spark, write_tables(tmp_path, quake_history=history)
    )
    # The only valid pair differs by 3 in magnitude, giving its networks offsets of -1 and 1.
    assert collect_sorted_rows(
        shocks_df, "shock_id", "net", "reports", "unified_mag"
    ) == [
        ("aa1", "bb", 2, pytest.approx(5.5)),
        ("aa2", "aa", 2, pytest.approx(4.0)),
        ("cc4", "cc", 1, None),
    ]


def test_unlinked_reports_merge_only_with_their_best_match(spark, tmp_path):
    history = [
        make_event("first", net="aa"),
        make_event("second", net="aa", at=8),
        make_event("of first", net="bb", at=1, lat=10.05),
        make_event("of first", net="cc", at=2),
        make_event("far", net="bb", at=8, lat=12.0),
    ]
    shocks_df = clusters.shock_catalog(
        spark, write_tables(tmp_path, quake_history=history)
    )
    assert collect_sorted_rows(shocks_df, "shock_id", "reports") == [
        ("aafirst", 3),
        ("aasecond", 1),
        ("bbfar", 1),
    ]


def fit_omori_exponent(delays_days: list[float]) -> float:
    """Find the maximum likelihood estimate of the Omori exponent by ternary search."""

    def log_likelihood(p):
        normaliser = (7.02 ** (1 - p) - 0.02 ** (1 - p)) / (1 - p)
        return -p * np.log(np.add(delays_days, 0.02)).mean() - math.log(normaliser)

    low, high = 0.2, 3.0
    for _ in range(60):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return low


def test_decay_exponents_maximise_likelihood_with_and_without_moments(spark):
    rng = random.Random(5)
    delays = {
        "of Omori": [int(HOUR * 200 ** rng.random()) - HOUR for _ in range(2_000)],
        "of Sudden": [0, 1] * 20,
        "of Late": [7 * DAY] * 10 + [7 * DAY + 1],
        "of Few": [HOUR] * 9,
    }
    rows = [(place, 0, 6.5) for place in delays]
    rows += [
        (p, at, 5.5 if rng.random() < 0.01 else 2.0) for p in delays for at in delays[p]
    ]
    expected = {}
    for code, (place, start, mag) in enumerate(rows):
        if mag > 5:
            elapsed_days = [
                (at - start) / DAY for p, at, m in rows if p == place and m < mag
            ]
            if len(delays_days := [t for t in elapsed_days if 0 < t <= 7]) >= 10:
                expected[str(code)] = (
                    len(delays_days),
                    pytest.approx(fit_omori_exponent(delays_days), abs=1e-5),
                )

    catalog = [
        make_event(code, place=p, at=at, mag=m) for code, (p, at, m) in enumerate(rows)
    ]
    direct_fits = collect_sorted_rows(decay.fit_decay(make_events_df(spark, catalog)))
    assert {code: (n, p) for _, code, n, p in direct_fits} == expected
    assert {0.2, 3.0} < {p for *_, p in direct_fits}
    moment_fits = collect_sorted_rows(
        decay.fit_decay(make_events_df(spark, catalog), SearchConfig(16, 0))
    )
    assert moment_fits == [
        (*row, pytest.approx(p, abs=1e-10)) for *row, p in direct_fits
    ]


def test_observation_period_excludes_outages_and_outlier_dates_without_dropping_events(
    spark,
):
    days = [*range(110), *range(150, 200), 500, 510]
    rows = [make_event(day, at=day * DAY, lat=day % 80, mag=6.0) for day in days]
    events_df = make_events_df(spark, [*rows, make_event("none", time=None)])
    assert infer_observation_period(events_df).stretches == (
        DateRange(START.date(), dt.date(2024, 10, 18)),
        DateRange(dt.date(2024, 11, 28), dt.date(2025, 1, 16)),
    )
    scored_df = triggering.fit_triggering(events_df).events
    assert scored_df.where(
        F.col("background_probability").between(0, 1)
    ).count() == len(rows)
    assert collect_sorted_rows(scored_df.where("misdated"), "code") == ["500", "510"]
    totals_df = rate_map.fit_rate_map(events_df).cells.agg(
        F.sum("observed"), F.sum("yearly_rate")
    )
    assert totals_df.first() == (len(rows), pytest.approx(len(rows) / 160 * 365.25))


def test_earthquake_triggers_later_events_in_same_time_bin(spark):
    rows = [
        make_event(f"main {day}", at=day * DAY, mag=4.0) for day in range(0, 300, 10)
    ]
    rows += [make_event(f"child {day}", at=day * DAY + 20) for day in range(0, 300, 10)]
    fit = triggering.fit_triggering(
        make_events_df(spark, rows), reach=triggering.TriggeringRange(2, (12,))
    )
    labelled_scores = collect_sorted_rows(
        fit.events, F.col("code").startswith("main"), "background_probability"
    )
    assert labelled_scores == [
        (is_mainshock, pytest.approx(is_mainshock + 0.0, abs=0.01))
        for is_mainshock, _ in labelled_scores
    ]


def test_fits_raise_on_non_convergence(spark, monkeypatch):
    sites_df = spark.range(9).withColumns(
        {"n": F.lit(1), "excitations": F.array(F.sqrt("id"))}
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_additive_rates(sites_df, ["id"], 1_000, np.array([5.0]), most_passes=1)
    monkeypatch.setattr(zones, "_MAX_PASSES", 1)
    monkeypatch.setattr(zones, "_SETTLED_KM", -1)
    vectors_df = zones.get_epicentre_vectors(
        make_events_df(spark, [make_event(n, lat=n * 9.0) for n in range(9)])
    )
    with pytest.raises(RuntimeError, match="not settled"):
        zones.fit_zones(vectors_df, 2)


def test_triggering_model_recovers_simulated_background(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(1_500):
        parent_time = int(rng.integers(200 * DAY))
        lat = rng.uniform(10, 15)
        mag = 2 + rng.exponential(0.5)
        rows.append(
            make_event(f"background {len(rows)}", at=parent_time, lat=lat, mag=mag)
        )
        for _ in range(rng.poisson(0.15 * math.exp(1.5 * (mag - 2)))):
            child_time = parent_time + int(600 * 300 ** rng.random())
            rows.append(
                make_event(
                    f"child {len(rows)}", at=child_time, lat=rng.normal(lat, 0.03)
                )
            )
    incomplete_rows = [
        make_event("a", time=None),
        make_event("b", mag=None),
        make_event("c", geometry=None),
    ]

    fit = triggering.fit_triggering(make_events_df(spark, rows + incomplete_rows))
    labelled_scores = collect_sorted_rows(
        fit.events, F.col("code").startswith("background"), "background_probability"
    )
    assert len(labelled_scores) == len(rows)
    assert compute_roc_auc(labelled_scores) > 0.85
    assert sum(probability for _, probability in labelled_scores) == pytest.approx(
        1_500, rel=0.1
    )
    assert fit.log_likelihoods == sorted(fit.log_likelihoods)


def test_rate_map_preserves_total_rate_and_peaks_near_events(spark):
    # Events of equal magnitude are never aftershocks of each other, so these are all independent.
    coordinates = [(0.5, 179.5), (89.5, 10.5)]
    rows = [
        make_event(f"{day} {lat}", at=day * DAY, lat=lat, lon=lon, mag=6.0)
        for day in range(0, 361, 10)
        for lat, lon in coordinates
    ]
    rows += [
        make_event("aftershock", at=HOUR, lat=0.5, lon=179.5, mag=5.5),
        make_event("undated", time=None),
    ]
    fit = rate_map.fit_rate_map(make_events_df(spark, rows))
    cells_pdf = fit.cells.toArrow().to_pandas().set_index(["cell_lat", "cell_lon"])
    rates = cells_pdf.yearly_rate
    assert cells_pdf.observed.sum() == 74
    assert rates.sum() == pytest.approx(74 / 361 * 365.25)
    assert rates.min() > 0 and rates.idxmax() == (0, 179)
    assert fit.smoothing.bandwidth_km == min(rate_map.BANDWIDTHS_KM)
    assert fit.held_out_gain > 5


def test_rate_map_increases_bandwidth_when_later_events_are_further_away(spark):
    rows = [
        make_event(day, at=day * DAY, lat=0.5 if day < 240 else 2.5, lon=0.5, mag=6.0)
        for day in range(0, 361, 10)
        if not 235 < day < 245
    ]
    assert (
        rate_map.fit_rate_map(make_events_df(spark, rows)).smoothing.bandwidth_km >= 100
    )


def test_rate_map_storage_per_event_does_not_grow_with_catalog_density(spark, tmp_path):
    def measure_stored_rows_per_event(num_events):
        with reusing(scratch_dir := str(tmp_path / str(num_events))):
            rate_map.fit_rate_map(
                make_events_df(spark, make_clustered_events(num_events))
            )
        return count_stored_rows(scratch_dir) / num_events

    assert measure_stored_rows_per_event(6_000) < 1.1 * measure_stored_rows_per_event(
        600
    )


def test_rate_map_searches_smaller_fraction_of_denser_catalog(spark, monkeypatch):
    searched_counts = []

    def search_spy(windows_df, earthquakes_df, *args):
        searched_counts.append(earthquakes_df.count())
        return search(windows_df, earthquakes_df, *args)

    monkeypatch.setattr("quakelake.algorithms.cells.search", search_spy)
    for num_events in (3_000, 12_000):
        rate_map.fit_rate_map(make_events_df(spark, make_clustered_events(num_events)))
    sparse_count, dense_count = searched_counts
    assert dense_count / 12_000 < min(sparse_count / 3_000, 0.1)
