"""Plans that fit models to the catalog and return estimates per event, network or region."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from quakelake.models.revision_risk import build_revision_examples, revision_model
from quakelake.plans import sql
from quakelake.plans.common import events, read_declustering_candidates
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize, new_scratch_path
from quakelake.sources.files import write_and_reload
from quakelake.sources.inputs import FEED_FEATURES

# Default train/test split dates.
BLAST_TEST_FROM = dt.date(2024, 6, 1)
REVISION_TEST_FROM = dt.datetime(2024, 8, 10, tzinfo=dt.UTC)
FORECAST_DATES = (dt.date(2024, 6, 26), dt.date(2024, 7, 16))


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save 32 zone centroids, then assign each located event to the nearest one."""
    vectors = materialize(
        zones.get_epicentre_vectors(events(spark, data_dir, "geometry"))
    )
    return zones.assign_zones(
        vectors,
        write_and_reload(zones.fit_zones(vectors), new_scratch_path(spark, "zones")),
    )


def blast_classifier(
    spark: SparkSession, data_dir: str, test_from: dt.date = BLAST_TEST_FROM
) -> DataFrame:
    """Train a blast classifier on events before `test_from` and score those on or after it."""
    examples = blasts.build_blast_examples(
        events(spark, data_dir, "type", "time", "mag", "geometry")
    )
    model = blasts.blast_model(new_scratch_path(spark, "blast-model"))
    scored = model.backtest(examples, is_training=F.col("time") < str(test_from))
    return scored.select(*EVENT_KEY, "is_blast", "score")


def revision_risk(
    spark: SparkSession, data_dir: str, test_from: dt.datetime = REVISION_TEST_FROM
) -> DataFrame:
    """Predict which automatic magnitudes will be revised.

    Trains on events received before `test_from` and scores those received at or after it.
    """
    examples = build_revision_examples(FEED_FEATURES.read(spark, data_dir))
    model = revision_model(new_scratch_path(spark, "revision-model"))
    scored = model.backtest(examples, is_training=F.col("received_at") < test_from)
    return scored.select("id", "changed", "score")


def intensity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's felt intensity from its magnitude and depth."""
    catalog = events(spark, data_dir, "mag", "geometry", "cdi")
    features = materialize(intensity.build_intensity_features(catalog))
    predicted = intensity.predict_intensity(intensity.fit_intensity(features))
    return features.select(*EVENT_KEY, "cdi", predicted.alias("predicted"))


INTENSITY_REGRESSION_SQL = f"""
WITH used AS (
    SELECT net, code, cdi, mag::DOUBLE AS m, ln(1 + greatest(depth::DOUBLE, 0)) AS d,
        if(cdi IS NULL, NULL, d) AS reported_d
    FROM {sql.EVENTS} WHERE mag BETWEEN -3 AND 10 AND depth BETWEEN -10 AND 800),
by_mag AS (
    SELECT *, regr_intercept(cdi, m) OVER () + regr_slope(cdi, m) OVER () * m AS from_mag,
        d - regr_intercept(reported_d, m) OVER () - regr_slope(reported_d, m) OVER () * m AS rest
    FROM used),
fitted AS (SELECT *, from_mag + regr_slope(cdi, rest) OVER () * rest AS fit FROM by_mag)
SELECT net, code, cdi, if(isfinite(fit), least(greatest(fit, 1), 10), NULL) AS predicted FROM fitted
"""


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    date_range: tuple[dt.date, dt.date] = FORECAST_DATES,
) -> DataFrame:
    """Return one-day-ahead forecasts and actual event counts per region for a past date range."""
    return forecast.backtest(
        events(spark, data_dir, "place", "time"), *date_range
    ).forecasts


def network_magnitude_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's magnitude bias relative to the other networks."""
    return offsets.fit_magnitude_offsets(events(spark, data_dir, "mag", "ids"))


def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the aftershock decay exponent for each strong event from later activity in its area."""
    return decay.fit_decay(events(spark, data_dir, "area", "time", "mag"))


def triggering_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a self-exciting model and return each earthquake's background probability."""
    catalog = events(spark, data_dir, "type", "time", "mag", "geometry")
    return triggering.fit_triggering(catalog).events


def smoothed_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual rate of independent earthquakes above magnitude 5 per one-degree cell."""
    return rate_map.fit_rate_map(read_declustering_candidates(spark, data_dir)).cells
