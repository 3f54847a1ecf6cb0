"""Linear regression of felt intensity on magnitude and log depth."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions.events import DEPTH_RANGE_KM, has_plausible_mag
from quakelake.schema import EVENT_KEY

log = logging.getLogger(__name__)

INTENSITY_RANGE = (1.0, 10.0)

# Features are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


class IntensityModel(NamedTuple):
    """cdi = intercept + per_mag * mag + per_log_depth * ln(1 + depth)."""

    intercept: float
    per_mag: float
    per_log_depth: float


def build_intensity_features(events: DataFrame) -> DataFrame:
    """Select the key, `cdi`, `mag` and `log_depth` of events with plausible magnitude and depth."""
    depth = F.col("geometry.depth").cast("double")
    return events.filter(has_plausible_mag() & depth.between(*DEPTH_RANGE_KM)).select(
        *EVENT_KEY,
        "cdi",
        F.col("mag").cast("double"),
        F.log1p(F.greatest(depth, F.lit(0.0))).alias("log_depth"),
    )


def fit_intensity(features: DataFrame) -> IntensityModel | None:
    """Fit ordinary least squares in one pass over the events with a non-null `cdi`.

    Returns None if there is no unique solution.
    """
    columns = {
        "m": F.col("mag"),
        "d": F.col("log_depth"),
        "y": F.col("cdi").cast("double"),
    }
    both_vary = (F.min("mag") < F.max("mag")) & (
        F.min("log_depth") < F.max("log_depth")
    )
    agg_exprs = [F.count("*").alias("n"), both_vary.alias("both_vary")]
    agg_exprs += [F.avg(column).alias(name) for name, column in columns.items()]
    agg_exprs += [
        F.covar_pop(columns[a], columns[b]).alias(a + b)
        for a, b in ("mm", "md", "dd", "my", "dy")
    ]
    stats = features.filter(F.col("cdi").isNotNull()).agg(*agg_exprs).first()
    if (
        not stats.both_vary
        or (determinant := stats.mm * stats.dd - stats.md**2)
        <= _COLLINEARITY_TOLERANCE * stats.mm * stats.dd
    ):
        log.warning("%d reported intensities do not determine the model", stats.n)
        return None
    mag_coef = (stats.my * stats.dd - stats.dy * stats.md) / determinant
    depth_coef = (stats.dy * stats.mm - stats.my * stats.md) / determinant
    model = IntensityModel(
        stats.y - mag_coef * stats.m - depth_coef * stats.d, mag_coef, depth_coef
    )
    log.info("Fitted %s to %d reported intensities", model, stats.n)
    return model


def predict_intensity(model: IntensityModel | None) -> Column:
    """Predict intensity for rows from `build_intensity_features`, clipped to `INTENSITY_RANGE`."""
    if model is None:
        return F.lit(None).cast("double")
    intercept, mag_coef, depth_coef = model
    prediction = F.col("mag") * mag_coef + F.col("log_depth") * depth_coef + intercept
    low, high = map(F.lit, INTENSITY_RANGE)
    return F.least(F.greatest(prediction, low), high)
