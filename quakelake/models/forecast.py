"""Forecast each region's event count one day ahead.

The baseline is the region's trailing four-week mean. Learned weights adjust it towards yesterday's
count, last week's mean and the long-run mean.
"""

import datetime as dt
import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.times import text_date
from quakelake.models.period import DateRange, infer_observation_period
from quakelake.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

_BASE_DAYS = 28
_LONG_RUN_DAYS = 84

# Cap each signal's weight. The short-term signals are noisy, and a single long burst in the
# training period must not let them dominate the forecast.
_MAX_SIGNAL_WEIGHTS = {"yesterday": 0.25, "last_week": 0.25, "long_run": 0.75}


class Backtest(NamedTuple):
    """Forecasts with actual counts, and the mean squared errors of the model and two baselines."""

    forecasts: DataFrame
    model_error: float
    previous_day_error: float
    four_week_mean_error: float


def backtest(
    events: DataFrame, start: dt.date, end: dt.date, training_days: int | None = None
) -> Backtest:
    """Forecast each date from `start` to `end` inclusive, for regions seen before `start`.

    Weights are fitted on all observed days before `start`, or only the last `training_days` if
    given. Each forecast uses only earlier dates. To forecast tomorrow, pass it as both `start` and
    `end`; its `actual` will still be 0.
    """
    region_events = materialize(events.select(places.region().alias("region"), "time"))
    observed = infer_observation_period(
        region_events.filter(text_date("time") < start)
    ).stretches
    recent = DateRange(start - dt.timedelta(_BASE_DAYS), end)
    daily = materialize(
        _with_signals(_daily_counts(region_events, start, [*observed, recent]))
    )
    # Signals are unreliable until the baseline has four weeks of history.
    is_training = (F.col("date") < start) & (F.col("days_before") >= _BASE_DAYS)
    if training_days is not None:
        is_training &= F.col("date") >= start - dt.timedelta(training_days)
    weights = _fit_signal_weights(daily.filter(is_training))
    raw_prediction = sum(
        (F.col(name) * weight for name, weight in weights.items()), F.col("base")
    )
    predicted = F.greatest(raw_prediction, F.lit(0.0))

    def mean_squared_error(forecast_col: str) -> Column:
        return F.coalesce(
            F.avg(F.pow(F.col(forecast_col) - F.col("actual"), 2)), F.lit(0.0)
        )

    forecasts, errors = materialize_measured(
        daily.filter(F.col("date") >= start).withColumn("predicted", predicted),
        model_error=mean_squared_error("predicted"),
        previous_day_error=mean_squared_error("previous"),
        four_week_mean_error=mean_squared_error("base"),
    )
    log.info("Forecast with the shares %s; mean squared errors: %s", weights, errors)
    columns = [
        "region",
        F.col("date").alias("forecast_date"),
        "actual",
        "previous",
        "predicted",
    ]
    return Backtest(forecasts.select(*columns), **errors)


def _daily_counts(
    events: DataFrame, start: dt.date, date_ranges: list[DateRange]
) -> DataFrame:
    """Return the `actual` count per region and date in `date_ranges`, filling gaps with zero."""
    sequences = [
        F.sequence(F.lit(period.first), F.lit(period.last)) for period in date_ranges
    ]
    date = F.col("date")
    # The collected list is bounded: each region has at most one entry per calendar date.
    regions = (
        events.filter(F.col("time").isNotNull())
        .groupBy("region", text_date("time").alias("date"))
        .count()
        .groupBy("region")
        .agg(
            F.min(date).alias("known_from"),
            F.collect_list(F.struct(date, "count")).alias("all"),
        )
        .filter(F.col("known_from") < start)
        .select("region", F.map_from_entries("all").alias("counts"))
    )
    return regions.withColumn(
        "date", F.explode(F.array_distinct(F.concat(*sequences)))
    ).select(
        "region",
        "date",
        F.coalesce(F.try_element_at("counts", "date"), F.lit(0)).alias("actual"),
    )


def _with_signals(daily: DataFrame) -> DataFrame:
    """Add the four-week mean `base`, the `previous` day's count, and each signal minus `base`."""
    window = Window.partitionBy("region").orderBy("date")

    def trailing_mean(num_days: int) -> Column:
        available_days = F.least(F.greatest("days_before", F.lit(1)), F.lit(num_days))
        return (
            F.col("so_far") - F.lag("so_far", num_days, 0).over(window)
        ) / available_days

    base = trailing_mean(_BASE_DAYS)
    # The long-run signal only corrects sampling noise in `base`, so clip it to two standard errors.
    # A larger difference indicates a real change in the region's activity.
    margin = F.sqrt((base + 0.1) / _BASE_DAYS) * 2
    prior_sum = F.sum("actual").over(window) - F.col("actual")
    daily = daily.withColumns(
        {"so_far": prior_sum, "days_before": F.row_number().over(window) - 1}
    )
    return daily.withColumns(
        {
            "base": base,
            "previous": F.lag("actual", 1, 0).over(window),
            "yesterday": trailing_mean(1) - base,
            "last_week": trailing_mean(7) - base,
            "long_run": F.least(
                F.greatest(trailing_mean(_LONG_RUN_DAYS) - base, -margin), margin
            ),
        }
    )


def _fit_signal_weights(daily: DataFrame) -> dict[str, float]:
    """Fit an inverse-variance weighted ridge regression of baseline residuals on the signals."""
    level = F.col("base") + (F.col("yesterday") + F.col("last_week")) / 4
    variance = 1 + level + level * level / 25
    columns = [*map(F.col, _MAX_SIGNAL_WEIGHTS), F.col("actual") - F.col("base")]
    products = [
        F.sum(signal * other / variance) for signal in columns[:-1] for other in columns
    ]
    totals = [total or 0.0 for total in daily.agg(*products).first()]
    sums = np.array(totals).reshape(-1, len(columns))
    gram, moments = sums[:, :-1], sums[:, -1]
    weights = np.linalg.solve(gram + np.diag(np.diag(gram) / 4 + 1), moments)
    return dict(
        zip(
            _MAX_SIGNAL_WEIGHTS,
            np.clip(weights, 0, list(_MAX_SIGNAL_WEIGHTS.values())).tolist(),
        )
    )
