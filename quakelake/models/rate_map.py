"""A global smoothed-seismicity map of the yearly rate of strong, independent earthquakes.

Strong earthquakes are rare, but they occur where smaller ones do. Each independent earthquake is
smoothed over a one-degree grid with a Gaussian kernel (Frankel, 1995). The kernel bandwidth, the
minimum source magnitude and the weight of a uniform background component are tuned so that the
training months best predict the strong earthquakes in the final, held-out months.

Events are aggregated per cell first, so all later steps are bounded by the size of the grid.
"""

import datetime as dt
import logging
import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake.functions import geo
from quakelake.functions.events import STRONG_MAG
from quakelake.functions.geo import GRID_CELL
from quakelake.functions.times import text_date
from quakelake.models.period import ObservationPeriod, infer_observation_period
from quakelake.operators.neighbours import decluster
from quakelake.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

BANDWIDTHS_KM = (25.0, 50.0, 100.0, 200.0)
SOURCE_MAGS = (3, 4, 5)
UNIFORM_SHARES = (0.001, 0.01, 0.05, 0.2, 0.5)

# Approximate fraction of the period held out for tuning, taken in whole months from its end.
HOLDOUT_FRACTION = 0.25

# The kernel is truncated at this many bandwidths from its centre.
_KERNEL_RADIUS_BANDWIDTHS = 3
_KM_PER_DEGREE = math.radians(geo.EARTH_RADIUS_KM)
_DAYS_PER_YEAR = 365.25


class SmoothingParams(NamedTuple):
    """Smoothing hyperparameters. The defaults apply if no holdout split is possible."""

    bandwidth_km: float = 100.0
    source_mag: int = 3
    uniform_share: float = 0.05


class RateMap(NamedTuple):
    """The fitted cell rates and the selected smoothing parameters.

    `held_out_gain` is the information gain over a uniform map, in nats per held-out event.
    """

    cells: DataFrame
    smoothing: SmoothingParams
    held_out_gain: float | None


def fit_rate_map(events: DataFrame, period: ObservationPeriod | None = None) -> RateMap:
    """Estimate the `yearly_rate` of every one-degree cell on Earth from flattened events.

    All independent earthquakes are counted, including misdated ones. Rates are normalised by the
    days in `period`, which defaults to the catalog's observation period, excluding outages.
    """
    spark = events.sparkSession
    catalog = materialize(decluster(events, "time", "mag", "geometry"))
    period = period or infer_observation_period(catalog)
    dates = period.dates() or [dt.date.max]
    split_date = dates[int(len(dates) * (1 - HOLDOUT_FRACTION))].replace(day=1)
    in_holdout = period.holds() & (text_date("time") >= split_date)
    held_out = F.col("held_out")
    counts, totals = materialize_measured(
        catalog.filter("independent")
        .groupBy(*geo.grid_cell(1), in_holdout.alias("held_out"))
        .agg(
            F.count_if(F.col("mag") > STRONG_MAG).alias("strong"),
            *[
                F.count_if(F.col("mag") >= mag).alias(_source_column_name(mag))
                for mag in SOURCE_MAGS
            ],
        ),
        strong=F.sum("strong"),
        all=F.array(*[F.sum(_source_column_name(mag)) for mag in SOURCE_MAGS]),
        training=F.array(
            *[
                F.sum(F.when(~held_out, F.col(_source_column_name(mag))))
                for mag in SOURCE_MAGS
            ]
        ),
    )
    gain, smoothing = _tune_smoothing(
        counts, dict(zip(SOURCE_MAGS, totals["training"]))
    )
    log.info(
        "Chose %s, with a gain of %s on the months from %s", smoothing, gain, split_date
    )

    source_total = dict(zip(SOURCE_MAGS, totals["all"]))[smoothing.source_mag] or 1
    global_yearly_rate = (totals["strong"] or 0) / len(dates) * _DAYS_PER_YEAR
    observed = counts.groupBy(*GRID_CELL).agg(F.sum("strong").alias("observed"))
    cells = (
        _build_world_grid(spark)
        .join(_smooth(counts, [smoothing.bandwidth_km]), GRID_CELL, "left")
        .join(observed, GRID_CELL, "left")
        .select(
            F.col("cell_y").alias("cell_lat"),
            F.col("cell_x").alias("cell_lon"),
            (_cell_share(smoothing, source_total) * global_yearly_rate).alias(
                "yearly_rate"
            ),
            F.coalesce("observed", F.lit(0)).alias("observed"),
            F.lit(smoothing.bandwidth_km).alias("bandwidth_km"),
        )
    )
    return RateMap(cells, smoothing, gain)


def _tune_smoothing(
    counts: DataFrame, source_totals: dict[int, int | None]
) -> tuple[float | None, SmoothingParams]:
    """Grid-search the smoothing parameters to maximise the likelihood of the held-out events."""
    param_grid = [
        (mag, share)
        for mag, share in product(SOURCE_MAGS, UNIFORM_SHARES)
        if source_totals[mag]
    ]
    if not param_grid:
        return None, SmoothingParams()
    targets = counts.filter(F.col("held_out") & (F.col("strong") > 0)).select(
        *GRID_CELL,
        "strong",
        F.explode(F.lit(list(BANDWIDTHS_KM))).alias("bandwidth_km"),
    )

    def information_gain(mag: int, uniform_share: float) -> Column:
        share = _cell_share(
            SmoothingParams(source_mag=mag, uniform_share=uniform_share),
            source_totals[mag],
        )
        return F.sum(F.col("strong") * F.log(share / _area_share("cell_y"))) / F.sum(
            "strong"
        )

    smoothed = _smooth(counts.filter(~F.col("held_out")), list(BANDWIDTHS_KM))
    scores = (
        targets.join(smoothed, [*GRID_CELL, "bandwidth_km"], "left")
        .groupBy("bandwidth_km")
        .agg(*[information_gain(*params) for params in param_grid])
    )
    trials = [
        (score, SmoothingParams(bandwidth, *params))
        for bandwidth, *row in scores.collect()
        for score, params in zip(row, param_grid)
    ]
    return max(trials, default=(None, SmoothingParams()))


def _smooth(counts: DataFrame, bandwidths_km: list[float]) -> DataFrame:
    """Smooth the cell counts with a Gaussian kernel for each bandwidth, preserving their totals."""
    radius_km = F.col("bandwidth_km") * _KERNEL_RADIUS_BANDWIDTHS
    latitude = F.col("cell_y") + 0.5
    near_latitude = F.col("near_y") + 0.5
    max_dy = F.ceil(radius_km / _KM_PER_DEGREE).cast("int")
    # Longitudinal extent of the kernel, which spans all longitudes if it contains a pole.
    sin_dx = F.sin(radius_km / geo.EARTH_RADIUS_KM) / F.cos(F.radians(latitude))
    max_dx = (
        F.when(sin_dx < 1, F.ceil(F.degrees(F.asin(sin_dx)))).otherwise(180).cast("int")
    )
    south = F.greatest(F.col("cell_y") - max_dy, F.lit(-90))
    north = F.least(F.col("cell_y") + max_dy, F.lit(89))
    weight = F.exp(-F.pow(F.col("km") / F.col("bandwidth_km"), 2) / 2) * _area_share(
        "near_y"
    )
    kernel_window = Window.partitionBy(*GRID_CELL, "held_out", "bandwidth_km")
    near_x = geo.wrap_grid_column(F.col("cell_x") + F.col("east"), 1)
    source_columns = [_source_column_name(mag) for mag in SOURCE_MAGS]
    return (
        counts.withColumn("bandwidth_km", F.explode(F.lit(bandwidths_km)))
        .withColumn("near_y", F.explode(F.sequence(south, north)))
        .withColumn("east", F.explode(F.sequence(-max_dx, F.least(max_dx, F.lit(179)))))
        .withColumn(
            "km", geo.distance_km(latitude, F.lit(0), near_latitude, F.col("east"))
        )
        .filter(F.col("km") <= radius_km)
        .withColumn("part", weight / F.sum(weight).over(kernel_window))
        .groupBy(
            F.col("near_y").alias("cell_y"), near_x.alias("cell_x"), "bandwidth_km"
        )
        .agg(
            *[F.sum(F.col(name) * F.col("part")).alias(name) for name in source_columns]
        )
    )


def _cell_share(smoothing: SmoothingParams, source_total: int) -> Column:
    """Return a cell's expected share of strong earthquakes, mixing smoothed and uniform shares."""
    smoothed_share = (
        F.coalesce(_source_column_name(smoothing.source_mag), F.lit(0.0)) / source_total
    )
    return (
        smoothed_share * (1 - smoothing.uniform_share)
        + _area_share("cell_y") * smoothing.uniform_share
    )


def _area_share(lat_col: str) -> Column:
    """Return the fraction of the Earth's surface in a cell whose southern edge is at `lat_col`."""
    return (F.sin(F.radians(F.col(lat_col) + 1)) - F.sin(F.radians(lat_col))) / 720


def _source_column_name(mag: int) -> str:
    return f"from_mag_{mag}"


def _build_world_grid(spark: SparkSession) -> DataFrame:
    cell_x = F.explode(F.sequence(F.lit(-180), F.lit(179))).alias("cell_x")
    return spark.range(-90, 90).select(F.col("id").cast("int").alias("cell_y"), cell_x)
