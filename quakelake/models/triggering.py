"""A self-exciting space-time model that estimates each earthquake's background probability.

The rate of earthquakes in a grid cell is its background rate plus a contribution from every
earlier earthquake in that cell or its eight neighbours. As in Marsan and Lengliné (2008) the
triggering kernel is a histogram, here over distance and delay. Each of its bins mixes three laws
for how productivity scales with magnitude. The model is fitted by maximum likelihood.

To avoid a pairwise self-join, events are aggregated per *site*. Each cell and five-minute tick has
up to two sites: the first second with activity in the neighbourhood, and the rest of the tick.
Cumulative sums over each cell's ticks give a site's total excitation. The work per cell is
therefore bounded by the number of ticks, regardless of how many events the cell has.
"""

import datetime as dt
import logging
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import geo
from quakelake.functions.events import has_plausible_mag, is_earthquake
from quakelake.functions.geo import GRID_CELL
from quakelake.functions.times import SECONDS_PER_DAY, text_seconds
from quakelake.models.additive_rates import fit_additive_rates
from quakelake.models.period import ObservationPeriod, infer_observation_period
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize

log = logging.getLogger(__name__)

TICK_S = 300
_TICKS_PER_DAY = SECONDS_PER_DAY // TICK_S
_EPOCH = dt.date(1970, 1, 1)

# Productivity is a mixture of exp(slope * (mag - 3)) over these slopes.
_SLOPES = (0, 1, 2)


class KernelBin(NamedTuple):
    """A kernel bin for the same or adjacent cells, covering delays in (`after`, `until`] ticks.

    The bin with `until == 0` covers the remainder of the triggering earthquake's own tick.
    """

    same_cell: bool
    slope: int
    after: int
    until: int

    @property
    def source(self) -> str:
        """The name of this bin's input productivity column."""
        return f"{'own' if self.same_cell else 'nearby'}_{self.slope}"


class TriggeringRange(NamedTuple):
    """The spatial and temporal extent of the triggering kernel.

    It extends to the adjacent cells of a grid with `cells_per_degree`, and to the last of the
    `delays`. These are the upper bin edges in ticks: half an hour, 3 hours, 1, 7 and 30 days.
    """

    cells_per_degree: int = 4
    delays: tuple[int, ...] = (6, 36, 288, 2_016, 8_640)

    def bins(self) -> list[KernelBin]:
        """Return all bins of the kernel."""
        spans = pairwise((-1, 0, *self.delays))
        return [
            KernelBin(*kind, *span)
            for *kind, span in product((True, False), _SLOPES, spans)
        ]


class TriggeringFit(NamedTuple):
    """The fitted triggering model.

    `events` has each earthquake's `background_probability`, and the `background_rate` and
    `triggered_rate` of its cell at event time, in events per day. An earthquake outside the
    observation period is flagged as `misdated`: it has no known triggers, and its rates are null.
    `kernel` maps each bin to the rate added by one earthquake of magnitude 3, in events per tick
    per cell.
    """

    events: DataFrame
    kernel: dict[KernelBin, float]
    log_likelihoods: list[float]


def fit_triggering(
    events: DataFrame,
    period: ObservationPeriod | None = None,
    reach: TriggeringRange = TriggeringRange(),
) -> TriggeringFit:
    """Fit the model and score every earthquake with a valid time, location and magnitude.

    Rates refer to `period`, which defaults to the catalog's observation period. The fit iterates
    until the background rates and the kernel have both converged, and raises if they do not.
    """
    is_valid = (
        is_earthquake()
        & has_plausible_mag()
        & geo.has_valid_location()
        & F.col("time").isNotNull()
    )
    second = text_seconds("time")
    catalog = materialize(
        events.filter(is_valid)
        .select(*EVENT_KEY, "time", "mag", *geo.grid_cell(reach.cells_per_degree))
        .withColumns({"second": second, "tick": F.floor(second / TICK_S)})
    )
    period = period or infer_observation_period(catalog)
    observed = catalog.filter(period.holds())
    bins = reach.bins()
    exposure = _compute_exposure(observed, period, bins)
    fit = fit_additive_rates(
        _build_sites(observed, reach), GRID_CELL, period.days * _TICKS_PER_DAY, exposure
    )
    log.info("The model takes %.0f earthquakes to be triggered", fit.weights @ exposure)

    background = F.col("background")
    triggered = F.col("excited")
    background_probability = background / (background + triggered)
    sites = fit.sites.withColumnsRenamed(
        {name: f"site_{name}" for name in (*GRID_CELL, "tick")}
    )
    join_conditions = [
        F.col(name) == F.col(f"site_{name}") for name in (*GRID_CELL, "tick")
    ]
    join_conditions.append(
        F.col("second").between(F.col("first_second"), F.col("last_second"))
    )
    scored = catalog.join(sites, join_conditions, "left").select(
        *EVENT_KEY,
        "time",
        "mag",
        (background * _TICKS_PER_DAY).alias("background_rate"),
        (triggered * _TICKS_PER_DAY).alias("triggered_rate"),
        F.coalesce(background_probability, F.lit(1.0)).alias("background_probability"),
        background.isNull().alias("misdated"),
    )
    return TriggeringFit(
        scored, dict(zip(bins, fit.weights.tolist())), fit.log_likelihoods
    )


def _productivity(slope: int) -> Column:
    return F.exp((F.col("mag") - 3) * slope)


def _build_sites(catalog: DataFrame, reach: TriggeringRange) -> DataFrame:
    """Return each site's event count `n`, first and last second, and per-bin `excitations`.

    Excitation within a site's own tick is the total productivity of that tick's earlier seconds,
    averaged over the site's events.
    """
    same_tick_bins = [b for b in reach.bins() if b.until == 0]
    cell_totals = catalog.groupBy(*GRID_CELL, "tick", "second").agg(
        F.count("*").alias("n"),
        *[F.sum(_productivity(s)).alias(f"own_{s}") for s in _SLOPES],
    )
    same_cell = (F.col("near_y") == F.col("cell_y")) & (
        F.col("near_x") == F.col("cell_x")
    )

    def sum_contributions(column: str, from_same_cell: bool) -> Column:
        return F.sum(F.when(same_cell == from_same_cell, F.col(column)).otherwise(0))

    by_second = (
        cell_totals.select("*", geo.grid_neighbourhood(reach.cells_per_degree))
        .groupBy(
            F.col("near_y").alias("cell_y"),
            F.col("near_x").alias("cell_x"),
            "tick",
            "second",
        )
        .agg(
            sum_contributions("n", True).alias("n"),
            *[
                sum_contributions(f"own_{b.slope}", b.same_cell).alias(b.source)
                for b in same_tick_bins
            ],
        )
    )
    tick_window = """OVER (PARTITION BY cell_y, cell_x, tick ORDER BY second
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    same_tick_exprs = [
        f"n * coalesce(sum({b.source}) {tick_window}, 0) AS early_{b.source}"
        for b in same_tick_bins
    ]
    sum_columns = [
        "n",
        *[f"{prefix}{b.source}" for prefix in ("", "early_") for b in same_tick_bins],
    ]
    by_site = (
        by_second.selectExpr(
            "*", f"count(*) {tick_window} > 0 AS follows", *same_tick_exprs
        )
        .groupBy(*GRID_CELL, "tick", "follows")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )

    def sum_older_than(ticks: int, column: str) -> str:
        return f"""coalesce(sum({column}) OVER (PARTITION BY cell_y, cell_x ORDER BY tick
            RANGE BETWEEN UNBOUNDED PRECEDING AND {ticks + 1} PRECEDING), 0)"""

    # Subtracting two cumulative sums is O(1) per row, whereas a sliding sum rescans its frame.
    excitations = ", ".join(
        (
            f"{sum_older_than(b.after, b.source)} - {sum_older_than(b.until, b.source)}"
            if b.until
            else f"early_{b.source} / greatest(n, 1)"
        )
        for b in reach.bins()
    )
    site_columns = [*GRID_CELL, "tick", "first_second", "last_second", "n"]
    return by_site.selectExpr(
        *site_columns, f"array({excitations}) AS excitations"
    ).filter(F.col("n") > 0)


def _compute_exposure(
    catalog: DataFrame, period: ObservationPeriod, bins: list[KernelBin]
) -> np.ndarray:
    """Return the expected number of events each bin triggers during `period` at unit weight."""
    tick_ranges = [
        (
            (date_range.first - _EPOCH).days * _TICKS_PER_DAY,
            date_range.days * _TICKS_PER_DAY,
        )
        for date_range in period.stretches
    ]

    def observed_ticks_expr(delay: int) -> str:
        terms = [
            f"least(greatest(tick + {delay + 1 - start}, 0), {n})"
            for start, n in tick_ranges
        ]
        return f"{' + '.join(terms) or 0} AS until_{delay}"

    def bin_exposure(kernel_bin: KernelBin) -> Column:
        ticks = F.col("tick") + 1 - (F.col("second") + 1) / TICK_S
        if kernel_bin.until:
            ticks = F.col(f"until_{kernel_bin.until}") - F.col(
                f"until_{kernel_bin.after}"
            )
        return F.sum(_productivity(kernel_bin.slope) * ticks) * (
            1 if kernel_bin.same_cell else 8
        )

    with_ticks = catalog.selectExpr(
        "*", *map(observed_ticks_expr, {b.until for b in bins})
    )
    return np.array(
        [total or 0.0 for total in with_ticks.agg(*map(bin_exposure, bins)).first()]
    )
