"""Estimate aftershock decay after a strong event: the exponent p of the Omori-Utsu law.

The likelihood depends only on the aftershock count and the sum of ln(t + c) over the delays t. When
many aftershocks fall in a time span that is short relative to its delay, the sum is approximated
from the span's moments with a Taylor series, accurate to about 1e-12 per event. Each mainshock is
therefore joined to a few dozen spans rather than to every aftershock.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms import cells
from quakelake.algorithms.cells import SearchConfig, SearchResult, Grid, lag
from quakelake.functions.events import STRONG_MAG
from quakelake.functions.times import SECONDS_PER_DAY, SECONDS_PER_WEEK, text_seconds
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize

WINDOW_S = SECONDS_PER_WEEK
# The Omori-Utsu constant c, which keeps the rate finite immediately after the mainshock.
ONSET_S = 0.02 * SECONDS_PER_DAY
EXPONENT_RANGE = (0.2, 3.0)
MIN_AFTERSHOCKS = 10

# A span is short if its width is at most this fraction of its delay. Successive series terms then
# shrink by a factor of at least nine.
_MAX_SPAN_WIDTH = 0.25
_SERIES_TERMS = range(1, 12)
_BISECTIONS = 45
_SEARCH_BUDGET = SearchConfig(cell_points=128, comparisons=20_000_000)

_MAINSHOCK_KEY = [f"probe_{name}" for name in EVENT_KEY]


def fit_decay(
    events: DataFrame, search_config: SearchConfig = _SEARCH_BUDGET
) -> DataFrame:
    """Return the aftershock count and `p` per mainshock with enough aftershocks in its `area`."""
    matches = _find_aftershocks(events, search_config)
    point_pairs = matches.candidates().filter(
        (lag("t") > 0) & (lag("t") <= WINDOW_S) & (F.col("size") < F.col("probe_size"))
    )
    return (
        _aggregate_spans(matches)
        .union(
            point_pairs.select(*_MAINSHOCK_KEY, "n", _log_delay(lag("t")) * F.col("n"))
        )
        .toDF(*EVENT_KEY, "n", "log_delays")
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("n").alias("aftershocks"),
            (F.sum("log_delays") / F.sum("n")).alias("mean"),
        )
        .filter(F.col("aftershocks") >= MIN_AFTERSHOCKS)
        .select(*EVENT_KEY, "aftershocks", _estimate_exponent(F.col("mean")).alias("p"))
    )


def _find_aftershocks(events: DataFrame, search_config: SearchConfig) -> SearchResult:
    grid = Grid(t=WINDOW_S)
    # Events at or below STRONG_MAG are smaller than every probe, so they can share one `size`.
    clipped_mag = F.greatest(F.col("mag").cast("double"), F.lit(STRONG_MAG))
    is_strong = F.col("size") > STRONG_MAG
    valid = materialize(
        events.dropna(subset=["area", "time", "mag"]).select(
            *EVENT_KEY,
            "area",
            text_seconds("time").alias("t"),
            clipped_mag.alias("size"),
        )
    )
    mainshocks = valid.filter(is_strong).select(
        *cells.alias_as_probe(*valid.columns),
        F.explode(F.lit([False, True])).alias("among_strong"),
    )
    window = {"t": (F.col("probe_t") + 1, F.col("probe_t") + WINDOW_S)}
    probes = grid.with_cells_between(mainshocks, window, "among_strong", "probe_area")
    by_second = valid.groupBy(grid.cell(is_strong, "area").alias("cell"), "t", "size")
    points = materialize(by_second.agg(F.count("*").alias("n")))

    def classify_cells(pairs: DataFrame) -> DataFrame:
        min_lag, max_lag = lag("t_lo"), lag("t_hi")
        may_match = (
            (max_lag > 0)
            & (min_lag <= WINDOW_S)
            & (F.col("size_lo") < F.col("probe_size"))
        )
        all_match = (
            (min_lag > 0)
            & (max_lag <= WINDOW_S)
            & (F.col("size_hi") < F.col("probe_size"))
        )
        is_short = cells.box_extent("t") <= (min_lag + ONSET_S) * _MAX_SPAN_WIDTH
        has_enough_points = F.col("points") > len(_SERIES_TERMS)
        return pairs.filter(may_match).withColumn(
            "whole", all_match & is_short & has_enough_points
        )

    return cells.search(probes, points, ["t", "size"], classify_cells, search_config)


def _aggregate_spans(matches: SearchResult) -> DataFrame:
    """Return the event count and sum of log delays for each mainshock and short span."""
    midpoint = (F.col("t_lo") + F.col("t_hi")) / 2
    spans = matches.whole().select("cell", midpoint.alias("middle")).distinct()
    offset = F.col("t") - F.col("middle")
    sums = [
        F.sum(F.pow(offset, k) * F.col("n")).alias(f"moment{k}") for k in _SERIES_TERMS
    ]
    moments = (
        matches.members.join(spans, "cell")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"), *sums)
    )
    delay = midpoint - F.col("probe_t")
    series = sum(
        F.col(f"moment{k}") / (F.pow(-(delay + ONSET_S), k) * k) for k in _SERIES_TERMS
    )
    log_delay_sum = _log_delay(delay) * F.col("n") - series
    return (
        matches.whole()
        .join(moments, "cell")
        .select(*_MAINSHOCK_KEY, "n", log_delay_sum)
    )


def _log_delay(delay_s: Column) -> Column:
    """Return ln(t + c) - ln(c) for a delay of t seconds."""
    return F.log1p(delay_s / ONSET_S)


def _estimate_exponent(mean_log_delay: Column) -> Column:
    """Find the maximum likelihood estimate of p by bisection.

    The expected log delay decreases with p. The likelihood peaks where it equals the observed mean.
    """
    max_log_delay = math.log1p(WINDOW_S / ONSET_S)

    def bisect(bounds: Column, _step: Column) -> Column:
        p = (bounds[0] + bounds[1]) / 2
        # Log delays scaled to [0, 1] follow a truncated exponential distribution with this rate.
        rate = (p - 1) * max_log_delay
        mean = F.when(F.abs(rate) < 1e-3, 0.5 - rate / 12).otherwise(
            1 / rate - 1 / F.expm1(rate)
        )
        p_too_low = mean * max_log_delay > mean_log_delay
        return F.when(p_too_low, F.array(p, bounds[1])).otherwise(F.array(bounds[0], p))

    def select_estimate(bounds: Column) -> Column:
        return F.when(bounds[1] == EXPONENT_RANGE[1], bounds[1]).otherwise(bounds[0])

    steps = F.sequence(F.lit(1), F.lit(_BISECTIONS))
    return F.aggregate(steps, F.lit(list(EXPONENT_RANGE)), bisect, select_estimate)
