"""Magnitude-frequency statistics. The input has one flattened row per event.

Both reports are computed from histograms. Plausible magnitudes span at most 131 bins per group.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.events import (
    ascii_lower,
    has_plausible_mag,
    is_earthquake,
    mag_bin,
)

# A catalog is assumed complete starting this many bins above its modal bin.
COMPLETENESS_MARGIN_BINS = 2

# With fewer events at or above the completeness magnitude, a b-value would be mostly noise.
MIN_COMPLETE_EVENTS = 25


def frequency_curves(events: DataFrame) -> DataFrame:
    """Count earthquakes in each bin, and at or above it, per network and magnitude scale."""
    keys = ["net", "scale"]
    group_window = Window.partitionBy(*keys)
    desc_window = group_window.orderBy(F.desc("mag_bin"))
    # Fill gaps by extending each non-empty bin to the empty bins below, which share its `at_least`.
    lowest_bin = F.coalesce(F.lead("mag_bin").over(desc_window) + 1, "mag_bin")
    histogram = _histogram(
        events, "net", ascii_lower("magType").alias("scale")
    ).withColumns({"at_least": F.sum("events").over(desc_window), "lowest": lowest_bin})
    bins = histogram.withColumn("bin", F.explode(F.sequence("lowest", "mag_bin")))
    event_count = F.when(F.col("bin") == F.col("mag_bin"), F.col("events")).otherwise(0)
    return bins.select(
        *keys, F.col("bin").alias("mag_bin"), event_count.alias("events"), "at_least"
    )


def b_values(events: DataFrame) -> DataFrame:
    """Estimate the magnitude of completeness and the b-value above it for each region.

    Completeness uses the maximum curvature method. The b-value uses Aki's maximum-likelihood
    formula with the correction for binned magnitudes.
    """
    modal_bin = F.max_by("mag_bin", F.struct("events", -F.col("mag_bin")))
    histogram = _histogram(events, places.region().alias("region")).withColumn(
        "complete_bin",
        modal_bin.over(Window.partitionBy("region")) + COMPLETENESS_MARGIN_BINS,
    )
    excess = F.col("mag_bin") - F.col("complete_bin")
    complete_count = F.when(excess >= 0, F.col("events")).otherwise(0)
    mean_excess = F.try_divide(F.sum(complete_count * excess), F.sum(complete_count))
    b_value = 10 / (math.log(10) * (mean_excess + 0.5))
    regions = histogram.groupBy("region").agg(
        F.sum("events").alias("events"),
        F.max("complete_bin").alias("complete_bin"),
        F.sum(complete_count).alias("complete_events"),
        F.when(F.sum(complete_count) >= MIN_COMPLETE_EVENTS, b_value).alias("b_value"),
    )
    return regions.withColumn(
        "b_error", F.try_divide("b_value", F.sqrt("complete_events"))
    )


def _histogram(events: DataFrame, *keys: Column | str) -> DataFrame:
    earthquakes = events.filter(is_earthquake() & has_plausible_mag())
    return earthquakes.groupBy(*keys, mag_bin().alias("mag_bin")).agg(
        F.count("*").alias("events")
    )
