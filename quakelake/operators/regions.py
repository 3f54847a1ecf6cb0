"""Aggregations by state or country. Inputs are flattened events, one row per event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.algorithms.ordering import descending_ranks
from quakelake.functions import places
from quakelake.functions.events import STRONG_MAG, has_plausible_mag, joules
from quakelake.functions.times import extract_month
from quakelake.operators.reports import event_date
from quakelake.schema import EVENT_KEY
from quakelake.scratch import materialize

# Minimum magnitude of a moderate event. Anything lower is minor.
MODERATE_MAG = 2.5

# The feed's alert levels, in ascending order of severity.
ALERT_LEVELS = ["green", "yellow", "orange", "red"]


def strongest_events(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` events by magnitude per region, breaking ties by earliest time."""
    order_by = [F.desc("mag"), F.asc_nulls_last("time"), *EVENT_KEY]
    position = F.row_number().over(Window.partitionBy("region").orderBy(*order_by))
    # Spark also applies the limit before the shuffle: each task sends `top_n` rows per region.
    return (
        events.filter(F.col("mag").isNotNull())
        .withColumn("region", places.region())
        .select(
            "region", position.alias("position"), *EVENT_KEY, "mag", "time", "place"
        )
        .filter(F.col("position") <= top_n)
    )


def monthly_rollup(events: DataFrame) -> DataFrame:
    """Count events by magnitude band per region and month, per region, per month and overall.

    `level` identifies the grouping level, which distinguishes subtotals from rows for events with
    a null time.
    """
    mag = F.col("mag")
    bands = {
        "events": F.lit(True),
        "minor": mag < MODERATE_MAG,
        "moderate": mag.between(MODERATE_MAG, STRONG_MAG),
        "strong": mag > STRONG_MAG,
        "unrated": mag.isNull(),
    }
    counts = [F.count_if(condition).alias(band) for band, condition in bands.items()]
    sums = [F.sum(name).alias(name) for name in (*bands, "mags")]
    level = F.get(
        F.lit(["region_month", "region", "month", "all"]), F.grouping_id().cast("int")
    )
    cubed = (
        events.groupBy(_region(), extract_month("time").alias("month"))
        .agg(*counts, F.sum(mag).alias("mags"))
        .cube("region", "month")
        .agg(level.alias("level"), *sums)
    )
    # A cube over empty input has no grand total row, so always union in a row of zeros.
    zero_total = events.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("level"), *[F.lit(0).alias(band) for band in bands]
    )
    return (
        cubed.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "region", "month")
        .agg(*sums)
        .withColumn("avg_mag", F.try_divide("mags", F.col("events") - F.col("unrated")))
        .drop("mags")
    )


def impact(events: DataFrame) -> DataFrame:
    """Aggregate human impact metrics per region and rank the regions by total significance.

    `max_intensity` is the highest reported or instrumental intensity. Ties share a rank.
    """
    felt = F.when(F.col("felt") > 0, F.col("felt"))
    alert_levels = F.lit(ALERT_LEVELS)
    max_alert_index = (
        F.max(F.array_position(alert_levels, F.col("alert"))).cast("int") - 1
    )
    regions = events.groupBy(_region()).agg(
        F.count(felt).alias("felt_events"),
        _sum_or_zero(felt).alias("felt_reports"),
        F.count_if(F.col("tsunami") == 1).alias("tsunami_events"),
        _sum_or_zero("sig").alias("total_sig"),
        F.max(F.greatest("cdi", "mmi")).alias("max_intensity"),
        F.get(alert_levels, max_alert_index).alias("worst_alert"),
    )
    # Regions come from free text and can have high cardinality, so avoid an unpartitioned window.
    regions = materialize(regions)
    ranks = materialize(descending_ranks(regions, "total_sig", "sig_rank"))
    return regions.join(ranks, "total_sig").select(*regions.columns, "sig_rank")


def energy_release(events: DataFrame) -> DataFrame:
    """Compute daily seismic energy per region, with its running total and cumulative share."""
    daily = (
        events.filter(F.col("time").isNotNull() & has_plausible_mag())
        .groupBy(_region(), event_date())
        .agg(F.count("*").alias("events"), F.sum(joules()).alias("joules"))
    )
    # Each window partition has one row per date. Dividing by the final running total ensures
    # that the cumulative share ends at 1.
    region_window = Window.partitionBy("region")
    running_total = F.sum("joules").over(region_window.orderBy("earthquake_date"))
    share = F.col("running_joules") / F.max("running_joules").over(region_window)
    return daily.withColumn("running_joules", running_total).withColumn(
        "running_share", share
    )


def _region() -> Column:
    return places.region().alias("region")


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
