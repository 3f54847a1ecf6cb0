"""Activity metrics per area over time. The input is flattened events with an `area` column.

Events are aggregated per day or per second before any window function, so window partitions are
bounded by the time span rather than by an area's event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.algorithms.groups import first_per_key
from quakelake.algorithms.ordering import (
    integer_chunks,
    median,
    with_lag_lead,
    with_running_total,
)
from quakelake.functions.times import text_seconds, utc_text
from quakelake.operators.reports import RECENT_DAYS, event_date
from quakelake.scratch import materialize

# A day is a spike if it has at least SPIKE_MIN_EVENTS events and more than SPIKE_FACTOR times the
# daily mean of the preceding BASELINE_DAYS.
SPIKE_MIN_EVENTS = 5
SPIKE_FACTOR = 5
BASELINE_DAYS = 30


def mean_daily_counts(events: DataFrame) -> DataFrame:
    """Return each area's mean daily event counts and its busiest day.

    Means are computed over the area's active days and over all distinct dates in the table.
    """
    daily = (
        _filter_dated_events(events)
        .groupBy("area", event_date())
        .agg(F.count("*").alias("n"))
    )
    daily = materialize(daily)
    table_days = daily.agg(F.count_distinct("earthquake_date")).scalar()
    busiest_first = F.struct(-F.col("n"), "earthquake_date")
    area_stats = daily.groupBy("area").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("active_days"),
        F.min_by("earthquake_date", busiest_first).alias("busiest_date"),
        F.max("n").alias("busiest_count"),
    )
    return area_stats.select(
        "area",
        "n",
        "active_days",
        (F.col("n") / F.col("active_days")).alias("per_active_day"),
        (F.col("n") / table_days).alias("per_table_day"),
        "busiest_date",
        "busiest_count",
    )


def strongest_area_each_day(events: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """For each date with events, return the area and magnitude of the strongest recent event.

    The trailing window covers the date itself and the preceding `days` days.
    """
    strongest_first = [
        F.col("mag").isNull(),
        -F.col("mag"),
        F.col("area").isNull(),
        "area",
    ]
    by_area = (
        _filter_dated_events(events)
        .groupBy(event_date(), "area")
        .agg(F.max("mag").alias("mag"))
    )
    daily = first_per_key(
        by_area, ["earthquake_date"], strongest_first, ["area", "mag"]
    )
    candidates = daily.withColumn(
        "as_of",
        F.explode(F.sequence("earthquake_date", F.date_add("earthquake_date", days))),
    )
    has_events = F.bool_or(F.col("as_of") == F.col("earthquake_date")).alias(
        "has_events"
    )
    weekly = first_per_key(
        candidates, ["as_of"], strongest_first, ["area", "mag"], has_events
    )
    return weekly.filter("has_events").drop("has_events")


def rolling_activity(events: DataFrame) -> DataFrame:
    """Compute daily counts and rolling weekly and monthly metrics per area, and flag spikes.

    The weekly window spans eight dates including the current day; `prior_30d` ends the day before.
    Both are range frames over dates, so days without events count although they have no row.
    """
    daily = (
        _filter_dated_events(events)
        .groupBy("area", event_date())
        .agg(
            F.count("*").alias("events"),
            F.count("mag").alias("rated"),
            F.sum("mag").alias("mags"),
        )
    )
    area_window = Window.partitionBy("area").orderBy(F.unix_date("earthquake_date"))
    week_window = area_window.rangeBetween(-RECENT_DAYS, 0)
    baseline_window = area_window.rangeBetween(-BASELINE_DAYS, -1)
    exceeds_threshold = (
        F.col("events") * BASELINE_DAYS > F.col("prior_30d") * SPIKE_FACTOR
    )
    return daily.select(
        "area",
        "earthquake_date",
        "events",
        F.sum("events").over(week_window).alias("week_events"),
        F.try_divide(
            F.sum("mags").over(week_window), F.sum("rated").over(week_window)
        ).alias("week_avg_mag"),
        F.coalesce(F.sum("events").over(baseline_window), F.lit(0)).alias("prior_30d"),
    ).withColumn("spike", (F.col("events") >= SPIKE_MIN_EVENTS) & exceeds_threshold)


def interevent_times(events: DataFrame) -> DataFrame:
    """Return the mean, median and maximum interevent time for each area with two or more events.

    `variation` is the coefficient of variation (standard deviation over mean): about 1 if events
    are independent, and well above 1 if they come in bursts.
    """
    counts_by_second = materialize(
        _filter_dated_events(events)
        .filter(F.col("area").isNotNull())
        .groupBy("area", text_seconds("time").alias("t"))
        .agg(F.count("*").alias("events"))
    )
    t, previous_t = F.col("t"), F.col("previous.t")
    intervals = F.array(
        _wait_struct(t - previous_t, start=previous_t, n=previous_t.isNotNull()),
        _wait_struct(F.lit(0), start=t, n=F.col("events") - 1),
    )
    histogram = (
        with_lag_lead(counts_by_second, ["area"], "t", integer_chunks(20))
        .select("area", F.inline(intervals))
        .filter(F.col("n") > 0)
        .groupBy("area", "wait")
        .agg(F.sum("n").alias("n"), F.min("start").alias("start"))
    )
    # An area's intervals sum to its time span, so even 10,000 years yield fewer than a million
    # distinct lengths. Its histogram therefore fits safely in one window partition.
    cumulative = with_running_total(histogram, ["area"], "wait", "n", chunkings=[])

    wait = F.col("wait")
    n = F.col("n")
    mean = F.first("mean")
    span = F.sum(wait * n).over(Window.partitionBy("area"))
    with_mean = cumulative.withColumn("mean", span / F.col("total"))
    variance = F.sum(F.pow(wait - F.col("mean"), 2) * n) / F.sum(n)
    return with_mean.groupBy("area").agg(
        F.sum(n).alias("gaps"),
        mean.alias("mean_s"),
        median("wait").alias("median_s"),
        F.try_divide(F.sqrt(variance), mean).alias("variation"),
        F.max("wait").alias("longest_s"),
        utc_text(F.max_by("start", "wait") * 1000).alias("quiet_from"),
    )


def _wait_struct(length: Column, start: Column, n: Column) -> Column:
    """Build a struct representing `n` intervals with the same length and start time."""
    fields = {"wait": length, "start": start, "n": n}
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def _filter_dated_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("time").isNotNull())
