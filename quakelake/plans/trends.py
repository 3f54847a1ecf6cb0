"""Query plans for activity, magnitude and impact trends by area, region and time."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators import activity, magnitudes, regions
from quakelake.plans import sql
from quakelake.plans.common import events, read_warehouse_rows


def mean_daily_count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's mean row count across days, and its busiest day."""
    return activity.mean_daily_counts(read_warehouse_rows(spark, data_dir))


MEAN_DAILY_COUNT_BY_AREA_SQL = f"""
WITH daily AS (SELECT area, day, count(*) AS k FROM {sql.ROWS} WHERE day IS NOT NULL GROUP BY ALL)
SELECT area, sum(k)::BIGINT AS n, count(*) AS active_days, avg(k) AS per_active_day,
    sum(k) / (SELECT count(DISTINCT day) FROM daily) AS per_table_day,
    first(day ORDER BY k DESC, day) AS busiest_date, max(k) AS busiest_count
FROM daily GROUP BY area
"""


def strongest_area_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and magnitude of the strongest event in each date's trailing week."""
    return activity.strongest_area_each_day(read_warehouse_rows(spark, data_dir))


STRONGEST_AREA_EACH_DAY_SQL = f"""
SELECT as_of, area, mag
FROM (SELECT DISTINCT day AS as_of FROM {sql.ROWS})
JOIN {sql.ROWS} ON day BETWEEN as_of - 7 AND as_of
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY mag DESC NULLS LAST, area NULLS LAST) = 1
"""


def rolling_area_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's daily event count with its trailing week and month, and flag spikes."""
    return activity.rolling_activity(events(spark, data_dir, "area", "time", "mag"))


ROLLING_AREA_ACTIVITY_SQL = f"""
SELECT DISTINCT *, events >= 5 AND events > 5 * prior_30d / 30 AS spike FROM (
    SELECT area, day AS earthquake_date, count(*) OVER (PARTITION BY area, day) AS events,
        count(*) OVER week AS week_events, avg(mag::DOUBLE) OVER week AS week_avg_mag,
        count(*) OVER (PARTITION BY area ORDER BY day
            RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_30d
    FROM {sql.EVENTS} WHERE day IS NOT NULL
    WINDOW week AS (PARTITION BY area ORDER BY day RANGE INTERVAL 7 DAY PRECEDING))
"""


def interevent_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inter-event times per area: mean, median, coefficient of variation and maximum."""
    return activity.interevent_times(events(spark, data_dir, "area", "time"))


INTEREVENT_TIMES_SQL = f"""
SELECT area, count(*) AS gaps, avg(wait) AS mean_s, median(wait) AS median_s,
    stddev_pop(wait) / nullif(avg(wait), 0) AS variation, max(wait) AS longest_s,
    first(time ORDER BY wait DESC, time) AS quiet_from
FROM (
    SELECT area, time, lead(t) OVER (PARTITION BY area ORDER BY t) - t AS wait
    FROM {sql.EVENTS} WHERE area IS NOT NULL AND t IS NOT NULL)
WHERE wait IS NOT NULL GROUP BY area
"""


def top_events_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events per state or country."""
    return regions.strongest_events(events(spark, data_dir, "place", "mag", "time"))


TOP_EVENTS_BY_REGION_SQL = f"""
SELECT region, (row_number() OVER (
        PARTITION BY region ORDER BY mag DESC, time NULLS LAST, net, code))::INT AS position,
    net, code, mag, time, place
FROM {sql.EVENTS} WHERE mag IS NOT NULL QUALIFY position <= 3
"""


def region_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by magnitude band per region and month, with subtotals and a grand total."""
    return regions.monthly_rollup(events(spark, data_dir, "place", "mag", "time"))


REGION_MONTH_ROLLUP_SQL = f"""
SELECT ['region_month', 'region', 'month', 'all'][grouping(region, month) + 1] AS level,
    region, month, count(*) AS events, count(*) FILTER (mag < 2.5) AS minor,
    count(*) FILTER (mag BETWEEN 2.5 AND 5) AS moderate, count(*) FILTER (mag > 5) AS strong,
    count(*) - count(mag) AS unrated, avg(mag::DOUBLE) AS avg_mag
FROM (SELECT *, time[:7] AS month FROM {sql.EVENTS}) GROUP BY CUBE (region, month)
"""


def impact_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by significance, with felt reports, intensity, tsunamis and alert level."""
    columns = ("place", "felt", "tsunami", "sig", "cdi", "mmi", "alert")
    return regions.impact(events(spark, data_dir, *columns))


IMPACT_BY_REGION_SQL = f"""
SELECT region, count(*) FILTER (felt > 0) AS felt_events,
    coalesce(sum(felt) FILTER (felt > 0), 0)::BIGINT AS felt_reports,
    count(*) FILTER (tsunami = 1) AS tsunami_events, coalesce(sum(sig), 0)::BIGINT AS total_sig,
    greatest(max(cdi), max(mmi)) AS max_intensity,
    arg_max(alert, list_position(['green', 'yellow', 'orange', 'red'], alert)) AS worst_alert,
    rank() OVER (ORDER BY total_sig DESC) AS sig_rank
FROM {sql.EVENTS} GROUP BY region
"""


def energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily seismic energy released per region, with a running total."""
    return regions.energy_release(events(spark, data_dir, "place", "mag", "time"))


ENERGY_RELEASE_SQL = f"""
SELECT *, sum(joules) OVER (PARTITION BY region ORDER BY earthquake_date) AS running_joules,
    running_joules / sum(joules) OVER (PARTITION BY region) AS running_share
FROM (
    SELECT region, day AS earthquake_date, count(*) AS events,
        sum(10 ^ (1.5 * mag::DOUBLE + 4.8)) AS joules
    FROM {sql.EVENTS} WHERE day IS NOT NULL AND mag BETWEEN -3 AND 10 GROUP BY ALL)
"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency-magnitude distribution per network and magnitude scale."""
    return magnitudes.frequency_curves(
        events(spark, data_dir, "type", "mag", "magType")
    )


_BINNED_SQL = f"""(
    SELECT net, region, lower(magType) AS scale, floor(10 * mag::DOUBLE + 0.5)::INT AS bin
    FROM {sql.EVENTS} WHERE type = 'earthquake' AND mag BETWEEN -3 AND 10)"""

MAGNITUDE_FREQUENCY_SQL = f"""
SELECT net, scale, mag_bin, len([b FOR b IN bins IF b = mag_bin]) AS events,
    len([b FOR b IN bins IF b >= mag_bin]) AS at_least
FROM (
    SELECT net, scale, list(bin) AS bins, unnest(range(min(bin), max(bin) + 1))::INT AS mag_bin
    FROM {_BINNED_SQL} GROUP BY net, scale)
"""


def b_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's magnitude of completeness and b-value."""
    return magnitudes.b_values(events(spark, data_dir, "type", "mag", "place"))


B_VALUE_BY_REGION_SQL = f"""
WITH peaks AS (
    SELECT region, first(bin ORDER BY k DESC, bin) + 2 AS complete_bin
    FROM (SELECT region, bin, count(*) AS k FROM {_BINNED_SQL} GROUP BY ALL) GROUP BY region)
SELECT region, count(*) AS events, complete_bin,
    count(*) FILTER (bin >= complete_bin) AS complete_events,
    CASE WHEN complete_events >= 25
        THEN 10 / (ln(10) * (avg(bin) FILTER (bin >= complete_bin) - complete_bin + 0.5))
    END AS b_value,
    b_value / sqrt(complete_events) AS b_error
FROM {_BINNED_SQL} JOIN peaks USING (region) GROUP BY region, complete_bin
"""
