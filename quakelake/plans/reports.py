"""Query plans for the standard reports and for extracting an event's area from its place."""

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.jobs.publish import run_reports
from quakelake.operators.flatten import with_area
from quakelake.operators.reports import StandardReports, stack_reports
from quakelake.plans import sql
from quakelake.sources.inputs import QUAKE_HISTORY

# Default end date of the "last week" reporting window.
AS_OF = dt.date(2024, 8, 6)


def area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's place and the area the standard reports extract from it."""
    return _read_areas(spark, data_dir, places.area)


AREA_EXTRACT_SQL = f"SELECT net, code, place, area FROM {sql.ROWS}"


def area_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's place and its state or country, falling back to the full place."""
    return _read_areas(spark, data_dir, places.region_or_place)


AREA_SUFFIX_SQL = f"""
SELECT net, code, place, coalesce({sql.suffix(also=sql.SEPARATORS)}, place) AS area
FROM quake_history
"""


def area_suffix_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's place and its state or country, falling back to `Unknown`."""
    return _read_areas(spark, data_dir, places.region)


AREA_SUFFIX_UNKNOWN_SQL = f"SELECT net, code, place, region AS area FROM {sql.ROWS}"


def place_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per place and parse each place into distance, bearing, locality and region."""
    df = QUAKE_HISTORY.read(spark, data_dir).filter(F.col("place").isNotNull())
    return (
        df.groupBy("place")
        .agg(F.count("*").alias("n"))
        .select("*", *places.parse_place())
    )


PLACE_PARSE_SQL = f"""
WITH parts AS (
    SELECT place, count(*) AS n, unnest(regexp_extract(place,
        '(?s)^(?:([0-9]{{1,5}}) ?km ([NESW]{{1,3}}) of )?(.*?)(?:,([^,]*))?$',
        ['km', 'compass', 'town', 'tail']))
    FROM quake_history WHERE place IS NOT NULL GROUP BY place)
SELECT place, n, nullif(km, '')::INT AS distance_km, nullif(compass, '') AS bearing,
    nullif({sql.strip("town")}, '') AS locality, nullif({sql.strip("tail")}, '') AS region
FROM parts
"""


def count_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count earthquake rows per area."""
    return _build_reports(spark, data_dir).count_by_area()


COUNT_BY_AREA_SQL = f"""
SELECT area, count(*) AS earthquake_count FROM {sql.ROWS} WHERE type = 'earthquake' GROUP BY ALL
"""


def avg_mag_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean magnitude per area."""
    return _build_reports(spark, data_dir).avg_mag_by_area()


AVG_MAG_BY_AREA_SQL = (
    f"SELECT area, avg(mag::DOUBLE) AS avg_mag FROM {sql.ROWS} GROUP BY ALL"
)


def count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per UTC date."""
    return _build_reports(spark, data_dir).count_by_day()


COUNT_BY_DAY_SQL = f"""
SELECT day AS earthquake_date, count(*) AS earthquake_count FROM {sql.ROWS} GROUP BY ALL
"""


def count_by_day_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per UTC date and area."""
    return _build_reports(spark, data_dir).count_by_day_area()


COUNT_BY_DAY_AREA_SQL = f"""
SELECT day AS earthquake_date, area, count(*) AS earthquake_count FROM {sql.ROWS} GROUP BY ALL
"""


def avg_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily row count."""
    return _build_reports(spark, data_dir).avg_daily_count()


AVG_DAILY_COUNT_SQL = f"""
SELECT avg(earthquake_count) AS average_earthquakes_per_day FROM ({COUNT_BY_DAY_SQL})
"""


def avg_count_by_day_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard report's average per date and area, which equals that date's count."""
    return _build_reports(spark, data_dir).avg_count_by_day_area()


AVG_COUNT_BY_DAY_AREA_SQL = f"""
SELECT earthquake_date, area, avg(earthquake_count) AS average_earthquakes_per_day_per_region
FROM ({COUNT_BY_DAY_AREA_SQL}) GROUP BY ALL
"""


def strongest_recent_area(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the area of the strongest event in the week ending on `as_of`."""
    return _build_reports(spark, data_dir).strongest_recent_area(as_of)


STRONGEST_RECENT_AREA_SQL = f"""
SELECT area FROM {sql.ROWS} WHERE day BETWEEN '2024-07-30' AND '2024-08-06'
ORDER BY mag DESC NULLS LAST, area NULLS LAST LIMIT 1
"""


def strong_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and magnitude of every row above magnitude 5."""
    return _build_reports(spark, data_dir).strong_events()


STRONG_EVENTS_SQL = f"SELECT area, mag FROM {sql.ROWS} WHERE mag > 5"


def most_active_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area with the most rows, along with its row count and mean magnitude."""
    return _build_reports(spark, data_dir).most_active_area()


MOST_ACTIVE_AREA_SQL = f"""
SELECT area, count(*) AS frequency, avg(mag::DOUBLE) AS intensity FROM {sql.ROWS} GROUP BY ALL
ORDER BY frequency DESC, intensity DESC NULLS LAST, area NULLS LAST LIMIT 1
"""


def report_run(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Run all nine standard reports against a temporary view and union the results."""
    view_name = f"quakelake_{uuid.uuid4().hex}"
    QUAKE_HISTORY.read(spark, data_dir).createTempView(view_name)
    try:
        return stack_reports(run_reports(spark, view_name, as_of))
    finally:
        spark.catalog.dropTempView(view_name)


REPORT_RUN_SQL = f"""
SELECT report, day, area, n, value::DOUBLE AS value FROM (
    SELECT 1 AS report, * FROM ({COUNT_BY_AREA_SQL}) r(area, n)
    UNION ALL BY NAME SELECT 2 AS report, * FROM ({AVG_MAG_BY_AREA_SQL}) r(area, value)
    UNION ALL BY NAME SELECT 3 AS report, * FROM ({COUNT_BY_DAY_SQL}) r(day, n)
    UNION ALL BY NAME SELECT 4 AS report, * FROM ({COUNT_BY_DAY_AREA_SQL}) r(day, area, n)
    UNION ALL BY NAME SELECT 5 AS report, * FROM ({AVG_DAILY_COUNT_SQL}) r(value)
    UNION ALL BY NAME SELECT 6 AS report, * FROM ({AVG_COUNT_BY_DAY_AREA_SQL}) r(day, area, value)
    UNION ALL BY NAME SELECT 7 AS report, * FROM ({STRONGEST_RECENT_AREA_SQL}) r(area)
    UNION ALL BY NAME SELECT 8 AS report, * FROM ({STRONG_EVENTS_SQL}) r(area, value)
    UNION ALL BY NAME SELECT 9 AS report, * FROM ({MOST_ACTIVE_AREA_SQL}) r(area, n, value))
"""


def _read_areas(
    spark: SparkSession, data_dir: str, area_fn: Callable[[], Column]
) -> DataFrame:
    return with_area(
        QUAKE_HISTORY.read(spark, data_dir).select("net", "code", "place"), area_fn
    )


def _build_reports(spark: SparkSession, data_dir: str) -> StandardReports:
    return StandardReports.over(QUAKE_HISTORY.read(spark, data_dir))
