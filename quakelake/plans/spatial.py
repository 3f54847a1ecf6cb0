"""Query plans for spatial aggregations and proximity joins between events."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators import maps, neighbours
from quakelake.plans import sql
from quakelake.plans.common import events, read_declustering_candidates


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, max magnitude, median depth and nearby events per one-degree cell."""
    return maps.grid_density(events(spark, data_dir, "geometry", "mag"))


GRID_DENSITY_SQL = f"""
WITH cells AS (
    SELECT least(floor(lat), 89)::INT AS cell_lat, if(lon = 180, -180, floor(lon))::INT AS cell_lon,
        count(*) AS events, max(mag) AS max_mag, median(depth::DOUBLE) AS median_depth
    FROM {sql.LOCATED} GROUP BY ALL)
SELECT a.*, sum(b.events)::BIGINT AS nearby_events
FROM cells a JOIN cells b
    ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 359)
GROUP BY ALL
"""


def area_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's event centroid and radius to reveal areas that span distant places."""
    return maps.area_footprints(events(spark, data_dir, "geometry", "area"))


AREA_FOOTPRINT_SQL = f"""
WITH centres AS (
    SELECT area, avg(cos(radians(lat)) * cos(radians(lon))) AS x,
        avg(cos(radians(lat)) * sin(radians(lon))) AS y, avg(sin(radians(lat))) AS z
    FROM {sql.LOCATED} GROUP BY area HAVING x * x + y * y + z * z >= 1e-12)
SELECT area, count(*) AS events, c.lat AS centre_lat, c.lon AS centre_lon,
    if(c.lat IS NULL, NULL, round(max({sql.km("c", "e")})))::INT AS radius_km
FROM {sql.LOCATED} e LEFT JOIN (
    SELECT area, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
    FROM centres) c USING (area)
WHERE area IS NOT NULL GROUP BY area, c.lat, c.lon
"""


def area_fill_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For events with a null area, impute the area of the nearest event within 100 km."""
    return neighbours.fill_areas(events(spark, data_dir, "geometry", "area"))


AREA_FILL_NEAREST_SQL = f"""
SELECT a.net, a.code, b.area AS filled_area,
    if(b.area IS NULL, NULL, round({sql.km("a", "b")}, 3)) AS distance_km
FROM (FROM {sql.LOCATED} WHERE area IS NULL) a
LEFT JOIN (FROM {sql.LOCATED} WHERE area IS NOT NULL) b ON {sql.km("a", "b")} <= 100
QUALIFY row_number() OVER (
    PARTITION BY a.net, a.code ORDER BY round({sql.km("a", "b")}, 9), b.area) = 1
"""


def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of events from different networks that are likely duplicates."""
    return neighbours.cross_network_pairs(
        events(spark, data_dir, "geometry", "time", "ids")
    )


CROSS_NETWORK_DUPLICATES_SQL = f"""
SELECT a.net AS net_a, a.code AS code_a, b.net AS net_b, b.code AS code_b,
    abs(a.t - b.t)::INT AS seconds_apart, round({sql.km("a", "b")}, 3) AS distance_km,
    list_has_any({sql.entries("a.ids")}, {sql.entries("b.ids")}) AS linked
FROM {sql.LOCATED} a JOIN {sql.LOCATED} b ON b.t BETWEEN a.t - 16 AND a.t + 16
WHERE a.net < b.net AND {sql.km("a", "b")} <= 100
"""


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreshocks and aftershocks within a week and 50 km of each event above magnitude 5."""
    return neighbours.aftershock_counts(
        events(spark, data_dir, "geometry", "time", "mag")
    )


AFTERSHOCK_COUNTS_SQL = f"""
SELECT a.net, a.code, a.mag,
    count(*) FILTER (b.t > a.t) AS aftershocks, count(*) FILTER (b.t < a.t) AS foreshocks,
    max(b.mag) FILTER (b.t > a.t) AS largest_aftershock,
    min(b.t - a.t) FILTER (b.t > a.t) AS first_after_s
FROM (FROM {sql.LOCATED} WHERE mag > 5 AND t IS NOT NULL) a
LEFT JOIN {sql.LOCATED} b ON abs(b.t - a.t) <= 604800 AND b.mag < a.mag AND {sql.km("a", "b")} <= 50
GROUP BY ALL
"""


def decluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each earthquake of magnitude 3 or more as independent or link it to its mainshock."""
    return neighbours.decluster(read_declustering_candidates(spark, data_dir))


DECLUSTER_CATALOG_SQL = f"""
WITH used AS (
    SELECT net, code, t, lat, lon, mag::DOUBLE AS m FROM {sql.LOCATED}
    WHERE type = 'earthquake' AND t IS NOT NULL AND mag BETWEEN 3 AND 10)
SELECT e.net, e.code, main.net IS NULL AS independent, main.net AS main_net, main.code AS main_code
FROM used e LEFT JOIN used main ON main.m > e.m AND main.t <= e.t
    AND e.t - main.t <= 86400
        * 10 ^ if(main.m >= 6.5, 0.032 * main.m + 2.7389, 0.5409 * main.m - 0.547)
    AND {sql.km("main", "e")} <= 10 ^ (0.1238 * main.m + 0.983)
QUALIFY row_number() OVER (
    PARTITION BY e.net, e.code ORDER BY main.m DESC, main.t, main.net, main.code) = 1
"""
