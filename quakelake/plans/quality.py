"""Plans that check the data quality of the warehouse table and its source networks."""

from pyspark.sql import DataFrame, SparkSession

from quakelake.operators import networks, quality, revisions
from quakelake.operators.flatten import with_area
from quakelake.plans import sql
from quakelake.plans.common import events
from quakelake.schema import COORDINATES, PROPERTIES
from quakelake.sources.inputs import FEED_FEATURES, QUAKE_HISTORY

_LEAF_TYPES = {
    name: property_type.flat.simpleString()
    for name, property_type in PROPERTIES.items()
}
_LEAF_TYPES |= {f"geometry.{name}": "float" for name in COORDINATES}


def table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored table's row count and schema, and that area and load time are not null."""
    stored_df = QUAKE_HISTORY.read_as_stored(spark, data_dir)
    return quality.check_table(
        with_area(stored_df) if "place" in stored_df.columns else stored_df
    )


_STORED_TYPES_SQL = " UNION ALL ".join(
    f"SELECT '{name}', '{data_type}', typeof(first({name})) FROM quake_history"
    for name, data_type in (_LEAF_TYPES | {"geometry": "struct"}).items()
)

TABLE_CHECK_SQL = f"""
SELECT 'column_type' AS check_name, subject,
    CASE stored WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(stored, '(', 1)) END AS observed,
    observed = expected AS passed
FROM ({_STORED_TYPES_SQL}) types(subject, expected, stored)
UNION ALL SELECT 'row_count', 'table', count(*)::VARCHAR, count(*) > 0 FROM quake_history
UNION ALL SELECT 'column_count', 'table', count(*)::VARCHAR, count(*) = 27
    FROM (DESCRIBE quake_history) WHERE column_name <> 'insert_dt'
UNION ALL SELECT 'not_null', 'area', (count(*) - count(area))::VARCHAR, count(*) = count(area)
    FROM {sql.ROWS}
UNION ALL SELECT 'not_null', 'insert_dt', (count(*) - count(insert_dt))::VARCHAR,
    count(*) = count(insert_dt) FROM quake_history
"""


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, new events, new revisions and duplicates in each load."""
    return quality.count_loads(QUAKE_HISTORY.read(spark, data_dir))


RECORD_COUNT_SQL = f"""
SELECT loaded_at AS insert_dt, count(*) AS n,
    count(DISTINCT (net, code)) FILTER (loaded_at = event_since) AS new_events,
    count(DISTINCT (net, code, updated)) FILTER (loaded_at = revision_since) AS new_revisions,
    n - new_revisions AS repeats
FROM (
    SELECT *, min(loaded_at) OVER (PARTITION BY net, code) AS event_since,
        min(loaded_at) OVER (PARTITION BY net, code, updated) AS revision_since
    FROM {sql.ROWS})
GROUP BY loaded_at
"""


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no data from a network and count the missed loads in each range."""
    return quality.find_load_gaps(QUAKE_HISTORY.read(spark, data_dir))


LOAD_GAPS_SQL = f"""
WITH loads AS (SELECT DISTINCT net, loaded_at::DATE AS load_date FROM {sql.ROWS}),
gaps AS (
    SELECT net, load_date + 1 AS first_date,
        lead(load_date) OVER (PARTITION BY net ORDER BY load_date) - 1 AS last_date
    FROM loads)
SELECT *, (last_date - first_date + 1)::INT AS days,
    (days - (SELECT count(DISTINCT load_date) FROM loads
        WHERE load_date BETWEEN first_date AND last_date))::INT AS days_without_load
FROM gaps WHERE first_date <= last_date
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and range of each column per network."""
    return quality.profile_columns(QUAKE_HISTORY.read(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT net, '{name}' AS column_name, count(*) AS n, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_values,
        min({measure_fn}({name}))::DOUBLE AS low, max({measure_fn}({name}))::DOUBLE AS high
    FROM quake_history GROUP BY net"""
    for name, data_type in _LEAF_TYPES.items()
    for measure_fn in ["length" if data_type == "string" else ""]
)


def value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows with invalid or inconsistent values, by the rule they violate."""
    return quality.audit_values(QUAKE_HISTORY.read(spark, data_dir))


VALUE_AUDIT_SQL = f"""
SELECT net, code, updated, loaded_at AS insert_dt, rule, count(*) AS n
FROM (
    SELECT *, unnest([
        if(time IS NULL, 'no_time', NULL),
        if(time::TIMESTAMP > loaded_at, 'future_time', NULL),
        if(updated < time, 'updated_early', NULL),
        if(mag < -3 OR mag > 10, 'mag_range', NULL),
        if(abs(lat) <= 90 AND abs(lon) <= 180, NULL, 'position'),
        if(depth < -10 OR depth > 800, 'depth_range', NULL)]) AS rule
    FROM {sql.ROWS})
WHERE rule IS NOT NULL GROUP BY ALL
"""


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's publication latency and count events delayed by more than a day."""
    return networks.publication_delay(FEED_FEATURES.read(spark, data_dir))


PUBLICATION_DELAY_SQL = """
WITH firsts AS (
    SELECT properties.net, (epoch_us(received_at) - properties.time * 1000) / 1e6 AS delay
    FROM feed_features WHERE properties.time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, receipt_id) = 1)
SELECT net, count(*) AS events,
    list(delay ORDER BY delay)[ceil(0.5 * count(*))::INT] AS median_s,
    list(delay ORDER BY delay)[ceil(0.95 * count(*))::INT] AS p95_s,
    count(*) FILTER (delay > 86400) AS over_one_day, count(*) FILTER (delay < 0) AS negative
FROM firsts GROUP BY net
"""


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise magnitude, area and type changes from first to latest revision, per network."""
    return revisions.revision_drift(QUAKE_HISTORY.read(spark, data_dir))


REVISION_DRIFT_SQL = f"""
WITH firsts AS (
    FROM {sql.ROWS} QUALIFY row_number() OVER (
        PARTITION BY net, code ORDER BY updated NULLS FIRST, insert_dt) = 1),
moves AS (
    SELECT net, a.updated IS DISTINCT FROM b.updated AS is_revised,
        a.area IS DISTINCT FROM b.area AS new_area, a.type IS DISTINCT FROM b.type AS new_type,
        CASE WHEN is_revised AND a.mag BETWEEN -3 AND 10 AND b.mag BETWEEN -3 AND 10
            THEN b.mag::DOUBLE - a.mag::DOUBLE END AS shift
    FROM firsts a JOIN {sql.EVENTS} b USING (net, code))
SELECT net, count(*) AS events, count(*) FILTER (is_revised) AS revised,
    count(*) FILTER (new_area) AS area_changed, count(*) FILTER (new_type) AS type_changed,
    avg(shift) AS mean_shift, avg(abs(shift)) AS mean_abs_shift, max(abs(shift)) AS max_abs_shift
FROM moves GROUP BY net
"""


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products each network supplies and the share of its events that have each one."""
    return networks.product_coverage(events(spark, data_dir, "types", "mag"))


PRODUCT_COVERAGE_SQL = f"""
SELECT net, product, count(*) AS events, count(*) / first(total) AS share, min(mag) AS least_mag
FROM (SELECT net, mag, unnest({sql.entries("types")}) AS product FROM {sql.EVENTS})
JOIN (SELECT net, count(DISTINCT code) AS total FROM quake_history GROUP BY net) USING (net)
GROUP BY net, product
"""
