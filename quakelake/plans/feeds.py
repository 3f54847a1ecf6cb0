"""Plans that fetch, land and parse the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.functions.times import utc_text
from quakelake.jobs.land import fetch_with_cache, land_runs
from quakelake.jobs.load import flatten_deliveries, load_with_quarantine
from quakelake.operators import documents
from quakelake.operators.flatten import coordinates_to_struct, flatten_geometry
from quakelake.plans import sql
from quakelake.plans.common import read_accepted_responses, archive
from quakelake.schema import COORDINATES, PROPERTIES
from quakelake.scratch import new_scratch_path
from quakelake.sources.fetch import ReplaySource, count_attempt_outcomes
from quakelake.sources.inputs import FEED_FEATURES, FEED_REQUESTS, FEED_RESPONSES
from quakelake.sources.json_lines import read_json_lines, write_json_lines
from quakelake.sources.landing import Landing, list_runs


def feed_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each request once and cache the response. Failures are returned as rows, not raised."""
    source = ReplaySource(FEED_RESPONSES.read(spark, data_dir))
    responses = fetch_with_cache(
        FEED_REQUESTS.read(spark, data_dir), source, new_scratch_path(spark, "answers")
    )
    return responses.select("request_id", "url", "status", "outcome", "body")


FEED_FETCH_SQL = f"""
SELECT request_id, url, status,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status <> 200 THEN 'http_error'
        WHEN {sql.IS_VALID_RESPONSE} THEN 'ok' ELSE 'not_json' END AS outcome,
    CASE WHEN {sql.IS_VALID_RESPONSE} THEN body END AS body
FROM feed_requests LEFT JOIN feed_responses USING (request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
"""


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, count fetch attempts by outcome and requests that never succeeded."""
    requests = FEED_REQUESTS.read(spark, data_dir)
    return count_attempt_outcomes(requests, FEED_RESPONSES.read(spark, data_dir))


FETCH_HEALTH_SQL = f"""
SELECT feed, run_date, count(DISTINCT request_id) AS requests,
    requests - count(DISTINCT request_id) FILTER ({sql.IS_VALID_RESPONSE}) AS never_served,
    count(*) FILTER ({sql.IS_VALID_RESPONSE}) AS ok,
    count(response_id) FILTER (status IS NULL) AS no_answer,
    count(*) FILTER (status <> 200) AS http_error,
    count(*) FILTER (status = 200) - ok AS not_json
FROM feed_requests LEFT JOIN feed_responses USING (request_id) GROUP BY feed, run_date
"""


def land_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each request's document, partitioned by feed and run date, and read them all back."""
    requests = FEED_REQUESTS.read(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    runs = list_runs(requests)
    land_runs(requests, archive(spark, data_dir), runs, landing_dir)
    landed = Landing(spark, landing_dir).documents(runs)
    return landed.select(*requests.columns, "response_id", "document")


LAND_FEEDS_SQL = rf"""
SELECT * EXCLUDE body,
    replace(replace(replace(translate(body, chr(10) || chr(13), '  '),
        chr(133), '\' || 'u0085'), chr(8232), '\' || 'u2028'), chr(8233), '\' || 'u2029')
    AS document
FROM {sql.LANDED}
"""


def landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each non-blank raw response body, then classify it and check it against its metadata."""
    bodies = read_accepted_responses(spark, data_dir).select("response_id", "document")
    landing_dir = new_scratch_path(spark, "landing")
    write_json_lines(bodies.filter(F.col("document").rlike(r"[^ \t\r\n]")), landing_dir)
    landed = read_json_lines(spark, landing_dir, bodies.schema)
    return documents.describe_documents(landed, "response_id")


LANDING_SCAN_SQL = rf"""
WITH described AS (
    SELECT response_id,
        CASE WHEN json_type(document, '$.metadata.generated') LIKE '%BIGINT'
            THEN {sql.utc_text("(document ->> '$.metadata.generated')::BIGINT")} END AS generated,
        CASE WHEN json_type(document, '$.metadata.api') = 'VARCHAR'
            THEN document ->> '$.metadata.api' END AS api,
        CASE WHEN json_type(document, '$.metadata.count') LIKE '%BIGINT'
            THEN try_cast(document ->> '$.metadata.count' AS INT) END AS declared_count,
        coalesce(json_array_length(document, '$.features'), 0)::INT AS feature_count
    FROM {sql.DOCUMENTS} JOIN {sql.VALID_DOCUMENTS} USING (response_id))
SELECT response_id,
    CASE WHEN NOT json_valid(body) THEN 'not_json'
        WHEN feature_count IS NULL THEN 'unsound' ELSE 'sound' END AS state,
    generated, api, declared_count, feature_count, declared_count = feature_count AS count_matches
FROM feed_responses LEFT JOIN described USING (response_id)
WHERE status = 200 AND regexp_matches(body, '[^ \t\r\n]')
"""


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid features from all documents, quarantine the rest and return each one's outcome."""
    requests = FEED_REQUESTS.read(spark, data_dir)
    root = new_scratch_path(spark, "lake")
    runs = list_runs(requests)
    landing_dir = f"{root}/landing"
    land_runs(requests, archive(spark, data_dir), runs, landing_dir)
    output_dirs = (f"{root}/events", f"{root}/quarantine")
    events, invalid_records = load_with_quarantine(
        spark, runs, landing_dir, *output_dirs
    )
    lineage_cols = ["request_id", "position", "id"]
    value_cols = ["mag", "time", "geometry.depth"]
    loaded = events.select(*lineage_cols, F.lit("loaded").alias("outcome"), *value_cols)
    quarantined = invalid_records.select(
        *lineage_cols, F.col("reason").alias("outcome")
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


QUARANTINE_LOAD_SQL = f"""
SELECT request_id, position, id, outcome,
    CASE WHEN outcome = 'loaded' THEN properties.mag::FLOAT END AS mag,
    CASE WHEN outcome = 'loaded' THEN {sql.utc_text("properties.time")} END AS time,
    CASE WHEN outcome = 'loaded' THEN geometry.coordinates[3]::FLOAT END AS depth
FROM {sql.LANDED} JOIN {sql.FEATURES} USING (response_id)
UNION ALL BY NAME
SELECT request_id, -1 AS position, 'bad_document' AS outcome
FROM {sql.LANDED} JOIN {sql.DOCUMENTS} USING (request_id, response_id) WHERE NOT well_shaped
"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's property keys and JSON types, marking which keys are in the schema."""
    return documents.profile_property_types(read_accepted_responses(spark, data_dir))


FEED_SCHEMA_DRIFT_SQL = f"""
WITH seen AS (
    SELECT response_id, unnest(json_keys(feature, '$.properties')) AS property,
        unnest(json_type(feature, '$.properties.*')) AS kind
    FROM {sql.FEATURES} WHERE outcome <> 'no_properties')
SELECT property,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS features, count(DISTINCT response_id) AS responses,
    min({sql.utc("fetched_at")}) AS first_seen, max({sql.utc("fetched_at")}) AS last_seen,
    property IN {tuple(PROPERTIES)} AS known
FROM seen JOIN feed_responses USING (response_id) GROUP BY ALL
"""


def feature_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id and position of each feature in valid responses, to trace rows to documents."""
    parsed = documents.parse_documents(
        read_accepted_responses(spark, data_dir), known_json=False
    )
    features = documents.explode_all_features(
        documents.sound_documents(parsed), "response_id"
    )
    return features.select("response_id", "position", "id")


FEATURE_UNNEST_SQL = f"""
SELECT response_id, position, id FROM {sql.FEATURES} JOIN {sql.VALID_DOCUMENTS} USING (response_id)
"""


def event_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten received features into typed event columns, quarantining the invalid ones."""
    flattened = flatten_deliveries(
        FEED_FEATURES.read(spark, data_dir), new_scratch_path(spark, "broken")
    )
    return flatten_geometry(flattened.events)


EVENT_FLATTEN_SQL = f"SELECT receipt_id, {sql.FLATTENED_COLUMNS} FROM feed_features WHERE {sql.IS_COMPLETE_FEATURE}"


def geometry_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named coordinates from features with a complete point, with or without properties."""
    features = FEED_FEATURES.read(spark, data_dir)
    points = features.filter(F.array_size("geometry.coordinates") >= len(COORDINATES))
    return flatten_geometry(
        points.select("receipt_id", "id", coordinates_to_struct().alias("geometry"))
    )


GEOMETRY_STRUCT_SQL = f"""
SELECT receipt_id, id, {sql.POINT_COLUMNS} FROM feed_features WHERE len(geometry.coordinates) >= 3
"""


def epoch_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the origin and revision times of each received feature as UTC strings."""
    time_cols = [
        utc_text(f"properties.{name}").alias(name) for name in ("time", "updated")
    ]
    return FEED_FEATURES.read(spark, data_dir).select("receipt_id", "id", *time_cols)


EPOCH_TO_UTC_SQL = f"""
SELECT receipt_id, id, {sql.utc_text("properties.time")} AS time,
    {sql.utc_text("properties.updated")} AS updated
FROM feed_features
"""
