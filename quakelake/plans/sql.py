"""DuckDB SQL fragments shared by the plans' reference queries.

The queries define each plan's expected output as simply as possible, even if that means comparing
all pairs of rows. They read views named after the input tables and are meant for small datasets.
"""

from quakelake.schema import (
    COORDINATES,
    EPOCH_TIME,
    INTEGER,
    DECIMAL_NUMBER,
    PROPERTIES,
    TEXT,
)

SEPARATORS = r"\x1c-\x1f"


def strip(expr: str, also: str = "") -> str:
    """Build SQL to trim Unicode whitespace and any characters in `also` from both ends."""
    char_class = rf"[\t-\r\x85\pZ{also}]"
    return f"regexp_replace({expr}, '^{char_class}+|{char_class}+$', '', 'g')"


def area(place: str = "place") -> str:
    """Build SQL to extract the text between the first and second `of`."""
    return f"string_split({place}, 'of')[2]"


def suffix(place: str = "place", also: str = "") -> str:
    """Build SQL to extract the trimmed text after the last comma, or null if there is no comma."""
    last_part = f"string_split({place}, ',')[-1]"
    return f"CASE WHEN contains({place}, ',') THEN {strip(last_part, also)} END"


def utc(instant: str) -> str:
    """Build SQL to convert an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({instant}))"


def utc_text(epoch_ms: str) -> str:
    """Build SQL to format epoch milliseconds as a UTC timestamp string."""
    return f"strftime(make_timestamp({epoch_ms} * 1000), '%Y-%m-%d %H:%M:%S')"


def entries(expr: str) -> str:
    """Build SQL to split a comma-delimited string into its distinct non-empty values."""
    return f"list_distinct([e FOR e IN string_split(coalesce({expr}, ''), ',') IF e <> ''])"


def km(a: str, b: str) -> str:
    """Build SQL for the haversine distance in km between two rows with `lat` and `lon` columns."""
    return f"""(2 * 6371 * asin(least(1, sqrt(sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * sin(radians({b}.lon - {a}.lon) / 2) ^ 2))))"""


def _flat_property(name: str) -> str:
    expr = f"properties.{name}"
    conversions = {DECIMAL_NUMBER: f"{expr}::FLOAT", EPOCH_TIME: utc_text(expr)}
    return f'{conversions.get(PROPERTIES[name], expr)} AS "{name}"'


def _is_number(path: str, sql_type: str) -> str:
    json_type = f"coalesce(json_type(feature, '{path}'), 'NULL')"
    value = f"(feature ->> '{path}')"
    if sql_type == "DOUBLE":
        is_valid = (
            rf"regexp_full_match({value}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
        )
    else:
        is_valid = f"{json_type} IN ('BIGINT', 'UBIGINT') AND try_cast({value} AS {sql_type}) IS NOT NULL"
    return f"({json_type} = 'NULL' OR {is_valid})"


# Event columns with flattened geometry, as column names and as expressions over a feature.
EVENT_COLUMNS = ", ".join(f'"{name}"' for name in (*PROPERTIES, *COORDINATES))
POINT_COLUMNS = ", ".join(
    f"geometry.coordinates[{i}]::FLOAT AS {c}" for i, c in enumerate(COORDINATES, 1)
)
FLATTENED_COLUMNS = ", ".join([*map(_flat_property, PROPERTIES), POINT_COLUMNS])
IS_COMPLETE_FEATURE = "properties IS NOT NULL AND len(geometry.coordinates) >= 3"

# History rows with common derived columns, and the latest such row for each event.
ROWS = f"""(
    SELECT *, geometry.*, {area()} AS area, coalesce({suffix()}, 'Unknown') AS region,
        time[:10]::DATE AS day, epoch(time::TIMESTAMP)::BIGINT AS t,
        geometry.latitude::DOUBLE AS lat, geometry.longitude::DOUBLE AS lon,
        {utc("insert_dt")} AS loaded_at
    FROM quake_history)"""
EVENTS = f"""(
    FROM {ROWS} QUALIFY row_number() OVER (
        PARTITION BY net, code ORDER BY updated DESC NULLS LAST, insert_dt DESC) = 1)"""
LOCATED = f"(FROM {EVENTS} WHERE abs(lat) <= 90 AND abs(lon) <= 180)"

BATCH = f"""(
    SELECT *, geometry.*, {area()} AS area, run_date + INTERVAL 6 HOUR AS loaded_at
    FROM quake_batch)"""

# The condition for landing a response, and the latest valid response for each request.
IS_VALID_RESPONSE = "coalesce(status = 200 AND json_valid(body), false)"
LANDED = f"""(
    SELECT request_id, feed, run_date, url, response_id, body
    FROM feed_requests JOIN feed_responses USING (request_id) WHERE {IS_VALID_RESPONSE}
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1)"""

_SQL_TYPES = {
    TEXT: "VARCHAR",
    INTEGER: "INTEGER",
    DECIMAL_NUMBER: "DOUBLE",
    EPOCH_TIME: "BIGINT",
}
_PROPERTY_TYPES = {
    name: _SQL_TYPES[prop_type] for name, prop_type in PROPERTIES.items()
}
_COORDINATE_PATHS = [
    f"$.geometry.coordinates[{index}]" for index in range(len(COORDINATES))
]
_HAS_VALID_NUMBERS = " AND ".join(
    [
        _is_number(f"$.properties.{n}", t)
        for n, t in _PROPERTY_TYPES.items()
        if t != "VARCHAR"
    ]
    + [_is_number(path, "DOUBLE") for path in _COORDINATE_PATHS]
)
_PROPERTIES = ", ".join(
    f"'{n}': try_cast(feature ->> '$.properties.{n}' AS {t})"
    for n, t in _PROPERTY_TYPES.items()
)
_COORDINATES = ", ".join(
    f"try_cast(feature ->> '{path}' AS DOUBLE)" for path in _COORDINATE_PATHS
)

# Parsed valid responses, their features with a validation `outcome`, and the documents that pass.
DOCUMENTS = f"""(
    SELECT *, json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.features'), 'ARRAY') = 'ARRAY' AS well_shaped
    FROM (SELECT *, CASE WHEN {IS_VALID_RESPONSE} THEN body::JSON END AS document FROM feed_responses)
    WHERE document IS NOT NULL)"""
FEATURES = f"""(
    SELECT response_id, position, feature, feature ->> '$.id' AS id,
        {{{_PROPERTIES}}} AS properties, {{'coordinates': [{_COORDINATES}]}} AS geometry,
        CASE WHEN json_type(feature, '$.properties') IS DISTINCT FROM 'OBJECT' THEN 'no_properties'
            WHEN json_type(feature, '$.geometry') IS DISTINCT FROM 'OBJECT' THEN 'no_geometry'
            WHEN coalesce(json_array_length(feature, '$.geometry.coordinates'), 0) < 3
                THEN 'few_coordinates'
            WHEN {_HAS_VALID_NUMBERS} THEN 'loaded' ELSE 'bad_number' END AS outcome
    FROM (
        SELECT response_id, unnest(listed) AS feature, unnest(range(len(listed)))::INT AS position
        FROM (SELECT *, document -> '$.features[*]' AS listed
            FROM {DOCUMENTS} WHERE well_shaped)))"""
VALID_DOCUMENTS = f"""(
    SELECT response_id FROM {DOCUMENTS} WHERE well_shaped
    EXCEPT SELECT response_id FROM {FEATURES} WHERE outcome <> 'loaded')"""

# Features from valid landed documents, in nested form and flattened into warehouse rows.
LANDED_FEATURES = f"""(
    FROM {LANDED} JOIN {VALID_DOCUMENTS} USING (response_id) JOIN {FEATURES} USING (response_id))"""
LANDED_ROWS = f"""(
    SELECT feed, run_date, url AS feed_url, {FLATTENED_COLUMNS}, {area("properties.place")} AS area,
        run_date + INTERVAL 6 HOUR AS loaded_at
    FROM {LANDED_FEATURES})"""

WAREHOUSE_COLUMNS = f"{EVENT_COLUMNS}, area, loaded_at AS insert_dt"
