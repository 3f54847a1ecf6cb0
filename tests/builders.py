"""Test data builders. All events, places and addresses are synthetic."""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quakelake.operators.flatten import with_area
from quakelake.sources.inputs import INPUT_TABLES, QUAKE_HISTORY, InputTable

START = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)
START_MS = int(START.timestamp()) * 1000
HOUR, DAY = 3_600, 86_400


def timestamp_at(seconds: float = 0) -> dt.datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + dt.timedelta(seconds=seconds)


def text(seconds: float = 0) -> str:
    """Format the timestamp `seconds` after `START` as a UTC string."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def make_event(code, *, at=0, lat=10.0, lon=20.0, depth=5.0, **overrides) -> dict:
    """Build a flattened event that occurred `at` seconds after `START`."""
    defaults = {
        "net": "aa",
        "code": str(code),
        "place": "3 km N of Alpha, XX",
        "mag": 2.0,
        "type": "earthquake",
        "time": text(at),
        "updated": text(at + 60),
        "geometry": {"longitude": lon, "latitude": lat, "depth": depth},
        "insert_dt": timestamp_at(40 * DAY),
        "run_date": dt.date(2024, 8, 11),
    }
    return defaults | overrides


def make_clustered_events(num_events: int) -> list[dict]:
    """Build 100 days of flattened events, clustered so each falls in many aftershock windows."""
    rng = random.Random(6)
    return [
        make_event(
            code,
            at=rng.randrange(100 * 24) * HOUR,
            lat=rng.gauss(10, 0.5),
            lon=rng.gauss(20, 0.5),
            mag=round(4 + rng.expovariate(2.3), 1),
        )
        for code in range(num_events)
    ]


def feature(code, *, coordinates=(20.0, 10.0, 5.0), **properties) -> dict:
    """Build a GeoJSON feature."""
    defaults = {
        "net": "aa",
        "code": str(code),
        "place": "3 km N of Alpha, XX",
        "mag": 2.0,
        "type": "earthquake",
        "time": START_MS,
        "updated": START_MS + 60_000,
    }
    return {
        "type": "Feature",
        "id": f"aa{code}",
        "properties": defaults | properties,
        "geometry": {"type": "Point", "coordinates": coordinates},
    }


def make_delivery(receipt_id: int, code, *, received: float = 0, **overrides) -> dict:
    """Build a polled feature delivered `received` seconds after `START`."""
    return feature(code, **overrides) | {
        "receipt_id": receipt_id,
        "received_at": timestamp_at(received),
    }


def document(*features, **members) -> str:
    """Serialize features as a GeoJSON feed document."""
    return json.dumps({"type": "FeatureCollection", "features": features} | members)


def make_request(
    request_id: int, run_date: dt.date, feed: str = "all_day", url: str = ""
) -> dict:
    """Build a feed request for the given run date."""
    url = url or f"https://feeds.example/{request_id}"
    return {"request_id": request_id, "feed": feed, "run_date": run_date, "url": url}


def response(response_id: int, request_id: int, body, status=200, at=None) -> dict:
    """Build a recorded response. Fetch times follow response ID order unless `at` is given."""
    return {
        "response_id": response_id,
        "request_id": request_id,
        "fetched_at": timestamp_at(response_id if at is None else at),
        "status": status,
        "body": body,
    }


def to_arrow_table(table: InputTable, rows) -> pa.Table:
    """Convert rows to Arrow using the input table's schema, dropping fields not in the schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_input_df(spark: SparkSession, table: InputTable, rows) -> DataFrame:
    """Create a DataFrame from rows using the input table's schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def make_events_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of flattened events with the area column added."""
    return with_area(make_input_df(spark, QUAKE_HISTORY, rows))


def write_tables(folder: Path, **rows) -> str:
    """Write rows, keyed by table name, to `folder`. Omitted input tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, rows.get(table.name, [])), table.path(str(folder))
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns) -> list:
    """Collect rows as sorted tuples, nulls first, or as scalars if one column is requested."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(folder) -> set[Path]:
    """Recursively list Spark's Parquet and JSON part files. Names are unique across writes."""
    return set(Path(folder).rglob("part-*"))


def count_stored_rows(folder) -> int:
    """Count the rows in all Parquet part files under `folder`."""
    return sum(pq.read_metadata(path).num_rows for path in list_data_files(folder))


def km(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    """Return the great-circle distance between two points in kilometres."""
    phi_a, phi_b, delta_lon = map(math.radians, (lat_a, lat_b, lon_b - lon_a))
    haversine = (
        math.sin((phi_b - phi_a) / 2) ** 2
        + math.cos(phi_a) * math.cos(phi_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(haversine)))
