"""Flatten nested features into event rows and add the columns derived during loading."""

import datetime as dt
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.feed_json import structure_error
from quakelake.functions.times import make_utc_timestamp, utc_text
from quakelake.schema import COORDINATES, EPOCH_TIME, DECIMAL_NUMBER, PROPERTIES

# A fixed timestamp, a UTC time of day on each row's `run_date`, or None for the current time.
LoadTime = dt.datetime | dt.time | None


def flatten(
    features: DataFrame, *keep: Column | str, strict: bool = False
) -> DataFrame:
    """Flatten `properties` and `geometry` into the 27 event columns, passing through `keep`.

    Invalid rows are dropped (see `get_invalid_features`). With `strict`, they fail the query.
    """
    is_valid = _invalid_reason().isNull()
    if strict:
        failure = F.raise_error(F.concat(F.lit("Broken feature: "), _invalid_reason()))
        is_valid = F.when(is_valid, True).otherwise(failure)
    return features.filter(is_valid).select(*keep, *_event_columns())


def get_invalid_features(features: DataFrame) -> DataFrame:
    """Return the rows that `flatten` drops, each with its rejection `reason`."""
    return features.withColumn("reason", _invalid_reason()).filter(
        F.col("reason").isNotNull()
    )


def coordinates_to_struct(coordinates: str = "geometry.coordinates") -> Column:
    """Convert a coordinate array to a struct of longitude, latitude and depth as floats."""
    fields = [
        _to_float(F.get(coordinates, i)).alias(name)
        for i, name in enumerate(COORDINATES)
    ]
    return F.struct(*fields)


def with_area(events: DataFrame, rule: Callable[[], Column] = places.area) -> DataFrame:
    """Add an `area` column using one of the rules in `functions.places`."""
    return events.withColumn("area", rule())


def load_timestamp(load_time: LoadTime) -> Column:
    """Return the `insert_dt` expression for a load. Naive datetimes are treated as UTC."""
    if isinstance(load_time, dt.time):
        return make_utc_timestamp("run_date", load_time)
    if load_time is None:
        return F.current_timestamp()
    return F.lit(load_time if load_time.tzinfo else load_time.replace(tzinfo=dt.UTC))


def with_load_time(events: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Add the load timestamp as `insert_dt`."""
    return events.withColumn("insert_dt", load_timestamp(load_time))


def flatten_geometry(events: DataFrame) -> DataFrame:
    """Expand the `geometry` struct into three columns, for tools that do not support structs."""
    return events.select(
        *["geometry.*" if name == "geometry" else name for name in events.columns]
    )


def _invalid_reason() -> Column:
    return structure_error(F.col("properties"), F.col("geometry"))


@cache
def _event_columns() -> tuple[Column, ...]:
    """Build the event column expressions. Cached because each Column operation is a JVM call."""
    properties = [_flat_property(name).alias(name) for name in PROPERTIES]
    return (*properties, coordinates_to_struct().alias("geometry"))


def _flat_property(name: str) -> Column:
    value = F.col(f"properties.{name}")
    if PROPERTIES[name] is DECIMAL_NUMBER:
        return _to_float(value)
    return utc_text(value) if PROPERTIES[name] is EPOCH_TIME else value


def _to_float(number: Column) -> Column:
    """Cast to double, then to the nearest float. The input may still be raw document text."""
    return number.try_cast("double").cast("float")
