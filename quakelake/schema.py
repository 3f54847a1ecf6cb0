"""Feed and event table schemas, all derived from a single property mapping."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class PropertyType(NamedTuple):
    """A property's data type in the feed and in the flattened table."""

    feed: DataType
    flat: DataType


TEXT = PropertyType(StringType(), StringType())
INTEGER = PropertyType(IntegerType(), IntegerType())
DECIMAL_NUMBER = PropertyType(DoubleType(), FloatType())
EPOCH_TIME = PropertyType(LongType(), StringType())

# The properties of a feed feature, in the column order of the flattened table.
PROPERTIES = {
    "place": TEXT,
    "mag": DECIMAL_NUMBER,
    "time": EPOCH_TIME,
    "updated": EPOCH_TIME,
    "tz": INTEGER,
    "url": TEXT,
    "detail": TEXT,
    "felt": INTEGER,
    "cdi": DECIMAL_NUMBER,
    "mmi": DECIMAL_NUMBER,
    "alert": TEXT,
    "status": TEXT,
    "tsunami": INTEGER,
    "sig": INTEGER,
    "net": TEXT,
    "code": TEXT,
    "ids": TEXT,
    "sources": TEXT,
    "types": TEXT,
    "nst": INTEGER,
    "dmin": DECIMAL_NUMBER,
    "rms": DECIMAL_NUMBER,
    "gap": DECIMAL_NUMBER,
    "magType": TEXT,
    "type": TEXT,
    "title": TEXT,
}

# The coordinates of a GeoJSON point, in array order.
COORDINATES = ("longitude", "latitude", "depth")

# An event is identified by its reporting network and its code within that network.
EVENT_KEY = ("net", "code")


def build_struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `schemas`, followed by `fields` as nullable fields."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


FEATURE_SCHEMA = build_struct(
    id=StringType(),
    type=StringType(),
    properties=build_struct(
        **{name: prop_type.feed for name, prop_type in PROPERTIES.items()}
    ),
    geometry=build_struct(type=StringType(), coordinates=ArrayType(DoubleType())),
)

EVENT_SCHEMA = build_struct(
    **{name: prop_type.flat for name, prop_type in PROPERTIES.items()},
    geometry=build_struct(**dict.fromkeys(COORDINATES, FloatType())),
)
SILVER_SCHEMA = build_struct(EVENT_SCHEMA, area=StringType())
WAREHOUSE_SCHEMA = build_struct(SILVER_SCHEMA, insert_dt=TimestampType())
