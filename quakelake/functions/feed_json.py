"""Strict parsing of feed documents using Spark's JSON functions and explicit schemas.

A feature is *invalid* if it lacks a properties object, a geometry object or three coordinates, or
if one of its numeric fields has the wrong type. A document is *valid* if it is a JSON object whose
`features` is either absent or an array with no invalid features.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from quakelake.schema import COORDINATES, DECIMAL_NUMBER, PROPERTIES, build_struct

NOT_JSON = "not_json"
BAD_DOCUMENT = "bad_document"
NO_PROPERTIES = "no_properties"
NO_GEOMETRY = "no_geometry"
TOO_FEW_COORDINATES = "few_coordinates"
BAD_NUMBER = "bad_number"

# Set by the parser when a value does not match its declared type; that value is parsed as null.
_CORRUPT_RECORD_COLUMN = "_mistyped"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The feed sometimes quotes measures, so they are read as strings and validated with this regex.
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_MEASURE_FIELDS = [name for name, kind in PROPERTIES.items() if kind is DECIMAL_NUMBER]
_FEED_TYPES = {name: kind.feed for name, kind in PROPERTIES.items()}
_FEATURE_SCHEMA = build_struct(
    id=StringType(),
    properties=build_struct(
        **_FEED_TYPES | dict.fromkeys(_MEASURE_FIELDS, StringType())
    ),
    geometry=build_struct(coordinates=ArrayType(StringType())),
)

# Raw line feeds are only whitespace in valid JSON; Unicode line separators only occur in strings.
_LINE_BREAK_REPLACEMENTS = {
    "\n": " ",
    "\r": " ",
    "\u0085": r"\u0085",
    "\u2028": r"\u2028",
    "\u2029": r"\u2029",
}


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value; false for null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a trailing sentinel, and is valid only if the second element is that sentinel.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def single_line(document: Column) -> Column:
    """Return the same JSON value on a single line, preserving all other formatting."""
    normalised = document
    for line_break, replacement in _LINE_BREAK_REPLACEMENTS.items():
        normalised = F.replace(normalised, F.lit(line_break), F.lit(replacement))
    return F.when(
        reduce(or_, map(document.contains, _LINE_BREAK_REPLACEMENTS)), normalised
    ).otherwise(document)


def structure_error(properties: Column, geometry: Column) -> Column:
    """Return the error code for a feature's first missing part, or null if it can be flattened."""
    coordinate_count = F.coalesce(F.array_size(geometry["coordinates"]), F.lit(0))
    return (
        F.when(properties.isNull(), NO_PROPERTIES)
        .when(geometry.isNull(), NO_GEOMETRY)
        .when(coordinate_count < len(COORDINATES), TOO_FEW_COORDINATES)
    )


def parse_features(document: Column) -> Column:
    """Parse a well-formed JSON document into an array of `(feature, fault, raw)` structs.

    `fault` and the JSON text `raw` are null unless the feature is invalid. A document that is not
    an object with an array of features yields one entry with the fault `bad_document`. Valid
    documents are parsed in a single pass; only the others fall back to per-feature parsing.
    """

    def build_entries(parsed: Column) -> Column:
        features = parsed["features"]
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & F.forall(
            features, lambda f: _feature_error(f).isNull()
        )
        return F.when(
            is_valid, F.transform(features, lambda f: _build_entry(f))
        ).otherwise(_parse_features_individually(document))

    return _let(
        _parse_json(document, build_struct(features=ArrayType(_FEATURE_SCHEMA))),
        build_entries,
    )


def feature_variants(document: Column) -> Column:
    """Return a document's `features` array as variants, or null if there is no such array."""
    return _parse_json(document, build_struct(features=ArrayType(VariantType())))[
        "features"
    ]


def metadata_variant(document: Column) -> Column:
    """Return a document's metadata as a variant, or null if it is missing."""
    return _parse_json(document, build_struct(metadata=VariantType()))["metadata"]


def typed_field(variant: Column, name: str, sql_type: str) -> Column:
    """Extract a string or integer field from a variant object; null if its JSON type differs."""
    field = F.try_variant_get(variant, f"$.{name}", "variant")
    expected_type = "STRING" if sql_type == "string" else "BIGINT"
    return F.when(F.schema_of_variant(field) == expected_type, field.try_cast(sql_type))


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), "<", 1
    )
    return (
        F.when(spark_type == "VOID", "null")
        .when(
            spark_type.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .otherwise("number")
    )


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not recompute it."""
    return F.explode(F.array(value))


def _parse_json(text: Column, schema: StructType) -> Column:
    return F.from_json(
        text,
        build_struct(schema, **{_CORRUPT_RECORD_COLUMN: StringType()}),
        _STRICT_JSON_OPTIONS,
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _build_entry(
    feature: Column | None, error: Column | str | None = None, raw: Column | None = None
) -> Column:
    return F.struct(
        F.lit(feature).cast(_FEATURE_SCHEMA).alias("feature"),
        F.lit(error).cast("string").alias("fault"),
        F.lit(raw).cast("string").alias("raw"),
    )


def _feature_error(feature: Column) -> Column:
    properties = feature["properties"]
    geometry = feature["geometry"]
    numbers = [properties[name] for name in _MEASURE_FIELDS]
    numbers += [
        F.get(geometry["coordinates"], index) for index in range(len(COORDINATES))
    ]
    is_malformed = reduce(or_, [~number.rlike(_JSON_NUMBER) for number in numbers])
    return F.coalesce(
        structure_error(properties, geometry), F.when(is_malformed, BAD_NUMBER)
    )


def _parse_features_individually(document: Column) -> Column:
    """Parse each feature separately, so an invalid feature does not affect the others."""

    def parse_entry(text: Column) -> Column:
        def validate_feature(feature: Column) -> Column:
            error = F.coalesce(
                _feature_error(feature),
                F.when(feature[_CORRUPT_RECORD_COLUMN].isNotNull(), BAD_NUMBER),
            )
            return _build_entry(
                feature.dropFields(_CORRUPT_RECORD_COLUMN),
                error,
                F.when(error.isNotNull(), text),
            )

        return _let(_parse_json(text, _FEATURE_SCHEMA), validate_feature)

    def restore_json(text: Column, variant: Column) -> Column:
        # Parsing as a string preserves number formatting, but unquotes strings and drops nulls.
        return F.when(json_type(variant) == "string", F.to_json(variant)).otherwise(
            F.coalesce(text, F.lit("null"))
        )

    def build_entries(parsed: Column) -> Column:
        variants = F.coalesce(feature_variants(document), F.array())
        raw_features = F.zip_with(parsed["features"], variants, restore_json)
        return (
            F.when(
                parsed["features"].isNotNull(), F.transform(raw_features, parse_entry)
            )
            .when(
                ~F.array_contains(F.json_object_keys(document), "features"), F.array()
            )
            .otherwise(F.array(_build_entry(None, BAD_DOCUMENT, document)))
        )

    return _let(
        _parse_json(document, build_struct(features=ArrayType(StringType()))),
        build_entries,
    )
