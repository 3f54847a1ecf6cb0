"""Parse feed documents into features. The input has one JSON string per row in `document`."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import feed_json
from quakelake.functions.feed_json import BAD_DOCUMENT, NOT_JSON, with_pushdown_barrier
from quakelake.functions.times import utc_text
from quakelake.schema import PROPERTIES


def parse_documents(documents: DataFrame, *, known_json: bool = True) -> DataFrame:
    """Add each document's parsed feature `entries` and rejection `reason` (null if valid).

    The landing step only accepts valid JSON. For unvalidated input, pass `known_json=False`: at the
    cost of an extra pass, malformed JSON gets the reason `not_json` and null entries.
    """
    entries = (
        _feature_entries()
        if known_json
        else F.when(feed_json.is_json(F.col("document")), _feature_entries())
    )
    first_error = F.get(F.array_compact("entries.fault"), 0)
    reason = F.when(F.col("entries").isNull(), NOT_JSON).otherwise(first_error)
    return documents.withColumn("entries", with_pushdown_barrier(entries)).withColumn(
        "reason", reason
    )


def sound_documents(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents that pass validation and can be loaded."""
    return parsed.filter(F.col("reason").isNull())


def explode_valid_features(
    parsed: DataFrame, *keep: str, keep_empty: bool = False
) -> DataFrame:
    """Explode valid documents to one row per feature: `keep`, `id`, `properties` and `geometry`.

    With `keep_empty`, a document without features yields one row with the last three columns null.
    """
    explode = F.explode_outer if keep_empty else F.explode
    features = sound_documents(parsed).select(
        *keep, explode("entries.feature").alias("feature")
    )
    return features.select(*keep, "feature.*")


def explode_all_features(parsed: DataFrame, *keep: str) -> DataFrame:
    """Explode all documents to one row per feature, with its `position`, `reason` and `raw` text.

    `reason` and `raw` are only set for invalid features. A document that lacks the expected
    feature array yields one row at position -1.
    """
    entries = parsed.select(*keep, F.posexplode("entries").alias("index", "entry"))
    reason = F.col("entry.fault")
    position = F.when(reason == BAD_DOCUMENT, -1).otherwise(F.col("index"))
    return entries.select(
        *keep,
        position.alias("position"),
        "entry.feature.*",
        reason.alias("reason"),
        "entry.raw",
    )


def describe_documents(documents: DataFrame, *keep: str) -> DataFrame:
    """Report each document's validation `state` and check the metadata of valid documents.

    The state is `sound`, `unsound` or `not_json`. Missing or wrongly typed metadata is read as
    null. `count_matches` indicates whether the declared feature count equals the actual count.
    """
    state = (
        F.when(F.col("reason").isNull(), "sound")
        .when(F.col("reason") == NOT_JSON, NOT_JSON)
        .otherwise("unsound")
    )
    is_valid = F.col("state") == "sound"
    metadata = F.when(is_valid, feed_json.metadata_variant(F.col("document")))
    parsed = (
        parse_documents(documents, known_json=False)
        .select(
            *keep, "document", state.alias("state"), F.size("entries").alias("entries")
        )
        .withColumn("metadata", with_pushdown_barrier(metadata))
    )
    summary = parsed.select(
        *keep,
        "state",
        utc_text(feed_json.typed_field(parsed.metadata, "generated", "bigint")).alias(
            "generated"
        ),
        feed_json.typed_field(parsed.metadata, "api", "string").alias("api"),
        feed_json.typed_field(parsed.metadata, "count", "int").alias("declared_count"),
        F.when(is_valid, F.col("entries")).alias("feature_count"),
    )
    return summary.withColumn(
        "count_matches", F.col("declared_count") == F.col("feature_count")
    )


def profile_property_types(responses: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last seen times per property key and JSON type.

    `responses` must have `response_id`, `fetched_at` and `document`. Invalid documents are included.
    """
    document = F.col("document")
    features = F.when(feed_json.is_json(document), feed_json.feature_variants(document))
    properties = F.try_variant_get("feature", "$.properties", "map<string,variant>")
    response_cols = ["response_id", "fetched_at"]
    return (
        responses.select(*response_cols, F.explode(features).alias("feature"))
        .select(*response_cols, F.explode(properties).alias("property", "value"))
        .groupBy(
            *response_cols,
            "property",
            feed_json.json_type(F.col("value")).alias("json_type"),
        )
        .count()
        .groupBy("property", "json_type")
        .agg(
            F.sum("count").alias("features"),
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("known", F.col("property").isin(*PROPERTIES))
    )


@cache
def _feature_entries() -> Column:
    """Build the feature parsing expression. Cached because each Column operation is a JVM call."""
    return feed_json.parse_features(F.col("document"))
