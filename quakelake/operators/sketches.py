"""Approximate queries on the warehouse table using compact, mergeable sketches."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.functions import places
from quakelake.functions.times import extract_month
from quakelake.operators.quality import load_date
from quakelake.schema import EVENT_KEY

# HyperLogLog with 2 ** 15 registers: at most 32 kB, and a standard error of 0.6%.
_HLL_PRECISION = 15

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Counters per frequent-items sketch. Keeps the error below 0.05% of the row count.
_MAX_COUNTERS = 5_000

# Per-partition sketches are first merged into this many groups, so that no single task has to
# merge them all.
_MERGE_GROUPS = 256

# A Bloom filter with 16 bits per revision and 6 hashes has a false positive rate of about 0.4%.
_REVISIONS_PER_WORD = 4
_BLOOM_NUM_HASHES = 6

_REVISION_KEY = (*EVENT_KEY, "updated")


def build_event_sketches(history: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of event keys per network and load date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*EVENT_KEY), _HLL_PRECISION)
    return history.groupBy("net", load_date()).agg(
        F.count("*").alias("n"), sketch.alias("sketch")
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct event counts per network and load month, per network and overall."""

    def merge_sketches(df: DataFrame, level: str, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.lit(level).alias("level"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            F.hll_union_agg("sketch", allowDifferentLgConfigK=True).alias("sketch"),
        )

    load_month = extract_month(F.col("load_date").cast("string")).alias("load_month")
    by_month = merge_sketches(sketches, "net_month", "net", load_month)
    by_network = merge_sketches(by_month, "net", "net")
    all_levels = by_month
    for rollup in (by_network, merge_sketches(by_network, "all")):
        all_levels = all_levels.unionByName(rollup, allowMissingColumns=True)
    estimate = F.hll_sketch_estimate("sketch").alias("events")
    return all_levels.select("level", "net", "load_month", "n", estimate)


def region_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of magnitude and depth per region."""
    unpivoted = events.select(
        places.region().alias("region"), "mag", "geometry.depth"
    ).unpivot("region", ["mag", "depth"], "measure", "value")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivoted.filter(F.col("value").isNotNull())
        .groupBy("region", "measure")
        .agg(
            F.count("*").alias("n"),
            *[estimates[i].alias(q) for i, q in enumerate(quantiles)],
        )
    )


def frequent_areas(events: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the areas that account for at least `min_share` of the rows with a non-null `area`.

    Estimated counts are accurate to within 0.05% of those rows.
    """
    partial_sketches = (
        events.filter(F.col("area").isNotNull())
        .select("area", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(area, {_MAX_COUNTERS})").alias("sketch"),
        )
    )
    # Combining zero sketches raises an error. Grouping by a constant returns no rows instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_COUNTERS})").alias("sketch"),
    )
    counters = F.expr(f"approx_top_k_estimate(sketch, {_MAX_COUNTERS})")
    estimates = merged.select(F.inline(counters).alias("area", "estimate"), "total")
    return estimates.filter(F.col("estimate") >= F.col("total") * min_share)


def build_revision_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the table's revisions as a DataFrame of 64-bit words.

    All bits for a revision fall in one word, so the filter is built with an aggregation and probed
    with a join. It scales with the table and never has to fit on one machine.
    """
    hashes = history.select(_revision_hash().alias("hash"))
    num_revisions = hashes.agg(F.hll_sketch_estimate(F.hll_sketch_agg("hash"))).first()[
        0
    ]
    num_words = F.lit(num_revisions // _REVISIONS_PER_WORD + 1).cast("long")
    return hashes.groupBy(F.pmod("hash", num_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask(F.col("hash"))).alias("bits"), num_words.alias("words")
    )


def probe_revision_bloom_filter(batch: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag each revision in a batch with `maybe_loaded`. False means it is definitely new."""
    (num_words,) = bloom_filter.select("words").first() or (1,)
    mask = _bloom_bit_mask(_revision_hash())
    all_bits_set = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return (
        batch.groupBy(*_REVISION_KEY)
        .agg(F.count("*").alias("n"))
        .withColumn("word", F.pmod(_revision_hash(), F.lit(num_words)))
        .join(bloom_filter, "word", "left")
        .select(*_REVISION_KEY, "n", all_bits_set.alias("maybe_loaded"))
    )


def _revision_hash() -> Column:
    return F.xxhash64(*_REVISION_KEY)


def _bloom_bit_mask(revision_hash: Column) -> Column:
    """Return a 64-bit mask with up to `_BLOOM_NUM_HASHES` bits set.

    Each bit position comes from a six-bit slice of a secondary hash.
    """
    secondary_hash = F.xxhash64(revision_hash)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(secondary_hash, 6 * i).bitwiseAND(63)
        for i in range(_BLOOM_NUM_HASHES)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
