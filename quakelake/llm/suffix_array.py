"""Generalized suffix array construction on Spark with the DC3 difference-cover algorithm.

Positions are split into three residue classes modulo 3, and classes 1 and 2 form the sample
(Kärkkäinen, Sanders and Burkhardt, 2006; distributed as in Kulla and Sanders, 2007):

1. Sort the symbol triples at the sample positions and assign them lexicographic names.
2. If the names do not determine the order, recursively sort the reduced strings of names. The
   recursion ends with a direct sort once a triple of names covers the required depth.
3. Merge the class 0 suffixes with the sample. Any two suffixes can now be compared using at most
   two symbols and the rank of a sample suffix.

The input has a unique numeric id `string` and an array of 64-bit `symbols`. It is read several
times, so it should be materialized. Equal suffixes are spread across tasks to avoid skew.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm.workers import ship_package
from quakelake.scratch import materialize, materialize_measured

# End-of-string sentinel. It sorts first and must not appear in the input symbols.
END = -(2**63)

# Merge buckets per shuffle partition. More are used if they would exceed the target size below.
_BUCKETS_PER_PARTITION = 12
_BUCKET_SUFFIXES = 500_000
# Number of suffixes sampled per bucket to estimate the bucket boundaries.
_DRAWS_PER_BUCKET = 32


def suffix_ranks(strings: DataFrame, depth: int | None = None) -> DataFrame:
    """Return the suffix `ranks` of each non-empty `string` as unique, order-preserving numbers.

    If `depth` is set, only the first `depth` symbols are significant. Ties are broken arbitrarily.
    """
    ship_package(strings.sparkSession)
    return _compute_ranks(
        strings, depth or strings.agg(F.max(F.size("symbols"))).first()[0] or 1, level=0
    )


def adjacent_prefixes(strings: DataFrame, depth: int) -> DataFrame:
    """Compare the first `depth` symbols of each suffix with its two neighbours in sort order.

    `strings` must also have a `tags` array with one tag per position; tags do not affect the order.
    For each `string` and position, `shared_before` and `shared_after` hold the longest common
    prefix (LCP) lengths, and `alike_before` and `alike_after` whether the tags match. At a bucket
    boundary, the length defaults to its upper bound `depth` and the tags are treated as different.
    """
    ship_package(strings.sparkSession)
    schema = (
        "shared_before int, alike_before boolean, shared_after int, alike_after boolean"
    )
    tag = F.get("tags", F.col("position")).alias("tag")
    suffixes = _build_suffixes(strings, depth, 0, max(depth, 2), tag)
    return _collect_by_string(
        _merge_suffixes(suffixes, _count_symbols(strings), _compare_adjacent, schema)
    )


def _compute_ranks(strings: DataFrame, depth: int, level: int) -> DataFrame:
    if level > 0 and depth <= 3:
        ranked = _rank_by_prefix(strings, depth, level)
    else:
        suffixes = _build_suffixes(strings, depth, level, 2)
        ranked = _merge_suffixes(
            suffixes, _count_symbols(strings), _assign_ranks, "ranks long"
        )
    return materialize(_collect_by_string(ranked))


def _rank_by_prefix(strings: DataFrame, depth: int, level: int) -> DataFrame:
    """Rank suffixes by their first `depth` symbols, breaking ties by hash to avoid skew."""
    prefix = {f"symbol_{ahead}": _symbol_at(ahead) for ahead in range(depth)}
    suffixes = (
        _explode_positions(strings, level)
        .withColumns(prefix)
        .select("string", "position", *prefix)
    )
    ordered = suffixes.orderBy(*prefix, F.xxhash64("string", "position"))
    return ordered.select(
        "string", "position", F.monotonically_increasing_id().alias("ranks")
    )


def _sample_ranks(strings: DataFrame, depth: int, level: int) -> DataFrame:
    """Return the sample suffix `ranks` of each `string`: class 1, a separator, then class 2."""
    triple_cols = ["first", "second", "third"]
    triples = (
        _explode_positions(strings, level)
        .filter(F.col("class") != 0)
        .select(
            "string",
            "class",
            "position",
            *[_symbol_at(k).alias(c) for k, c in enumerate(triple_cols)],
        )
    )
    ordered = triples.groupBy(*triple_cols).count().orderBy(*triple_cols)
    names, metrics = materialize_measured(
        ordered.withColumn("name", F.monotonically_increasing_id()), most=F.max("count")
    )

    def collect_names(sample_class: int) -> Column:
        entry = F.when(F.col("class") == sample_class, F.struct("position", "name"))
        return F.sort_array(F.collect_list(entry))["name"]

    by_string = triples.join(names, triple_cols).repartition("string").groupBy("string")
    reduced = by_string.agg(
        F.concat(collect_names(1), F.array(F.lit(END)), collect_names(2)).alias(
            "symbols"
        )
    )
    reduced = materialize(reduced)
    if depth <= 3 or (metrics["most"] or 1) == 1:
        return reduced.withColumnRenamed("symbols", "ranks")
    return _compute_ranks(reduced, -(-depth // 3), level + 1)


def _build_suffixes(
    strings: DataFrame, depth: int, level: int, width: int, *passthrough_cols: Column
) -> DataFrame:
    """Return each suffix's first `width` symbols and the sample ranks at offsets 0, 1 and 2."""
    size = F.size("symbols")
    class_1_size = F.floor((size + 2 - F.pmod(1 - _class_offset(level), F.lit(3))) / 3)

    def rank_at(ahead: int) -> Column:
        position = F.col("position") + ahead
        position_class = (F.col("class") + ahead) % 3
        index = F.floor(position / 3) + F.when(
            position_class == 2, class_1_size + 1
        ).otherwise(0)
        sample_rank = F.when(
            (position_class != 0) & (position < size), F.get("ranks", index.cast("int"))
        )
        return F.coalesce(sample_rank, F.lit(END)).alias(f"rank_{ahead}")

    ranked = strings.join(_sample_ranks(strings, depth, level), "string", "left")
    prefix = F.array(*map(_symbol_at, range(width))).alias("prefix")
    return _explode_positions(ranked, level).select(
        "string",
        "position",
        "class",
        prefix,
        *map(rank_at, range(3)),
        *passthrough_cols,
    )


def _class_offset(level: int) -> Column:
    """Return the class of a string's first position, hashed to spread duplicates across classes."""
    return F.pmod(F.xxhash64(F.lit(level), "string"), F.lit(3)).cast("int")


def _explode_positions(strings: DataFrame, level: int) -> DataFrame:
    rows = strings.select("*", F.posexplode("symbols").alias("position", "symbol"))
    return rows.withColumn("class", (F.col("position") + _class_offset(level)) % 3)


def _symbol_at(ahead: int) -> Column:
    return F.coalesce(F.get("symbols", F.col("position") + ahead), F.lit(END))


def _count_symbols(strings: DataFrame) -> int:
    return strings.agg(F.sum(F.size("symbols"))).first()[0] or 0


def _collect_by_string(rows: DataFrame) -> DataFrame:
    """Collect each value column into an array per `string`, ordered by `position`."""
    value_cols = rows.drop("string", "position").columns
    collected = F.sort_array(F.collect_list(F.struct("position", *value_cols))).alias(
        "gathered"
    )
    by_string = rows.repartition("string").groupBy("string").agg(collected)
    return by_string.select("string", *[f"gathered.{name}" for name in value_cols])


def _merge_suffixes(
    suffixes: DataFrame,
    count: int,
    compute_columns: Callable[[int, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Range-partition suffixes into buckets, merge each bucket and apply `compute_columns` to it.

    Bucket boundaries are sampled from class 1, whose suffixes can be compared with every class.
    """
    spark = suffixes.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        _BUCKETS_PER_PARTITION * num_partitions, count // _BUCKET_SUFFIXES
    )
    sample_interval = max(1, count // (3 * num_buckets * _DRAWS_PER_BUCKET))
    salt = F.xxhash64("string", "position")
    keys = [F.col("prefix")[0], F.col("rank_0"), F.col("rank_1"), salt]
    sampled_keys = (
        suffixes.filter((F.col("class") == 1) & (salt % sample_interval == 0))
        .select(*keys)
        .toArrow()
    )
    bounds = spark.sparkContext.broadcast(
        [
            np.sort(key)[_DRAWS_PER_BUCKET::_DRAWS_PER_BUCKET]
            for key in _sort_keys(*sampled_keys.columns)
        ]
    )

    @F.arrow_udf("long")
    def assign_bucket(classes: pa.Array, *columns: pa.Array) -> pa.Array:
        candidates = map(np.searchsorted, bounds.value, _sort_keys(*columns))
        return pa.array(np.where(classes.to_numpy() == 0, *candidates))

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        ordered = bucket.take(_merged_order(bucket))
        output_cols = compute_columns(bucket["bucket"][0].as_py(), ordered)
        return pa.table(
            {
                "string": ordered["string"],
                "position": ordered["position"],
                **output_cols,
            }
        )

    bucketed = suffixes.withColumn("bucket", assign_bucket("class", *keys))
    return bucketed.groupBy("bucket").applyInArrow(
        merge_bucket, f"string long, position int, {schema}"
    )


def _sort_keys(
    symbol: pa.Array, rank: pa.Array, next_rank: pa.Array, salt: pa.Array
) -> list[np.ndarray]:
    """Build two binary sort keys: one to compare classes 0 and 1, and one to order the sample."""

    def pack_key(*columns: pa.Array) -> np.ndarray:
        unsigned = np.column_stack([column.to_numpy() for column in columns]) ^ END
        return unsigned.astype(">i8").view(f"S{8 * len(columns)}").ravel()

    return [pack_key(symbol, next_rank, salt), pack_key(rank, salt)]


def _merged_order(bucket: pa.Table) -> np.ndarray:
    """Return sort indices that insert each class 0 suffix after all smaller sample suffixes."""
    classes, (first, second) = bucket["class"].to_numpy(), _prefixes(bucket).T[:2]
    ranks = [bucket[f"rank_{ahead}"].to_numpy() for ahead in range(3)]

    def argsort_excluding(excluded_class: int, *keys: np.ndarray) -> np.ndarray:
        rows = np.flatnonzero(classes != excluded_class)
        return rows[np.lexsort([key[rows] for key in reversed(keys)])]

    num_smaller = np.zeros(len(bucket), np.int64)
    for order in (
        argsort_excluding(2, first, ranks[1]),
        argsort_excluding(1, first, second, ranks[2]),
    ):
        num_smaller[order] += np.cumsum(classes[order] != 0)
    class_0_rows = order[classes[order] == 0]
    return np.insert(
        argsort_excluding(0, ranks[0]), num_smaller[class_0_rows], class_0_rows
    )


def _prefixes(suffixes: pa.Table) -> np.ndarray:
    return (
        suffixes["prefix"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(suffixes), -1)
    )


def _assign_ranks(bucket: int, ordered: pa.Table) -> dict:
    return {"ranks": (bucket << 32) + np.arange(len(ordered))}


def _compare_adjacent(bucket: int, ordered: pa.Table) -> dict:
    prefixes = _prefixes(ordered)
    tags = ordered["tag"].to_numpy()
    symbols_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != END)
    prefixes_match = np.logical_and.accumulate(symbols_match, axis=1)
    lcp_lengths = np.pad(
        prefixes_match.sum(axis=1, dtype=np.int32), 1, constant_values=prefixes.shape[1]
    )
    tags_match = np.pad(tags[1:] == tags[:-1], 1)
    return {
        "shared_before": lcp_lengths[:-1],
        "alike_before": tags_match[:-1],
        "shared_after": lcp_lengths[1:],
        "alike_after": tags_match[1:],
    }
