"""Skew-resistant row selection, aggregations and joins that spread large groups across tasks."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from quakelake.scratch import materialize_lookup_table, materialize_measured

# Number of salt buckets per group.
NUM_SALTS = 4_096
# Target limit on output pairs per slice of a salted join.
PAIRS_PER_SLICE = 1_000_000
# Target number of rows from each side per cogroup block.
BLOCK_ROWS = 32_768

# Bloom filter dimensions: rows and 64-bit words per row, 8 MB in total. Each key sets one bit in
# each word of one row. With five million keys, the false positive rate is below 1%.
_SCREEN_ROWS, _SCREEN_WORDS = 262_144, 4


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return `columns` from each key's last row by `order_by`, plus any extra aggregates.

    Nulls sort lowest. Uses partial aggregation within each task before the shuffle.
    """
    return _select_per_key(F.max_by, rows, keys, order_by, columns, aggregates)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Like `last_per_key`, but select each key's first row by `order_by`."""
    return _select_per_key(F.min_by, rows, keys, order_by, columns, aggregates)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to every row, like a window partitioned by the non-null `keys`.

    Each aggregate is a pair of `F.sum`, `F.min` or `F.max` and the value to aggregate. Groups are
    salted by the `spread_by` columns, so only the partial aggregates, at most `NUM_SALTS` per
    group, are combined in one task. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into exactly `spark.sql.shuffle.partitions` partitions.

    Use this for small inputs with a high cost per row. Spark sizes tasks by input bytes and would
    otherwise use too few partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(num_partitions, *keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    slice_pairs: int = PAIRS_PER_SLICE,
    partner_count: str | None = None,
) -> DataFrame:
    """Join on a key that may be skewed on both sides. Each side is read twice.

    Spark splits a join by input size, not output size. Here each key is salted into enough slices
    for its output pairs: each `left` row goes to one slice, and `right` is replicated to all.

    `partner_count` optionally names a column of `left` holding the key's row count in `right`.
    If given, `right` is read only once.
    """
    if partner_count:
        key_rows = left
        left_count = F.count("*")
        right_count = F.max(partner_count)
    else:
        key_rows = left.select(join_key, F.lit(True).alias("is_dealt"))
        key_rows = key_rows.union(right.select(join_key, F.lit(False)))
        left_count = F.count_if("is_dealt")
        right_count = F.count_if(~F.col("is_dealt"))
    required_slices = F.least(
        F.ceil(left_count / slice_pairs * right_count), left_count
    ).alias("_slices")
    skewed_keys = (
        key_rows.groupBy(join_key).agg(required_slices).where(F.col("_slices") > 1)
    )
    skewed_keys, metrics = materialize_measured(skewed_keys, keys=F.count("*"))
    if not metrics["keys"]:
        return repartition_by_keys(left, join_key).join(right, join_key)

    num_slices = F.coalesce("_slices", F.lit(1))
    salt = F.pmod(F.xxhash64(*left.columns), num_slices)
    all_salts = F.sequence(F.lit(0), num_slices - 1)
    salted = (
        left.join(skewed_keys, join_key, "left")
        .withColumn("_slice", salt)
        .drop("_slices")
    )
    replicated = (
        right.join(skewed_keys, join_key, "left")
        .withColumn("_slice", F.explode(all_salts))
        .drop("_slices")
    )
    # Force a sort-merge join instead of a broadcast: Spark's size estimate ignores the replication.
    return (
        repartition_by_keys(salted, join_key, "_slice")
        .join(replicated.hint("merge"), [join_key, "_slice"])
        .drop("_slice")
    )


def cogroup_in_blocks(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> PandasCogroupedOps:
    """Cogroup on a key that may be skewed on both sides. Each side is read twice.

    A block holds up to about `block_rows` rows from each side, and every left-right pair with the
    same key appears in exactly one block. Keys present on only one side are dropped.
    """
    block_cols = ("_left", "_right")
    key_rows = left.select(key, F.lit("_left").alias("side")).union(
        right.select(key, F.lit("_right"))
    )
    count_exprs = [
        F.ceil(F.count_if(F.col("side") == name) / block_rows).alias(name)
        for name in block_cols
    ]
    block_counts = materialize_lookup_table(
        key_rows.groupBy(key).agg(*count_exprs).where(F.least(*block_cols) > 0)
    )

    def group_by_block(rows: DataFrame, salt_col: str, replica_col: str):
        salt = F.pmod(F.xxhash64(*rows.columns), F.col(salt_col))
        replica_ids = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        salted = (
            rows.join(block_counts, key)
            .withColumn(salt_col, salt)
            .withColumn(replica_col, replica_ids)
        )
        return salted.groupBy(key, *block_cols)

    return group_by_block(left, "_left", "_right").cogroup(
        group_by_block(right, "_right", "_left")
    )


def prefiltered_semi_join(
    rows: DataFrame, keys_df: DataFrame, bloom_rows: int = _SCREEN_ROWS
) -> DataFrame:
    """Semi-join `rows` to `keys_df` on all columns of `keys_df`. The column types must match.

    When `keys_df` is too large to broadcast, a plain semi-join shuffles every row. Here a Bloom
    filter of bounded size drops most unmatched rows first. `keys_df` is read twice.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    slot = F.pmod(F.shiftright(key_hash, 6 * _SCREEN_WORDS), F.lit(bloom_rows))
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_SCREEN_WORDS)
    ]
    masks = {
        f"_word_{i}": F.call_function("shiftleft", one, pos)
        for i, pos in enumerate(bit_positions)
    }
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    all_bits_set = reduce(
        and_, [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    )
    candidates = rows.join(
        F.broadcast(bloom_filter), (slot == F.col("_slot")) & all_bits_set, "left_semi"
    )
    return candidates.join(keys_df, keys_df.columns, "left_semi")


def null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equality condition on `keys` between two DataFrame aliases."""
    return reduce(
        and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    )


def _select_per_key(
    select_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in columns if name not in keys]
    selected_row = select_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    # Spark uses sort-based aggregation here, and a leading hash sorts faster than strings.
    grouped = rows.groupBy(F.hash(*keys), *keys).agg(selected_row, *aggregates)
    return grouped.select(
        *["_row.*" if name == "_row" else name for name in grouped.columns[1:]]
    )
