"""Running totals, quantiles, ranks and lag/lead over ordered groups of any size.

A window over a whole group sorts that group in one task. Here each group is split into chunks of
consecutive positions. One window runs within each chunk, and another over one summary row per
chunk. Positions are unique within a group, so a chunk's width bounds its row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A monotonically non-decreasing mapping from position to chunk index.
Chunking = Callable[[Column], Column]

# Bits per radix digit when ranking 64-bit integers.
_DIGIT_BITS = 16


def integer_chunks(bits: int) -> Chunking:
    """Return a chunking function with `2 ** bits` consecutive integers per chunk."""
    return lambda position: F.shiftright(position, bits)


def float_chunks(position: Column) -> Column:
    """Map 32-bit floats to chunks: 16 per power of two, each with under a million values."""
    log_bucket = F.floor((F.log2(F.abs(position)) + 150) * 16)
    return F.when(position > 0, log_bucket).when(position < 0, -log_bucket).otherwise(0)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    weight_col: str,
    chunkings: Sequence[Chunking],
) -> DataFrame:
    """Add `before`, the exclusive running sum of weights within the group, and the group's `total`.

    The first of the `chunkings` buckets the positions, the next buckets those chunks, and so on.
    Pass enough to bound the size of every level, or none if groups always have few positions.
    """

    def exclusive_sum(*partition_cols: str) -> Column:
        return F.sum(weight_col).over(
            Window.partitionBy(*partition_cols).orderBy(position)
        ) - F.col(weight_col)

    if not chunkings:
        total = F.sum(weight_col).over(Window.partitionBy(*keys))
        return df.withColumns({"before": exclusive_sum(*keys), "total": total})

    chunked = _with_chunk(df, keys, chunkings[0](F.col(position)))
    chunk_sums = (
        chunked.groupBy("_chunk")
        .agg(F.sum(weight_col).alias(weight_col))
        .select("_chunk.*", weight_col)
    )
    offsets = with_running_total(chunk_sums, keys, "_index", weight_col, chunkings[1:])
    offsets = _with_chunk(offsets, keys, F.col("_index")).select(
        "_chunk", "before", "total"
    )
    running_total = F.col("before") + exclusive_sum("_chunk")
    return (
        chunked.join(offsets, "_chunk")
        .withColumn("before", running_total)
        .drop("_chunk")
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a histogram with `before` and `total` columns to the value at a 1-based rank."""
    return F.max(F.when(F.col("before") < rank, F.col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its exact median, averaging the middle two if needed."""
    middle_rank = (F.col("total") + 1) / 2
    lower, upper = (
        value_at_rank(value_col, round_fn(middle_rank)).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    return (lower + upper) / 2


def descending_ranks(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank each distinct integer in `value_col` as 1 plus the number of rows with a greater value.

    A greater value shares some leading digits and then has a greater digit. Rows are therefore
    counted one radix digit at a time, in windows partitioned by the common prefix.
    """
    max_shift = 64 - _DIGIT_BITS
    shift, prefix = F.col("shift"), F.col("prefix")
    prefixes = (
        df.groupBy(value_col)
        .count()
        .withColumn(
            "shift", F.explode(F.lit(list(range(0, max_shift + 1, _DIGIT_BITS))))
        )
        .withColumn(
            "prefix",
            F.call_function("shiftright", F.col(value_col).cast("long"), shift),
        )
    )
    parent_prefix = F.when(shift < max_shift, F.shiftright(prefix, _DIGIT_BITS))
    prefix_window = Window.partitionBy(shift, parent_prefix).orderBy(prefix.desc())
    greater_counts = (
        prefixes.groupBy(shift, prefix)
        .agg(F.sum("count").alias("rows"))
        .select(
            shift,
            prefix,
            (F.sum("rows").over(prefix_window) - F.col("rows")).alias("greater"),
        )
    )
    grouped = prefixes.join(greater_counts, ["shift", "prefix"]).groupBy(value_col)
    return grouped.agg((F.sum("greater") + 1).alias(output_col))


def with_lag_lead(
    df: DataFrame, keys: Sequence[str], position: str, chunking: Chunking
) -> DataFrame:
    """Add `ordinal`, the 1-based row number within the group, plus lag and lead columns.

    `previous` is the preceding row as a struct, and `next_position` is the position of the
    following row. They are null for the group's first and last row, respectively.
    """
    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    chunked = _with_chunk(df, keys, chunking(F.col(position)))
    group_window = Window.partitionBy(*[f"_chunk.{key}" for key in keys]).orderBy(
        "_chunk._index"
    )
    chunk_boundaries = (
        chunked.groupBy("_chunk")
        .agg(
            F.count("*").alias("rows"),
            F.min(position).alias("first"),
            F.max_by(row_struct, position).alias("last"),
        )
        .select(
            "_chunk",
            (F.sum("rows").over(group_window) - F.col("rows")).alias("_rows_before"),
            F.lag("last").over(group_window).alias("_last_before"),
            F.lead("first").over(group_window).alias("_first_after"),
        )
    )
    chunk_window = Window.partitionBy("_chunk").orderBy(position)
    return chunked.join(chunk_boundaries, "_chunk").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(chunk_window)).alias("ordinal"),
        F.coalesce(F.lag(row_struct).over(chunk_window), "_last_before").alias(
            "previous"
        ),
        F.coalesce(F.lead(position).over(chunk_window), "_first_after").alias(
            "next_position"
        ),
    )


def _with_chunk(df: DataFrame, keys: Sequence[str], index: Column) -> DataFrame:
    """Add the `_chunk` join key. It is a struct, so equality joins match even with null keys."""
    return df.withColumn("_chunk", F.struct(*keys, index.alias("_index")))
