"""Bounded, deterministic sampling for fitting models and timing rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Exclusive upper bound of the row hash used for sampling.
_HASH_RANGE = 1 << 53
# Approximate number of sampled rows per task.
_ROWS_PER_TASK = 500


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows by content hash, so the result is independent of partitioning."""
    row_count = df.count()
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE))
    # Pre-filter the rows so that each task does not send its own top `max_rows` rows.
    fraction = min(1.0, (1.1 * max_rows + 20) / max(row_count, 1))
    sample = (
        df.filter(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
    return sample.repartition(1 + min(row_count, max_rows) // _ROWS_PER_TASK)
