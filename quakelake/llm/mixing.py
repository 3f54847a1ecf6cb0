"""Mix data sources according to target weights, with a cap on the epochs per source.

The word budget is allocated by capped water-filling. Each document is repeated once per full epoch
of its source, and documents get one extra copy in seeded hash order until the source's target is
met. The plan has one row per source, so applying it does not shuffle the document text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.ordering import integer_chunks, with_running_total
from quakelake.llm import text as T
from quakelake.scratch import materialize_lookup_table, materialize

# Each source's running total is computed over 65,536 sampling hash ranges, rolled up into 256.
_SAMPLING_HASH_CHUNKS = (integer_chunks(48), integer_chunks(8))
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and word count (`size`). Null text has size 0."""
    word_count = F.size(T.split_words(T.text_or_empty())).cast("long")
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def assign_round_robin_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""
    sources = df.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    indexed = sources.select("source", F.monotonically_increasing_id().alias("at"))
    indexed = materialize(indexed).withColumn("one", F.lit(1))
    ranked = with_running_total(indexed, [], "at", "one", [integer_chunks(_ROW_BITS)])
    weight_idx = (F.col("before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def water_fill(sources: DataFrame, word_budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` word count, based on its `source_size` and `weight`.

    `word_budget` is allocated in proportion to weight. Sources are capped at `max_epochs`, and the
    excess is redistributed among the others until none exceeds its cap. If the capped sources
    cannot fill the budget, the targets sum to less than `word_budget`.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        stats = sources.agg(
            F.count_if(is_capped).alias("clamped"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("held"),
            F.sum(F.when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if stats.clamped == n_capped or not stats.free_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = max(level, (word_budget - stats.held) / stats.free_weight)
        n_capped = stats.clamped


@dataclass(frozen=True)
class Mix:
    """A sampling plan that determines the number of copies of each document.

    `sources` has one row per `source`, with its `source_size`, `weight`, `target`, number of full
    `epochs`, and the sampling hash cutoff (`last_draw`) for an extra copy. The sampled word count
    of a source is within half a document of its target.

    A null source is treated as a regular source. Rows of a source with the same or a null id are
    sampled together, and each counts towards the target. Empty texts are sampled but add no words.
    """

    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        weights: DataFrame,
        scale: float = 1.0,
        max_epochs: float = 4.0,
        seed: int = 0,
    ) -> "Mix":
        """Plan a mix with `scale` times the word count of `sizes`, the output of `document_sizes`.

        `weights` has `source` and `weight` columns. Sources without a positive weight are excluded.
        """
        if scale < 0 or max_epochs < 0:
            raise ValueError("The scale and the number of epochs cannot be negative")
        combined = sizes.select("source", "size").unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        totals = combined.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        totals = materialize(totals.filter(F.col("source_size").isNotNull()))
        corpus_size = totals.agg(F.sum("source_size")).first()[0] or 0
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = water_fill(totals, scale * corpus_size, max_epochs).withColumn(
            "epochs", epochs
        )
        return cls(
            materialize_lookup_table(_with_sampling_cutoff(targets, sizes, seed)), seed
        )

    def account(self, sizes: DataFrame) -> DataFrame:
        """Add the source's size and target, the sampled words (`taken`) and `copies` to `sizes`."""
        joined, copies = self._with_copies(sizes)
        return joined.select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            (copies * F.col("row.size")).alias("taken"),
            "row.source",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit the planned number of copies of each row, preserving all columns."""
        joined, copies = self._with_copies(docs)
        repeated = joined.select(
            "row", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))
        )
        return repeated.select("row.*")

    def _with_copies(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        df = docs.select(F.struct("*").alias("row"))
        df = df.join(self.sources, F.col("row.source").eqNullSafe(F.col("source")))
        has_extra_copy = _sampling_hash(F.col("row.doc_id"), self.seed) <= F.col(
            "last_draw"
        )
        return df, F.col("epochs") + F.when(has_extra_copy, 1).otherwise(0)


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def _with_sampling_cutoff(targets: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """Add the hash cutoff (`last_draw`) that best approximates each source's fractional epoch."""
    sampling_hash = _sampling_hash(F.col("doc_id"), seed).alias("draw")
    sizes_by_hash = sizes.groupBy(F.col("source").alias("origin"), sampling_hash)
    sizes_by_hash = sizes_by_hash.agg(F.sum("size").alias("size"))
    running_totals = with_running_total(
        sizes_by_hash, ["origin"], "draw", "size", _SAMPLING_HASH_CHUNKS
    )
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    is_sampled = F.col("before") + F.col("size") / 2 < remaining_words
    return (
        running_totals.join(targets, F.col("origin").eqNullSafe(F.col("source")))
        .groupBy(*targets.columns)
        .agg(F.max(F.when(is_sampled, F.col("draw"))).alias("last_draw"))
    )
