"""Detect documents that contain a benchmark item, using MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct shingles that
appear in the document. A short item has very low Jaccard similarity with a long document that
contains it, so fixed-length signatures would miss it. Instead, items are partitioned by size:

- A partition's maximum size bounds how many shingles of a contained item can be missing. Its items
  get bottom-k MinHash signatures longer than that bound, so a containing document must match some.
- A document probes the partitions whose smallest item it could contain. Its signature is all its
  hashes up to the maximum hash used by those partitions, so it grows with the document's size.
- Shingles shared by several items, such as those of a question template, rank last and are used
  only when an item has too few unique ones. A document that has only the template therefore
  matches none of those items. Items are deduplicated by text before the search.

Signatures are joined on hash value. A pair is a candidate if its missing signature hashes do not
exceed the number of missing shingles allowed, and is then verified on the actual shingles. There
are therefore no false negatives or false positives. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm import text as T
from quakelake.scratch import MAX_BROADCAST_ROWS, materialize_lookup_table, materialize

# Case, punctuation and spacing often change when a test item is quoted, so they are ignored.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Extra signature length, so that a single common phrase does not produce a candidate pair.
_MIN_HITS = 3


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `containment` is at least the threshold.

    `items` has `item_id` and `text` columns. Shingles are `width` words long; the result includes
    the item's shingle count (`n_shingles`) and the overlap (`n_shared`). A shorter text is a single
    shingle, so such an item only matches a whole document. Null, empty and wordless texts match
    nothing. Duplicate rows produce one pair, and null ids are preserved.
    """
    item_ids = materialize(
        items.select(_item_key().alias("item"), "item_id").distinct()
    )
    pairs = _containment_join(docs, items, threshold, width, broadcast_rows).join(
        item_ids, "item"
    )
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return pairs.select(
        "doc.doc_id", "item_id", "n_shingles", "n_shared", containment
    ).distinct()


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. See `find_contamination`.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    contaminated = (
        _containment_join(docs, items, threshold, width, broadcast_rows)
        .select("doc")
        .distinct()
    )
    contaminated = materialize_lookup_table(contaminated, broadcast_rows)
    return docs.join(contaminated, _document_key() == contaminated["doc"], "left_anti")


def _containment_join(
    docs: DataFrame, items: DataFrame, threshold: float, width: int, broadcast_rows: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    docs = docs.select("doc_id", "text")
    index = _build_item_signatures(items, threshold, width, broadcast_rows)
    candidates = materialize(
        _find_candidate_pairs(docs, index, threshold, width, broadcast_rows)
    )
    overlaps = _count_shared_shingles(docs, index, candidates, width, broadcast_rows)
    return materialize(
        overlaps.filter(
            F.col("n_shared") >= _min_overlap(F.col("n_shingles"), threshold)
        )
    )


def _build_item_signatures(
    items: DataFrame, threshold: float, width: int, broadcast_rows: int
) -> DataFrame:
    """Return one `item` per distinct text, with its `shingles`, size `partition` and `signature`."""
    shingles = F.array_distinct(T.shingles(_normalised_words(), width)).alias(
        "shingles"
    )
    texts = items.select("text").distinct()
    texts = texts.select(
        _item_key().alias("item"), shingles, _shingle_hashes(width).alias("hashes")
    )
    texts = materialize(texts.withColumn("n_shingles", F.size("shingles")))

    size = F.col("n_shingles")
    # Partition p covers sizes in the range (2 ** (p - 1), 2 ** p].
    partition = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    max_size = F.pow(2, partition)
    signature_length = (max_size - _min_overlap(max_size, threshold) + _MIN_HITS).cast(
        "int"
    )
    signature = F.filter(
        F.slice("ranked", 1, signature_length),
        lambda entry, i: (entry.owners == 1)
        | (i <= size - _min_overlap(size, threshold)),
    )
    signatures = texts.join(_rank_hashes(texts, broadcast_rows), "item")
    signatures = signatures.withColumns(
        {"partition": partition, "signature": signature["hash"]}
    )
    return materialize(signatures.drop("hashes", "ranked"))


def _rank_hashes(texts: DataFrame, broadcast_rows: int) -> DataFrame:
    """Sort each item's distinct hashes into `ranked`, by item frequency (`owners`), then value."""
    hashes = texts.select("item", F.explode(F.array_distinct("hashes")).alias("hash"))
    shared_hashes = materialize_lookup_table(
        hashes.groupBy("hash").count().filter(F.col("count") > 1), broadcast_rows
    )
    entry = F.struct(F.coalesce("count", F.lit(1)).alias("owners"), "hash")
    by_item = hashes.join(shared_hashes, "hash", "left").groupBy("item")
    return by_item.agg(F.sort_array(F.collect_list(entry)).alias("ranked"))


def _find_candidate_pairs(
    docs: DataFrame, index: DataFrame, threshold: float, width: int, broadcast_rows: int
) -> DataFrame:
    """Return the (`doc`, `item`) pairs whose signatures overlap enough to allow containment."""
    min_overlap = _min_overlap(F.col("n_shingles"), threshold)
    partition_bounds = index.groupBy("partition").agg(
        F.min(min_overlap), F.max(F.array_max("signature"))
    )
    partition_bounds = partition_bounds.collect()

    def build_signature(hashes: Column) -> Column:
        cutoffs = [
            F.when(F.size(hashes) >= min_size, max_hash)
            for _, min_size, max_hash in partition_bounds
        ]
        return T.let(
            F.array_max(F.array(*cutoffs).cast("array<long>")),
            lambda cutoff: F.array_distinct(
                F.filter(hashes, lambda value: value <= cutoff)
            ),
        )

    min_hits = (F.size("signature") - (F.col("n_shingles") - min_overlap)).alias(
        "least_hits"
    )
    postings = index.select("item", min_hits, F.explode("signature").alias("hash"))
    probes = docs.select(_document_key().alias("doc"), "text").select(
        "doc", F.explode(T.let(_shingle_hashes(width), build_signature)).alias("hash")
    )
    hits = probes.join(materialize_lookup_table(postings, broadcast_rows), "hash")
    hits = hits.groupBy("doc", "item", "least_hits").count()
    return hits.filter(F.col("count") >= F.col("least_hits")).select("doc", "item")


def _count_shared_shingles(
    docs: DataFrame,
    index: DataFrame,
    candidates: DataFrame,
    width: int,
    broadcast_rows: int,
) -> DataFrame:
    """Return the item's `n_shingles` and the overlap `n_shared` for each candidate pair.

    Each document is shingled once, regardless of its number of candidate items, and only shingles
    whose hash matches an item shingle are shuffled.
    """
    item_shingles = index.select(
        "item", "n_shingles", F.explode("shingles").alias("shingle")
    )
    item_hashes = item_shingles.select(F.xxhash64("shingle").alias("hash")).distinct()
    candidate_docs = materialize_lookup_table(
        candidates.select("doc").distinct(), broadcast_rows
    )
    doc_shingles = (
        docs.select(_document_key().alias("doc"), "text")
        .join(candidate_docs, "doc", "left_semi")
        .select(
            "doc", F.explode(T.shingles(_normalised_words(), width)).alias("shingle")
        )
        .withColumn("hash", F.xxhash64("shingle"))
        .join(
            materialize_lookup_table(item_hashes, broadcast_rows), "hash", "left_semi"
        )
        .distinct()
    )
    shared = candidates.join(item_shingles, "item").join(
        doc_shingles, ["doc", "shingle"], "left_semi"
    )
    return shared.groupBy("doc", "item", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _item_key() -> Column:
    return F.unhex(F.sha2("text", 256))


def _document_key() -> Column:
    """Build a composite key that distinguishes different texts with the same or a null id."""
    return F.struct("doc_id", F.xxhash64("text").alias("version"))


def _normalised_words() -> Column:
    return T.extract_matches(F.lower(T.text_or_empty()), _WORD_PATTERN)


def _shingle_hashes(width: int) -> Column:
    return T.shingles(_normalised_words(), width, F.xxhash64)


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return how many of `size` shingles must match, allowing for floating-point error."""
    return F.ceil(size * threshold * (1 - 1e-12))
