"""Near-duplicate detection with SimHash: cluster fingerprints by Hamming distance.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. `gray_index`
builds edges between similar fingerprints, and each connected component is a cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quakelake.algorithms.graphs import connected_components, with_component
from quakelake.llm import text as T
from quakelake.llm.gray_index import link_fingerprints
from quakelake.llm.workers import lengths_to_offsets, ship_package
from quakelake.schema import build_struct
from quakelake.scratch import materialize_lookup_table, materialize


def compute_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of each row's text.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, so a tie gives 0.
    ASCII letters are lowercased and duplicate shingles are counted. A text with fewer than `width`
    words produces one shingle, and a null, empty or blank text has fingerprint 0.
    """
    return _with_fingerprint(docs, F.col("doc_id"), width)


def find_near_duplicates(
    docs: DataFrame, max_distance: int = 4, width: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's minimum id).

    Duplicate rows are preserved. Rows with a null id are clustered like any other, and a cluster
    containing only null ids has a null `component_id`.
    """
    fingerprints = materialize(compute_fingerprints(docs, width))
    clustered = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    return clustered.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = 4, width: int = 4
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, with all its columns.

    Ties on id are broken by the smallest fingerprint, and identical rows are deduplicated.
    """
    fingerprints = materialize(compute_fingerprints(docs, width))
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    is_duplicate = F.struct("doc_id", "fingerprint") != F.col("leader")
    by_id = fingerprints.join(clusters, "fingerprint").groupBy(
        F.col("doc_id").alias("id")
    )
    by_id = by_id.agg(
        (F.count("*") > 1).alias("is_shared"), F.max(is_duplicate).alias("goes")
    )
    affected_ids = materialize_lookup_table(
        by_id.filter(F.col("is_shared") | F.col("goes"))
    )

    same_id = docs["doc_id"].eqNullSafe(affected_ids["id"])
    unaffected_docs = docs.join(affected_ids, same_id, "left_anti")
    shared_ids = affected_ids.filter("is_shared")
    if shared_ids.isEmpty():
        return unaffected_docs
    # A non-unique id cannot identify the row to keep, so fingerprint those rows again.
    rows = _with_fingerprint(
        docs.join(shared_ids, same_id, "left_semi"), F.struct("*").alias("row"), width
    )
    leaders = clusters.filter(
        F.col("fingerprint") == F.col("leader.fingerprint")
    ).select("leader")
    rows = rows.join(
        leaders, F.struct("row.doc_id", "fingerprint") == F.col("leader"), "left_semi"
    )
    return unaffected_docs.union(rows.dropDuplicates(["fingerprint"]).select("row.*"))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct `fingerprint` to its cluster's `leader` (`doc_id`, `fingerprint`)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    labels = connected_components(link_fingerprints(distinct, max_distance))
    clustered = materialize(
        with_component(distinct, "fingerprint", labels, "component")
    )
    member = F.struct("doc_id", "fingerprint")
    leader = F.min_by(member, F.struct(F.isnull("doc_id"), member)).alias("leader")
    # Materialize both sides of the join so Spark can split a skewed cluster across tasks.
    leaders = materialize(clustered.groupBy("component").agg(leader))
    return materialize(
        clustered.join(leaders, "component").select("fingerprint", "leader")
    )


def _with_fingerprint(
    docs: DataFrame, passthrough_col: Column, width: int
) -> DataFrame:
    ship_package(docs.sparkSession)
    words = T.split_words(T.lower_ascii(T.text_or_empty()))
    hashes = T.shingles(words, width, lambda *shingle: F.xxhash64(T.joined(*shingle)))
    hashed = docs.select(passthrough_col, hashes.alias("hashes"))
    schema = build_struct(hashed.drop("hashes").schema, fingerprint=LongType())
    return hashed.mapInArrow(_bitwise_majority, schema)


def _bitwise_majority(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each list of `hashes` to a `fingerprint` by bitwise majority vote."""
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        hash_bytes = batch["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        thresholds = sizes[non_empty] // 2
        majority = np.zeros((len(batch), 8), np.uint8)
        for byte_index in range(8):
            byte_values = np.ascontiguousarray(hash_bytes[:, byte_index])
            for bit in range(8):
                votes = np.add.reduceat(
                    byte_values & (1 << bit) != 0, starts, dtype=np.int32
                )
                majority[non_empty[votes > thresholds], byte_index] |= 1 << bit
        fingerprint = pa.array(majority.view(np.int64).ravel())
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprint)
