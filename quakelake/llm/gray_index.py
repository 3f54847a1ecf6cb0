"""A hierarchical Gray-order index for linking 64-bit fingerprints within a small Hamming distance.

Fingerprints that are close in Gray order share most of their leading bits. They are sorted by
Gray rank, and each tree node stores masks of the bits common to all its members: `ones` for bits
that are always set and `zeros` for bits that are never set. The bits that are one in one node and
zero in another give a lower bound on their Hamming distance. This bound tightens as the tree is
descended, and a node pair is pruned once it exceeds the maximum distance (Tang et al., 2015).

Near the root, few bits are fixed and pruning is ineffective. The index therefore uses several
trees, each sorted with a different combination of bit blocks as its prefix, or `key`. Two close
fingerprints match on the full key of some tree, so each tree can prune on any key mismatch.

Levels above a page of fingerprints are DataFrames, traversed with joins. Levels within a page are
arrays. A task processes two pages at a time, regardless of how many fingerprints are similar.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import repartition_by_keys
from quakelake.llm.workers import ship_package
from quakelake.scratch import materialize_measured

# A page has at most 2 ** PAGE_BITS fingerprints.
PAGE_BITS = 12

# A node above the pages has up to 2 ** _UPPER_BITS children, and one within a page has _FAN_OUT.
_UPPER_BITS = 4
_FAN_OUT = 4
# Maximum number of node pairs that a task expands at once.
_MAX_FRONTIER_SIZE = 1 << 14
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33
_ALL_BITS = np.uint64(2**64 - 1)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 2,
    page_bits: int = PAGE_BITS,
) -> DataFrame:
    """Return edges `(a, b)` that span the connected components of distinct `fingerprint` values.

    Two values are linked if their Hamming distance is at most `max_distance`. Links between two
    pages are reduced to edges to one representative per component, so dense clusters do not emit
    all their pairs. Increasing `key_blocks` gives more trees and longer keys, with the same components.
    """
    if not (max_distance >= 0 and key_blocks >= 1 and max_distance + key_blocks <= 64):
        raise ValueError("The distance and the key blocks must fit into 64 bits")
    ship_package(fingerprints.sparkSession)
    pages, height = _materialize_pages(
        _sort_by_gray_rank(fingerprints, max_distance, key_blocks), page_bits
    )
    pairs = _find_candidate_page_pairs(pages.drop("members"), height, max_distance)
    for side in ("a", "b"):
        members = pages.select("key", "node", "members").toDF("key", side, f"in_{side}")
        pairs = pairs.join(members, ["key", side])
    link_batches = partial(_link_pages, max_distance=max_distance)
    return repartition_by_keys(pairs, "key", "a", "b").mapInArrow(
        link_batches, "a long, b long"
    )


def _sort_by_gray_rank(
    fingerprints: DataFrame, max_distance: int, key_blocks: int
) -> DataFrame:
    """Replicate each `fingerprint` per tree and sort by the tree's `key` mask, then Gray rank."""
    n_blocks = max_distance + key_blocks
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(low, high - low) for low, high in pairwise(boundaries)]

    def build_tree_entry(key: tuple[tuple[int, int], ...]) -> Column:
        shifted_blocks, offset = [], 64
        for low, width in [*key, *[block for block in blocks if block not in key]]:
            offset -= width
            block = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
                _signed_long_literal((1 << width) - 1)
            )
            shifted_blocks.append(F.shiftleft(block, offset))
        mask = sum(((1 << width) - 1) << low for low, width in key)
        permuted = reduce(lambda left, right: left.bitwiseOR(right), shifted_blocks)
        return F.struct(_signed_long_literal(mask).alias("key"), permuted.alias("rank"))

    tree_entries = F.array(*map(build_tree_entry, combinations(blocks, key_blocks)))
    ranked = fingerprints.select("fingerprint", F.inline(tree_entries))
    rank = F.col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    return ranked.orderBy("key", rank.bitwiseXOR(_signed_long_literal(1 << 63))).drop(
        "rank"
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _materialize_pages(
    sorted_fingerprints: DataFrame, page_bits: int
) -> tuple[DataFrame, int]:
    """Return the pages, with `node` ids in sort order, and the number of levels above them."""
    row_id = F.col("at")
    fingerprint = F.col("fingerprint")
    pages = (
        sorted_fingerprints.withColumn("at", F.monotonically_increasing_id())
        .groupBy(
            "key",
            F.shiftright(row_id, _ROW_BITS).alias("part"),
            F.shiftright(row_id % (1 << _ROW_BITS), page_bits).alias("page"),
        )
        .agg(
            F.bit_and(fingerprint).alias("ones"),
            F.bit_and(F.bitwise_not(fingerprint)).alias("zeros"),
            F.sort_array(
                F.collect_list(F.struct(row_id, fingerprint))
            ).fingerprint.alias("members"),
        )
    )
    pages, max_ids = materialize_measured(pages, part=F.max("part"), page=F.max("page"))
    n_partitions = (max_ids["part"] or 0) + 1
    pages_per_partition = (max_ids["page"] or 0) + 1
    numbered = pages.withColumn(
        "node", F.col("part") * pages_per_partition + F.col("page")
    )
    return numbered.drop("part", "page"), -(
        -(n_partitions * pages_per_partition - 1).bit_length() // _UPPER_BITS
    )


def _find_candidate_page_pairs(
    nodes: DataFrame, height: int, max_distance: int
) -> DataFrame:
    """Build the upper tree levels and traverse them to find candidate page pairs with `a <= b`."""
    levels = []
    for _ in range(height):
        nodes = nodes.groupBy(
            "key", F.shiftright("node", _UPPER_BITS).alias("node")
        ).agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.collect_list(F.struct("node", "ones", "zeros")).alias("children"),
        )
        levels.append(nodes)

    a, b = F.col("a"), F.col("b")
    diff_bits = a.ones.bitwiseAND(b.zeros).bitwiseOR(a.zeros.bitwiseAND(b.ones))
    same_key = diff_bits.bitwiseAND(F.col("key")) == 0
    is_candidate = same_key & (F.bit_count(diff_bits) <= max_distance)
    pairs = nodes.select("key", F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels):
        for side in ("a", "b"):
            parents = level.select("key", F.col("node").alias(side), "children")
            with_children = pairs.join(parents, ["key", side])
            pairs = with_children.withColumn(side, F.explode("children")).drop(
                "children"
            )
        pairs = pairs.filter((a.node <= b.node) & is_candidate)
        pairs = pairs.select("key", a.node.alias("a"), b.node.alias("b"))
    return pairs


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each page pair, yield an edge from every linked fingerprint to its union-find root."""
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        for key, members_a, members_b in zip(keys, batch["in_a"], batch["in_b"]):
            left = members_a.values.to_numpy()
            right = members_b.values.to_numpy()
            values, inverse = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            root = np.arange(len(values))
            for i, j in _find_matching_members(left, right, key, max_distance):
                root = _union_trees(root, inverse[i], inverse[len(left) + j])
            is_non_root = values != values[root]
            if is_non_root.any():
                yield pa.record_batch(
                    {"a": values[is_non_root], "b": values[root[is_non_root]]}
                )


def _find_matching_members(
    left: np.ndarray, right: np.ndarray, key: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the levels within two pages and yield the indices of matching members."""
    padded_size = _FAN_OUT
    while padded_size < max(len(left), len(right)):
        padded_size *= _FAN_OUT
    levels = list(
        zip(_page_levels(left, padded_size), _page_levels(right, padded_size))
    )
    stack = [(len(levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        height, i, j = stack.pop()
        (ones_a, zeros_a), (ones_b, zeros_b) = levels[height]
        diff_bits = (
            ones_a[i, :, None] & zeros_b[j, None]
            | zeros_a[i, :, None] & ones_b[j, None]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & key == 0
        )
        pair, child_a, child_b = np.nonzero(is_candidate)
        i = i[pair] * _FAN_OUT + child_a
        j = j[pair] * _FAN_OUT + child_b
        if height == 0:
            yield i, j
            continue
        for start in range(0, len(i), _MAX_FRONTIER_SIZE):
            stack.append(
                (
                    height - 1,
                    i[start : start + _MAX_FRONTIER_SIZE],
                    j[start : start + _MAX_FRONTIER_SIZE],
                )
            )


def _page_levels(members: np.ndarray, padded_size: int) -> Iterator[np.ndarray]:
    """Yield the ones and zeros masks of each level, bottom-up, with one row per parent.

    The page is padded with sentinels that have all bits set in both masks, so they never match.
    """
    level = np.full((2, padded_size), _ALL_BITS)
    level[:, : len(members)] = members.view(np.uint64), ~members.view(np.uint64)
    while level.shape[1] > 1:
        by_parent = level.reshape(2, -1, _FAN_OUT)
        yield by_parent
        level = np.bitwise_and.reduce(by_parent, axis=2)


def _union_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets containing `a` and `b` in a union-find forest with full path compression."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root
