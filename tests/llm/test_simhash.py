"""Test SimHash clustering and its index against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from quakelake.llm import queries
from quakelake.llm.gray_index import link_fingerprints
from quakelake.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    collect_retained_rows,
    generate_text,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    pair_indices = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return {(fingerprints[i], fingerprints[j]) for i, j in zip(*pair_indices)}


def find_connected_components(nodes: list[int], edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.mark.parametrize(
    "distance, key_blocks, page_bits", [(4, 2, 12), (4, 1, 3), (7, 1, 6)]
)
def test_index_connected_components_match_brute_force(
    spark, distance, key_blocks, page_bits
):
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(6):
            value = flip_random_bits(
                value, rng.choice([distance, distance, distance + 1])
            )
            fingerprints.add(value - 2**63)
    fingerprints = sorted(
        fingerprints
        | {flip_random_bits(12_345, rng.randrange(6)) - 2**63 for _ in range(300)}
    )

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = set(
        count_row_occurrences(
            link_fingerprints(fingerprints_df, distance, key_blocks, page_bits)
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_simhash_groups_match_python_reference(spark, sample_dir, tmp_path):
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    rows = [
        *enumerate([*sample_texts[:800], "A b", "a\tB", "É", "é", "a b c d e"]),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = [fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )

    def get_min_doc_id(value: int) -> int | None:
        doc_ids = {
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[value]
        }
        return min(doc_ids - {None}, default=None)

    expected = [
        (row[0], f"{value:016x}", get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    assert max(map(len, components.values())) > 1
    assert count_row_occurrences(
        queries.simhash_groups(spark, str(tmp_path))
    ) == Counter(expected)


def test_drop_near_duplicates_retains_one_row_per_group(spark):
    original = generate_text("original", 3_000)
    docs_df = documents(
        spark,
        [(7, original + " more"), (3, original), (None, original), *EDGE_CASE_ROWS],
    )
    distinct_rows = {row for row in EDGE_CASE_ROWS if split_words(row[1])}
    expected = Counter([(3, original), (900, None), *distinct_rows])
    assert collect_retained_rows(drop_near_duplicates(docs_df), docs_df) == expected


def test_find_near_duplicates_handles_empty_corpus(spark):
    assert find_near_duplicates(documents(spark)).isEmpty()
