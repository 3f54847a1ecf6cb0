"""Test suffix ranks against a naive sort and substring deduplication against window counts."""

import hashlib
import random
import re
from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quakelake.llm import queries, repeats, suffix_array
from quakelake.llm.repeats import remove_duplicate_substrings
from quakelake.llm.suffix_array import suffix_ranks
from tests.costs import costs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_text,
)


def expected_deduplicated_rows(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, byte size, removed spans and remaining bytes, by brute force."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, masked in zip(text, duplicate_mask) if not masked),
            )
        )
    return results


def assert_repeats_removed(spark, rows: list[tuple], length: int = 200) -> None:
    result_rows = remove_duplicate_substrings(documents(spark, rows), length).collect()
    actual = [(*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert Counter(actual) == Counter(expected_deduplicated_rows(rows, length))


@pytest.mark.parametrize("depth", [None, 4])
def test_suffix_ranks_match_naive_sort(spark, depth):
    rng = random.Random(0)
    strings = [
        rng.choices([-(2**62), 0, 7], [1, 8, 1], k=rng.randrange(28))
        for _ in range(300)
    ]
    strings += [[0] * 27, [0, 7] * 13, [7]] * 40
    strings_df = spark.createDataFrame(
        pa.table({"string": range(len(strings)), "symbols": strings})
    )
    suffix_by_rank = {
        rank: strings[row.string][offset:][:depth]
        for row in suffix_ranks(strings_df, depth).collect()
        for offset, rank in enumerate(row.ranks)
    }
    suffixes = [
        symbols[offset:][:depth]
        for symbols in strings
        for offset in range(len(symbols))
    ]
    assert [suffix_by_rank[rank] for rank in sorted(suffix_by_rank)] == sorted(suffixes)
    # The upper 32 bits of a rank are its bucket ID. Frequent suffixes must span multiple buckets.
    assert (
        max(Counter(rank >> 32 for rank in suffix_by_rank).values())
        < len(suffix_by_rank) / 10
    )


def test_bucket_size_is_bounded_with_single_shuffle_partition(
    spark, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(suffix_array, "_BUCKET_SUFFIXES", 300)
    rng = random.Random(2)
    strings = [rng.choices(range(5), k=30) for _ in range(600)] + [[3] * 30] * 300
    strings_df = spark.createDataFrame(
        pa.table({"string": range(len(strings)), "symbols": strings})
    )
    suffix_by_rank = {
        rank: strings[row.string][offset : offset + 3]
        for row in suffix_ranks(strings_df, depth=3).collect()
        for offset, rank in enumerate(row.ranks)
    }
    suffixes = [
        symbols[offset : offset + 3]
        for symbols in strings
        for offset in range(len(symbols))
    ]
    assert [suffix_by_rank[rank] for rank in sorted(suffix_by_rank)] == sorted(suffixes)
    assert max(Counter(rank >> 32 for rank in suffix_by_rank).values()) < 3 * 300


def test_deduplication_is_byte_exact_near_minimum_length(spark, settings):
    # With one fragment per Arrow batch, every fragment ends at an array boundary.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rng, length = random.Random(1), 40
    source_text = generate_text("source", 400)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(length - 3, length + 25)]

    texts = [
        "".join(sample_excerpt() + "#" * rng.randrange(2) for _ in range(3))
        for _ in range(60)
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(150))) for _ in range(300)
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "é" * 30,
        "wx" * 19 + "w",
        "wx" * 19 + "w",
    ]
    rows = list(enumerate(texts))
    result_rows = remove_duplicate_substrings(documents(spark, rows), length).collect()
    actual = [(*row[:2], tuple(map(tuple, row.spans)), row.kept) for row in result_rows]
    assert sorted(actual) == expected_deduplicated_rows(rows, length)


def test_removed_repeats_query_matches_brute_force(spark, samples, tmp_path):
    sample_texts = pq.read_table(f"{samples}/sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    passage = generate_text("passage")
    texts = [f"<{LONG_TEXT[9_000 * n :][: 190 + n]}>" for n in range(40)]
    texts += [passage[:150], passage[150:300], passage, *sample_texts]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert count_row_occurrences(
        queries.removed_repeats(spark, str(tmp_path))
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_deduplicated_rows(rows, 200)
    )


def test_deduplication_handles_empty_corpus(spark):
    assert remove_duplicate_substrings(documents(spark)).isEmpty()


def test_last_recursion_level_shuffles_only_to_sort_and_regroup(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    strings = [rng.choices(range(3), k=90) for _ in range(100)] + [[1] * 3_000]
    strings_df = spark.createDataFrame(
        pa.table({"string": range(len(strings)), "symbols": strings})
    )
    with costs(spark) as metrics:
        rows = suffix_ranks(strings_df, depth=9).collect()
    suffix_by_rank = {
        rank: strings[row.string][offset : offset + 9]
        for row in rows
        for offset, rank in enumerate(row.ranks)
    }
    suffixes = [
        symbols[offset : offset + 9]
        for symbols in strings
        for offset in range(len(symbols))
    ]
    assert [suffix_by_rank[rank] for rank in sorted(suffix_by_rank)] == sorted(suffixes)
    assert (
        max(Counter(rank >> 32 for rank in suffix_by_rank).values())
        < len(suffix_by_rank) / 20
    )
    # The sample (2/3 of the suffixes) is shuffled four times; the merge shuffles all suffixes twice.
    assert metrics["rows_shuffled"] < 5 * len(suffixes)


def test_duplicate_passages_are_sorted_once_and_all_removed(spark):
    passage = generate_text("passage")
    rows = [(n % 5 or None, passage) for n in range(30)]
    rows += [(1, f"<{passage[100:330]}>"), (2, None), (3, ""), (None, None)]
    with mock.patch.object(
        repeats, "adjacent_prefixes", wraps=repeats.adjacent_prefixes
    ) as adjacent_prefixes_spy:
        assert_repeats_removed(spark, rows)
    assert adjacent_prefixes_spy.call_args.args[0].count() == 2


def test_duplicate_span_boundaries_avoid_per_window_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passages = [generate_text(n, 500)[:2_100] for n in range(20)] * 2
    texts = [
        generate_text(-n, 100) + text + generate_text(n + 0.5, 100)
        for n, text in enumerate(passages, 1)
    ]
    with costs(spark) as metrics:
        assert_repeats_removed(spark, list(enumerate(texts)), length=2_000)
    assert metrics["rows_shuffled"] < 200 * len(texts)


def test_deduplication_is_byte_exact_for_frequent_and_periodic_text(spark):
    common_passage = generate_text("common")[:230]
    texts = [
        generate_text(n, 12) + common_passage + generate_text(-n, 12)
        for n in range(1, 200)
    ]
    texts += [
        generate_text(n + 0.5, 12) + generate_text(f"pair {n // 2}")[:215] + str(n)
        for n in range(40)
    ]
    texts += [
        f"<{(unit * size)[:size]}>" for unit in ("-", "ab ") for size in (199, 201, 900)
    ]
    with mock.patch.object(
        repeats, "_single_windows", wraps=repeats._single_windows
    ) as single_windows_spy:
        assert_repeats_removed(spark, list(enumerate(texts)))
    regular_count, skewed_count = (
        call.args[0].count() for call in single_windows_spy.call_args_list
    )
    assert regular_count > 0 and skewed_count >= 199


def test_texts_shorter_than_window_are_unchanged(spark):
    assert_repeats_removed(
        spark, [(1, "x" * 199), (1, "x" * 199), (None, ""), (2, None)]
    )
