"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re
from collections import Counter

import pytest

from quakelake.llm import decontamination
from quakelake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    items,
    collect_retained_rows,
    generate_text,
)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


@pytest.mark.parametrize("percent, broadcast_rows", [(80, 10_000), (50, 0)])
def test_find_contamination_matches_brute_force(spark, percent, broadcast_rows):
    rng = random.Random(0)
    item_rows = [
        (size, generate_text(f"item {size}", size))
        for size in (3, 5, 6, 9, 14, 19, 37, 54, 300)
    ]
    item_rows += [
        item_rows[4],
        (None, item_rows[5][1]),
        (20, None),
        (21, "?!"),
        (22, LONG_TEXT[-200:]),
    ]
    doc_rows = [(500, item_rows[0][1].upper()), *EDGE_CASE_ROWS]
    for doc_id in range(300):
        excerpt = rng.choice(item_rows[:9])[1].split()
        excerpt = excerpt[: round(len(excerpt) * rng.uniform(0.7, 1.2))]
        if doc_id % 3 == 0:
            excerpt.insert(
                rng.randrange(len(excerpt)), generate_text(f"aside {doc_id}", 40)
            )
        doc_rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 50, 2_000]))} {',\n'.join(excerpt)}",
            )
        )

    shingled_items = [
        (item_id, shingles(text)) for item_id, text in item_rows if shingles(text)
    ]
    expected = {
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in [
            (doc_id, shingles(text)) for doc_id, text in doc_rows
        ]
        for item_id, item_shingles in shingled_items
        if 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    }
    assert {500, 903} < {row[0] for row in expected}
    assert min(row[4] for row in expected) == percent / 100
    matches_df = find_contamination(
        documents(spark, doc_rows),
        items(spark, item_rows),
        percent / 100,
        broadcast_rows=broadcast_rows,
    )
    assert count_row_occurrences(matches_df) == Counter(expected)


def test_signatures_exclude_shared_template(spark):
    template = generate_text("template", 40)
    items_df = items(
        spark,
        [(n, f"{template} {generate_text(f'question {n}', 12)}") for n in range(50)],
    )
    signatures_df = decontamination._build_item_signatures(
        items_df, threshold=0.8, width=5, broadcast_rows=0
    )
    posting_counts = Counter(
        value for row in signatures_df.collect() for value in row.signature
    )
    assert set(posting_counts.values()) == {1}

    doc_rows = [
        (n, f"{generate_text(n)} {template} {generate_text(f'question {n}', 12)}")
        for n in range(45, 90)
    ]
    matches_df = find_contamination(documents(spark, doc_rows), items_df)
    assert count_row_occurrences(matches_df, "doc_id", "item_id") == Counter(
        (n, n) for n in range(45, 50)
    )


def test_finds_template_heavy_and_duplicate_items(spark):
    template = generate_text("template", 40)
    question = generate_text("question", 20)
    item_rows = [
        (n, f"{template} {generate_text(f'ending {n}', n)}") for n in range(1, 13)
    ]
    item_rows += [(n, question) for n in (20, 21, 22)]
    docs_df = documents(
        spark, [(1, f"{generate_text(1)} {template} {generate_text(2)} {question}")]
    )
    matches_df = find_contamination(docs_df, items(spark, item_rows))
    assert count_row_occurrences(matches_df, "item_id") == Counter(
        (n,) for n in [*range(1, 10), 20, 21, 22]
    )


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    leaked_texts = [generate_text(seed) for seed in ("unnamed", "one of two")]
    items_df = items(spark, [(1, text[:150]) for text in leaked_texts])
    expected = Counter(row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts)
    assert (
        collect_retained_rows(drop_contaminated(docs_df, items_df), docs_df) == expected
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert collect_retained_rows(
        drop_contaminated(docs_df, items(spark)), docs_df
    ) == Counter(EDGE_CASE_ROWS)
    assert find_contamination(
        documents(spark), items(spark, [(1, generate_text(1))])
    ).isEmpty()
