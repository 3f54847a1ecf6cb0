"""Test water-filling allocation and document resampling."""

from collections import Counter, defaultdict

import pytest

from quakelake.llm import queries
from quakelake.llm.mixing import (
    Mix,
    assign_round_robin_weights,
    document_sizes,
    water_fill,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_retained_rows,
    generate_text,
    split_words,
)


@pytest.mark.parametrize(
    "words, targets",
    [
        (16, [10, 4, 2, 0]),
        # The first source hits its cap immediately, and its excess then saturates the second.
        (400, [20, 200, 180, 0]),
        (10_000, [20, 200, 2_000, 0]),
    ],
)
def test_water_fill_redistributes_excess_by_weight(spark, words, targets):
    rows = [(1, 10, 5.0), (2, 100, 2.0), (3, 1_000, 1.0), (4, 50, 0.0)]
    sources_df = spark.sql(
        f"FROM VALUES {str(rows)[1:-1]} AS t(source, source_size, weight)"
    )
    allocations_df = water_fill(
        sources_df.withColumn("weight", sources_df.weight.cast("double")), words, 2
    )
    assert [
        row.target for row in allocations_df.orderBy("source").collect()
    ] == pytest.approx(targets)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a10", "a2", "\uffff", "\N{GRINNING FACE}", None]
    docs_df = documents(spark, [(1, "text", source) for source in sources * 2])
    assert dict(assign_round_robin_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_sampled_source_size_is_within_half_a_document_of_target(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    first_rows = [rows_by_source[source][0] for source in sorted(rows_by_source)]
    weights = [(5, 2, 1)[i % 3] for i in range(len(first_rows))]
    water_level = max(
        first_row.target / weight for first_row, weight in zip(first_rows, weights)
    )
    assert sum(r.target for r in first_rows) == pytest.approx(
        1.5 * sum(r.source_size for r in first_rows)
    )
    for first_row, weight in zip(first_rows, weights):
        rows = rows_by_source[first_row.source]
        assert first_row.source_size == sum(row.size for row in rows)
        assert first_row.target == pytest.approx(
            min(2 * first_row.source_size, water_level * weight)
        )
        assert (
            abs(sum(row.taken for row in rows) - first_row.target)
            <= max(r.size for r in rows) / 2
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_sampling_handles_edge_cases_and_is_deterministic_per_seed(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (n, generate_text(n, 10), "a") for n in range(100)
    ]
    rows += [(200, "", "wordless"), (201, "left out", "unweighted")]
    docs_df = documents(spark, rows)
    sizes_df = document_sizes(docs_df)
    edge_case_word_count = sum(len(split_words(text)) for _, text in EDGE_CASE_ROWS)
    values_sql = f"(NULL, {edge_case_word_count * 2}), ('a', 1500), ('wordless', 1), ('absent', 9)"
    weights_df = spark.sql(f"FROM VALUES {values_sql} AS t(source, weight)")
    scale = (2 * edge_case_word_count + 1_500) / (edge_case_word_count + 1_002)

    mix = Mix.plan(sizes_df, weights_df, scale, max_epochs=2)
    sampled_counts = collect_retained_rows(mix.apply(docs_df), docs_df)
    assert all(
        sampled_counts[row] == 2 * EDGE_CASE_ROWS.count(row)
        for row in EDGE_CASE_ROWS
        if split_words(row[1])
    )
    assert Counter(sampled_counts[n, generate_text(n, 10)] for n in range(100)) == {
        1: 50,
        2: 50,
    }
    assert not sampled_counts[200, ""] and not sampled_counts[201, "left out"]
    assert (
        sum(row.copies for row in mix.account(sizes_df).collect())
        == sampled_counts.total()
    )

    repartitioned_mix = Mix.plan(
        sizes_df.repartition(5), weights_df, scale, max_epochs=2
    )
    assert (
        collect_retained_rows(repartitioned_mix.apply(docs_df), docs_df)
        == sampled_counts
    )
    assert (
        collect_retained_rows(
            Mix.plan(sizes_df, weights_df, scale, 2, seed=1).apply(docs_df), docs_df
        )
        != sampled_counts
    )


def test_empty_corpus_produces_empty_mix(spark):
    sizes_df = document_sizes(documents(spark))
    assert queries.build_production_mix(sizes_df).account(sizes_df).isEmpty()
