"""Test the quality rule cascade. All low-quality and offensive texts here are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quakelake.llm import queries
from quakelake.llm.quality_rules import PROSE_RULES, Cascade, QualityRule, RuleStats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    collect_retained_rows,
    generate_text,
    split_words,
)

LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 11)} {generate_text(3, 78)} {generate_text(2, 11)}",
    "repeated_lines": generate_text(4, 200) + "\nHome" * 4,
    "many_symbols": " | ".join(split_words(generate_text(5))),
    "odd_word_length": " ".join(word * 4 for word in split_words(generate_text(6))),
    "shouting": generate_text(7).upper(),
    "few_letters": " ".join(map(str, range(1_000, 1_080))),
    "blocked_words": f"Idiot, {generate_text(8)} stupid MORON.",
}
# Boundary cases: each text only just passes a rule's threshold.
BORDERLINE_TEXTS = [
    generate_text(9, 10),
    f"{generate_text(2, 10)} {generate_text(3, 80)} {generate_text(2, 10)}",
    generate_text(10, 100) + "#" * 10,
    f"Idiot, {generate_text(11)} stupid scumble.",
]


def make_cascade(*rules: QualityRule) -> Cascade:
    return Cascade(tuple(RuleStats(rule, 1, 0) for rule in rules))


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def test_rules_reject_low_quality_texts_and_accept_borderline_texts(spark):
    docs_df = documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), *BORDERLINE_TEXTS])
    )
    expected_reasons = [*LOW_QUALITY_TEXTS, *[None] * len(BORDERLINE_TEXTS)]
    assert count_row_occurrences(make_cascade(*PROSE_RULES).judge(docs_df)) == Counter(
        enumerate(expected_reasons)
    )


def test_orders_rules_by_marginal_rejections_per_unit_cost(spark):
    def slow_predicate(text):
        return F.sha2(F.repeat(text, 20_000), 512) > "0"

    rules = [
        QualityRule("never", lambda text, words: F.size(words) < 0),
        QualityRule(
            "slow twin", lambda text, words: slow_predicate(text) & text.startswith("0")
        ),
        QualityRule(
            "slow", lambda text, words: slow_predicate(text) & text.startswith("1")
        ),
        QualityRule("quick", lambda text, words: text.startswith("0")),
    ]
    docs_df = documents(
        spark, [(n, f"{'0012'[n % 4]} {generate_text(n, 10)}") for n in range(400)]
    )
    steps = Cascade.fit(docs_df, rules, sample_rows=60).steps
    assert [step.rule.name for step in steps[:2]] == ["quick", "slow"]
    assert (
        0.3 < steps[0].rejection < 0.7 and steps[0].nanoseconds < steps[1].nanoseconds
    )


def test_cascade_short_circuits_after_rejection(spark):
    first_rule = QualityRule("short", lambda text, words: F.size(words) < 2)
    second_rule = QualityRule(
        "fragile", lambda text, words: F.assert_true(F.size(words) >= 2).isNotNull()
    )
    result_df = make_cascade(first_rule, second_rule).judge(
        documents(spark, [(1, "one"), (2, "two words")])
    )
    assert count_row_occurrences(result_df) == Counter([(1, "short"), (2, None)])


def test_edge_case_rows_are_filtered_independently(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    expected = Counter(row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 10)
    assert (
        collect_retained_rows(Cascade.fit(docs_df).keep(docs_df), docs_df) == expected
    )
    assert Cascade.fit(documents(spark)).keep(documents(spark)).isEmpty()
    assert Cascade.fit(docs_df, rules=[]).keep(docs_df).count() == len(EDGE_CASE_ROWS)


def test_quality_metrics_match_python_reference(spark, sample_dir, tmp_path):
    sample_texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    rows = [
        *enumerate(
            [
                *sample_texts[:300],
                *LOW_QUALITY_TEXTS.values(),
                *BORDERLINE_TEXTS,
                "a a a a a a b",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_rows = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert Counter(row[:7] for row in result_rows) == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in result_rows)


def test_rules_agree_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter("toxic = 0")
    result_df = queries.quality_verdicts(spark, sample_dir)
    confusion_matrix = count_row_occurrences(
        result_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
        and confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    )
