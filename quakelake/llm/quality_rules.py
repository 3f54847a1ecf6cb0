"""Quality rules, run as a cascade that short-circuits at the first rule to reject a document.

Rules are profiled on a sample and ordered by rejection rate per unit cost, highest first. The
order affects only performance, not which documents are kept. Everything runs in the JVM.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quakelake.llm import text as T
from quakelake.llm.sampling import bounded_sample

# Size of the word n-grams used to measure repetition.
REPEAT_WIDTH = 5

# Common English insults, in alphabetical order.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "stupid",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A named predicate on a text and its words. True rejects the document; null counts as false."""

    name: str
    rejects: Callable[[Column, Column], Column]


def too_few_words(min_words: int = 10) -> QualityRule:
    """Reject texts with fewer than `min_words` words."""
    return QualityRule("too_few_words", lambda text, words: F.size(words) < min_words)


def repeated_passages(max_percent: int = 20) -> QualityRule:
    """Reject texts in which more than `max_percent` of the words are in repeated n-grams."""
    return QualityRule(
        "repeated_passages",
        lambda _, words: _exceeds_percent(
            T.count_repeated_words(words, REPEAT_WIDTH), max_percent, words
        ),
    )


def repeated_lines(max_percent: int = 50) -> QualityRule:
    """Reject texts in which more than `max_percent` of the non-blank lines repeat an earlier one."""

    def has_too_many_duplicates(lines: Column) -> Column:
        return _exceeds_percent(T.count_duplicates(lines), max_percent, lines)

    return QualityRule(
        "repeated_lines",
        lambda text, words: T.let(T.non_blank_lines(text), has_too_many_duplicates),
    )


def many_symbols(max_per_100_words: int = 10) -> QualityRule:
    """Reject texts with a high symbol-to-word ratio, such as markup, menus and spam."""
    return QualityRule(
        "many_symbols",
        lambda text, words: _exceeds_percent(
            T.count_chars(text, T.SYMBOL_PATTERN), max_per_100_words, words
        ),
    )


def odd_word_length(min_length: float = 2.5, max_length: float = 15.0) -> QualityRule:
    """Reject texts whose mean word length is outside the expected range for prose."""
    return QualityRule(
        "odd_word_length",
        lambda text, words: ~F.try_divide(T.word_chars(words), F.size(words)).between(
            min_length, max_length
        ),
    )


def shouting(max_ratio: float = 0.5) -> QualityRule:
    """Reject texts in which more than `max_ratio` of the word characters are uppercase."""
    return QualityRule(
        "shouting",
        lambda text, words: T.count_chars(text, r"\p{Lu}")
        > max_ratio * T.word_chars(words),
    )


def few_letters(max_percent: int = 50) -> QualityRule:
    """Reject texts in which too many words contain no letters, such as tables and data dumps."""

    def rejects(text: Column, words: Column) -> Column:
        non_alpha_words = F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        return _exceeds_percent(F.size(non_alpha_words), max_percent, words)

    return QualityRule("few_letters", rejects)


def blocked_words(
    blocklist: Sequence[str] = INSULTS, min_matches: int = 3, max_percent: int = 1
) -> QualityRule:
    """Reject texts whose blocklist matches reach `min_matches` and exceed `max_percent` of the words.

    Matching is case-insensitive.
    """
    pattern = (
        rf"(?iu)(?<![\p{{L}}])(?:{'|'.join(map(re.escape, blocklist))})(?!\p{{L}})"
    )

    def rejects(text: Column, words: Column) -> Column:
        n_matches = F.size(T.extract_matches(text, pattern)) if blocklist else F.lit(0)
        return T.let(
            n_matches,
            lambda n: (n >= min_matches) & _exceeds_percent(n, max_percent, words),
        )

    return QualityRule("blocked_words", rejects)


# Baseline rules for any corpus, and the default rule set for prose.
BASE_RULES = (too_few_words(), repeated_passages())
PROSE_RULES = (
    *BASE_RULES,
    repeated_lines(),
    many_symbols(),
    odd_word_length(),
    shouting(),
    few_letters(),
    blocked_words(),
)


@dataclass(frozen=True)
class RuleStats:
    """A rule, with its mean runtime and rejection rate on sampled texts that pass earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejection: float


@dataclass(frozen=True)
class Cascade:
    """A sequence of quality rules in evaluation order.

    Rows are evaluated independently on their full text, so duplicates get the same result and ids
    may be null. Null or empty text is treated as having no words.
    """

    steps: tuple[RuleStats, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[QualityRule] = PROSE_RULES,
        sample_rows: int = 1_000,
        seed: int = 0,
    ) -> "Cascade":
        """Order the rules by rejection rate per unit cost on at most `sample_rows` documents.

        Each rule is chosen greedily on the documents that pass the earlier rules, so redundant
        rules move towards the end. Ties go to the cheaper rule.
        """
        sample = bounded_sample(docs.select("doc_id", "text"), sample_rows, seed)
        outcomes = _profile_rules(sample, rules) if rules else []
        remaining_rules = dict(enumerate(rules))
        steps = []
        while remaining_rules:
            candidates = {
                i: _estimate_rule_stats(rule, i, outcomes)
                for i, rule in remaining_rules.items()
            }
            best_idx = max(candidates, key=lambda i: _rule_priority(candidates[i]))
            steps.append(candidates[best_idx])
            outcomes = [
                outcome for outcome in outcomes if not outcome.rejected[best_idx]
            ]
            del remaining_rules[best_idx]
        return cls(tuple(steps))

    def first_rejection(self, text: Column, words: Column) -> Column:
        """Return the name of the first rule to reject the text, or null. Later rules are skipped."""
        names = [
            F.when(step.rule.rejects(text, words), step.rule.name)
            for step in self.steps
        ]
        return F.coalesce(*names, F.lit(None).cast("string"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and first failed rule (`rejected_by`), null if all pass."""
        return docs.select("doc_id", self._rejected_by().alias("rejected_by"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, preserving all columns."""
        return docs.filter(self._rejected_by().isNull())

    def _rejected_by(self) -> Column:
        text = T.text_or_empty()
        return T.let(
            T.split_words(text), lambda words: self.first_rejection(text, words)
        )


def _exceeds_percent(count: Column, percent: int, elements: Column) -> Column:
    return 100 * count.cast("long") > percent * F.size(elements).cast("long")


def _profile_rules(sample: DataFrame, rules: Sequence[QualityRule]) -> list[Row]:
    """Return the row count (`texts`) and per-rule `nanoseconds` for each combination of results."""
    text = T.text_or_empty()
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def time_rule(rule: QualityRule, words: Column) -> Column:
        rejected = F.coalesce(rule.rejects(text, words), F.lit(False))
        return F.struct(
            nano_time.alias("began"),
            rejected.alias("rejected"),
            nano_time.alias("ended"),
        )

    runs = T.let(
        T.split_words(text),
        lambda words: F.array(*[time_rule(rule, words) for rule in rules]),
    )
    elapsed_ns = [
        F.sum(F.col("runs")[i].ended - F.col("runs")[i].began)
        for i in range(len(rules))
    ]
    return (
        sample.select(runs.alias("runs"))
        .groupBy(F.col("runs.rejected").alias("rejected"))
        .agg(F.count("*").alias("texts"), F.array(*elapsed_ns).alias("nanoseconds"))
        .collect()
    )


def _estimate_rule_stats(
    rule: QualityRule, rule_idx: int, outcomes: Sequence[Row]
) -> RuleStats:
    n_texts = sum(outcome.texts for outcome in outcomes) or 1
    n_rejected = sum(
        outcome.texts for outcome in outcomes if outcome.rejected[rule_idx]
    )
    elapsed_ns = sum(outcome.nanoseconds[rule_idx] for outcome in outcomes)
    return RuleStats(rule, max(elapsed_ns / n_texts, 1.0), n_rejected / n_texts)


def _rule_priority(stats: RuleStats) -> tuple[float, float]:
    return stats.rejection / stats.nanoseconds, -stats.nanoseconds
