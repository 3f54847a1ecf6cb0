"""Detect credentials in text using known patterns and a token randomness score.

Two character-level Markov models are trained on labelled samples, one on random strings and one
on ordinary identifiers. A long token is flagged as a secret if it is much more likely under the
first model than the second. A scan is a single projection in the JVM and needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm import text as T
from quakelake.llm.sampling import bounded_sample


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule: flags `regex` matches whose `group` has at least `least_length` characters."""

    kind: str
    regex: str
    group: int = 0
    least_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# Candidate tokens for the models to score: long runs of standard or URL-safe Base64 characters.
RANDOM_TOKEN_PATTERN = SecretPattern(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
)

# The models' alphabet, grouped by character class. The first is the start-of-token marker.
_CHAR_CLASSES = (
    "^",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    character: members for members in _CHAR_CLASSES for character in members
}
# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_SMOOTHING_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for all character transitions."""

    ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on rows with a `token` and an `is_random` label.

        Rows containing nulls and characters outside the Base64 alphabets are ignored. If either
        label has no samples, the model classifies no token as random.
        """
        transitions = samples.select(
            "is_random", F.explode(_steps(F.col("token"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            prev_idx, next_idx = divmod(transition, len(_ALPHABET))
            counts[is_random][_ALPHABET[prev_idx], _ALPHABET[next_idx]] = count
        if not all(counts.values()):
            return cls((0.0,) * len(_ALPHABET) ** 2)
        p_random = _transition_probabilities(counts[True])
        p_ordinary = _transition_probabilities(counts[False])
        return cls(tuple(math.log(p / q) for p, q in zip(p_random, p_ordinary)))

    def log_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio (random string vs. identifier), in nats."""
        ratios = F.from_json(F.lit(str(list(self.ratios))), "array<double>")
        return F.aggregate(
            _steps(token), F.lit(0.0), lambda acc, i: acc + F.get(ratios, i)
        )


def generate_training_samples(
    docs: DataFrame, sample_rows: int = 1_000, tokens_per_row: int = 50, seed: int = 0
) -> DataFrame:
    """Generate synthetic training data from at most `sample_rows` unlabelled documents.

    Ordinary tokens are corpus words joined in common identifier styles. Random tokens are
    digests of those words in common key encodings.
    """
    sample = bounded_sample(docs.select("doc_id", "text"), sample_rows, seed)
    words = T.extract_matches(
        T.text_or_empty(), r"(?<![\p{L}\p{N}])[A-Za-z][a-z]+(?![\p{L}\p{N}])"
    )
    phrases = T.shingles(F.slice(words, 1, tokens_per_row), 3)
    phrases = sample.select(F.explode(phrases).alias("phrase"))

    phrase = F.lower("phrase")
    camel = F.translate(F.initcap(phrase), " ", "")
    snake = F.translate(phrase, " ", "_")
    suffix = F.pmod(F.hash(phrase), F.lit(2_100)).cast("string")
    identifiers = [
        *[F.translate(phrase, " ", separator) for separator in ("", "-", "/")],
        *[
            camel,
            snake,
            F.upper(snake),
            F.concat(camel, suffix),
            F.concat_ws("_", snake, suffix),
        ],
    ]
    digest = F.substring(F.sha2(phrase, 256), 1, 48)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    keys = [digest, base64, F.translate(base64, "+/", "-_")]
    keys += [base62, F.upper(base62), F.lower(base62)]

    def make_sample(styles: list[Column], is_random: bool) -> Column:
        token = F.get(
            F.array(*styles), F.pmod(F.hash(F.lit(seed), phrase), F.lit(len(styles)))
        )
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(make_sample(identifiers, False), make_sample(keys, True)))
    )


@dataclass(frozen=True)
class SecretScanner:
    """Finds matches of `patterns`, plus tokens that the `model` classifies as random.

    A token must contain a letter and have a log-likelihood ratio of at least `least_ratio` nats in
    total and `least_rate` per character. Tokens contained in a pattern match are skipped. Each row
    is scanned independently and in full, so duplicate rows and null ids need no special handling.
    Null or empty text yields no secrets.
    """

    model: RandomnessModel
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS
    least_ratio: float = 10.0
    least_rate: float = 0.5

    def spans(self, text: Column) -> Column:
        """Return each secret's `kind`, `start` and `end`, sorted by start and then pattern order.

        Positions are zero-based code point offsets, and the end is exclusive.
        """

        def is_random(span: Column) -> Column:
            threshold = F.greatest(
                F.lit(self.least_ratio), self.least_rate * F.length(span.value)
            )
            return span.value.rlike("[A-Za-z]") & (
                self.model.log_ratio(span.value) >= threshold
            )

        def drop_covered_tokens(spans: Column) -> Column:
            def filter_spans(running_max_end: Column) -> Column:
                def should_keep(span: Column, i: Column) -> Column:
                    is_known = span.rank < len(self.patterns)
                    return (
                        is_known | (i == 0) | (F.get(running_max_end, i - 1) < span.end)
                    )

                return F.filter(spans, should_keep)

            return T.let(T.prefix_scan(spans.end, F.greatest), filter_spans)

        known_spans = [
            _find_spans(text, pattern, rank)
            for rank, pattern in enumerate(self.patterns)
        ]
        random_spans = F.filter(
            _find_spans(text, RANDOM_TOKEN_PATTERN, len(self.patterns)), is_random
        )
        return F.transform(
            T.let(
                F.sort_array(F.concat(*known_spans, random_spans)), drop_covered_tokens
            ),
            lambda span: F.struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            ),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `spans` of detected secrets for each row."""
        return docs.select("doc_id", self.spans(T.text_or_empty()).alias("spans"))

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret in `text` with `mask`, using a single mask for overlapping ones."""
        text = F.col("text")

        def mask_spans(spans: Column) -> Column:
            def split_on_secrets(characters: Column) -> Column:
                return F.zip_with(
                    F.array_prepend(T.prefix_scan(spans.end, F.greatest), 0),
                    F.array_append(spans.start, F.size(characters)),
                    lambda start, end: F.when(
                        start <= end,
                        F.array_join(F.slice(characters, start + 1, end - start), ""),
                    ),
                )

            segments = T.let(T.extract_matches(text, "(?s)."), split_on_secrets)
            return F.when(F.size(spans) > 0, F.array_join(segments, mask)).otherwise(
                text
            )

        return docs.withColumn("text", T.let(self.spans(T.text_or_empty()), mask_spans))


def _find_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return a pattern's spans. End offsets are the cumulative lengths of the gaps and matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        offsets = F.zip_with(
            matches,
            T.prefix_scan(lengths, add),
            lambda match, end: F.array(end - F.length(match), end),
        )
        spans = F.zip_with(
            offsets,
            (
                T.extract_matches(text, pattern.regex, pattern.group)
                if pattern.group
                else matches
            ),
            lambda bounds, value: F.struct(
                bounds[0], F.lit(rank), bounds[1], F.lit(pattern.kind), value
            ),
        ).cast(_SPANS_SCHEMA)
        valid_spans = F.filter(
            spans, lambda span: F.length(span.value) >= pattern.least_length
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return T.let(T.extract_matches(text, pattern.regex), locate_matches)


def _steps(token: Column) -> Column:
    """Return the transition into each character as an index in the flattened transition matrix."""

    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * len(_ALPHABET)
            + code,
        )

    characters = T.extract_matches(token, "[A-Za-z0-9+/_-]")
    return T.let(
        F.transform(characters, lambda c: F.instr(F.lit(_ALPHABET), c) - 1),
        encode_transitions,
    )


def _transition_probabilities(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Return character transition probabilities, smoothed towards the class-level estimates."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_totals[_CHAR_TO_CLASS[prev_char]] += count
        class_pair_counts[_CHAR_TO_CLASS[prev_char], _CHAR_TO_CLASS[next_char]] += count

    def estimate_prob(prev_char: str, next_char: str) -> float:
        source = _CHAR_TO_CLASS[prev_char]
        target = _CHAR_TO_CLASS[next_char]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        prior = class_prob / len(target)
        char_prob = (counts[prev_char, next_char] + prior) / (
            char_totals[prev_char] + 1
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * prior + (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
        )

    return [
        estimate_prob(prev_char, next_char)
        for prev_char, next_char in product(_ALPHABET, repeat=2)
    ]
