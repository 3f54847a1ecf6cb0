"""Column expressions for word splitting, shingling and repetition metrics.

Spark re-evaluates any expression referenced inside a lambda function once per element. Arrays
accessed from a lambda function are therefore bound with `let` first.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are common in markup, menus and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches from left to right, or one capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return extract_matches(text, WORD_PATTERN)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_chars(text: Column, character_class: str) -> Column:
    """Count the characters that match a regex character class such as `[0-9]`."""
    return F.length(F.array_join(extract_matches(text, f"{character_class}+"), ""))


def joined(*words: Column) -> Column:
    """Join words with single spaces."""
    return F.concat_ws(" ", *words)


def shingles(
    words: Column, width: int, combine: Callable[..., Column] = joined
) -> Column:
    """Combine each sliding window of `width` words into one value, keeping duplicates.

    Fewer than `width` words produce one null-padded shingle, and an empty array produces none.
    """

    def build_shingles(bound_words: Column) -> Column:
        first_words = F.slice(
            bound_words, 1, F.greatest(F.size(bound_words) - (width - 1), F.lit(1))
        )
        return F.transform(
            first_words,
            lambda word, i: combine(
                word, *[F.get(bound_words, i + k) for k in range(1, width)]
            ),
        )

    return let(words, build_shingles)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (e.g. a running sum or max) in log n stride-doubling passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(F.get(acc, i - stride), value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(bound_values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), bound_values, scan_step)

    return let(values, scan)


def word_chars(words: Column) -> Column:
    """Return the total number of code points in the words."""
    return F.length(F.array_join(words, ""))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of length `width` that occur more than once.

    Most texts have no duplicate n-grams, which a hash check confirms cheaply. For the rest, the
    n-grams themselves are sorted so that duplicates are adjacent.
    """

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                F.get(ngrams, i - 1).words, F.get(ngrams, i + 1).words
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated(bound_words: Column) -> Column:
        ngrams = F.transform(
            shingles(bound_words, width),
            lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start")),
        )
        count = let(
            let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return F.when(
            count_duplicates(shingles(bound_words, width, F.xxhash64)) > 0, count
        ).otherwise(0)

    return let(words, count_repeated)
