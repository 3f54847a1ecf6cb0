"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates each
function's accuracy from their agreement (Dawid and Skene, 1979), which turns the votes into a
probability that the document is good. A linear model on hashed tokens is then trained on these
soft labels, so it generalises beyond the signals that the labelling functions use.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.algorithms.groups import repartition_by_keys
from quakelake.llm import text as T
from quakelake.llm.linear_scorer import LinearScorer
from quakelake.llm.sampling import bounded_sample
from quakelake.scratch import materialize

BAD, GOOD, ABSTAIN = 0, 1, 2

# Number of hash slots reserved for binned features, and their value, similar to a common token's.
_BIN_SLOTS, _BIN_VALUE = 1_024, 0.3

# The most frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    *"the of and to a in is that for it was on with as".split(),
    *"de la le et les des en un du une que est pour dans".split(),
    *"der die und den von zu das mit sich auf für ist im ein".split(),
    *"el y los del se las por con no una su para al".split(),
)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes according to whether a text metric is in the `bad` or `good` range.

    Bounds are inclusive. The function abstains if the metric is null or outside both ranges.
    """

    name: str
    measure: Callable[[Column, Column], Column]
    bad: tuple[float, float] | None = None
    good: tuple[float, float] | None = None

    def vote(self, text: Column, words: Column) -> Column:
        """Return `BAD`, `GOOD` or `ABSTAIN` for the text."""

        def vote_by_range(value: Column) -> Column:
            ranges = ((BAD, self.bad), (GOOD, self.good))
            votes = [
                F.when(value.between(*bounds), vote)
                for vote, bounds in ranges
                if bounds
            ]
            return F.coalesce(*votes, F.lit(ABSTAIN))

        return T.let(self.measure(text, words), vote_by_range)


def _matches_per_word(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, words: F.try_divide(
        F.size(T.extract_matches(text, pattern)), F.size(words)
    )


def _count_function_words(text: Column, words: Column) -> Column:
    """Count distinct function words. Return null for a low count in a text too short to expect any."""
    count = F.size(
        F.array_intersect(words, F.split(F.lit(" ".join(FUNCTION_WORDS)), " "))
    )
    return F.when((F.size(words) >= 20) | (count > 1), count)


def _lexical_diversity(text: Column, words: Column) -> Column:
    """Estimate the Heaps' law exponent: near 0.9 for prose of any length, lower if repetitive."""
    return F.try_divide(F.log(F.size(F.array_distinct(words))), F.log(F.size(words)))


def _uppercase_ratio(text: Column, words: Column) -> Column:
    return F.try_divide(T.count_chars(text, r"\p{Lu}"), F.length(text))


PROSE_LABELLING_FUNCTIONS = (
    LabellingFunction("length", lambda text, words: F.size(words), bad=(0, 3)),
    LabellingFunction(
        "function_words", _count_function_words, bad=(0, 1), good=(4, np.inf)
    ),
    LabellingFunction("variety", _lexical_diversity, bad=(0, 0.75)),
    LabellingFunction(
        "symbols", _matches_per_word(f"{T.SYMBOL_PATTERN}+"), bad=(0.1, np.inf)
    ),
    LabellingFunction(
        "clutter",
        _matches_per_word(r"[\p{Punct}&&[^.,'-]]+"),
        bad=(0.3, np.inf),
        good=(0, 0.1),
    ),
    LabellingFunction("capitals", _uppercase_ratio, bad=(0.35, 1)),
    LabellingFunction(
        "sentences",
        _matches_per_word(r"[.?!](?<=\p{L}.)(?!\S)"),
        bad=(0, 0.005),
        good=(0.02, 0.3),
    ),
)


def apply_labelling_functions(
    labelling_functions: Sequence[LabellingFunction],
) -> Column:
    """Return an array with each labelling function's vote on the `text` column."""
    text = T.text_or_empty()
    return T.let(
        T.split_words(text),
        lambda words: F.array(*[lf.vote(text, words) for lf in labelling_functions]),
    )


@dataclass(frozen=True)
class LabelModel:
    """A Dawid-Skene model with a class `prior` and P(vote | class) in `chances[function, vote, class]`."""

    prior: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_counts: Mapping[tuple[int, ...], int],
        tolerance: float = 1e-9,
        max_iterations: int = 100_000,
    ) -> "LabelModel":
        """Run expectation-maximisation on the document counts for each combination of votes.

        Documents with any `BAD` vote are initialised as bad. Pseudo-counts favour correct votes,
        which prevents label switching when one class is absent from the data.
        """
        one_hot_votes = np.eye(3)[np.array(list(vote_counts))]
        counts = np.array(list(vote_counts.values()), dtype=float)[:, None]
        has_bad_vote = one_hot_votes[:, :, BAD].any(axis=1)
        posterior = np.stack([has_bad_vote, ~has_bad_vote], axis=1).astype(float)
        pseudo_counts = np.array([[2.0, 0.1], [0.1, 2.0], [1.0, 1.0]])
        for _ in range(max_iterations):
            class_counts = posterior * counts
            confusion_counts = (
                np.einsum("plv,pc->lvc", one_hot_votes, class_counts) + pseudo_counts
            )
            prior = (class_counts.sum(axis=0) + 1) / (counts.sum() + 2)
            model = cls(
                prior, confusion_counts / confusion_counts.sum(axis=1, keepdims=True)
            )
            log_joint = np.log(prior) + np.einsum(
                "plv,lvc->pc", one_hot_votes, np.log(model.chances)
            )
            new_posterior = np.exp(
                log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            )
            if np.abs(new_posterior - posterior).max() < tolerance:
                return model
            posterior = new_posterior
        raise RuntimeError(f"The label model did not settle in {max_iterations} passes")

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        joint = (self.chances * self.prior)[:, [BAD, GOOD]]
        return (joint[:, BAD, BAD] + joint[:, GOOD, GOOD]) / joint.sum(axis=(1, 2))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_likelihood_ratios = np.log(
            self.chances[:, :, GOOD] / self.chances[:, :, BAD]
        ).tolist()
        log_odds = F.aggregate(
            F.zip_with(
                F.lit(log_likelihood_ratios),
                votes,
                lambda ratios, vote: F.get(ratios, vote),
            ),
            F.lit(float(np.log(self.prior[GOOD] / self.prior[BAD]))),
            lambda acc, x: acc + x,
        )
        return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear `scorer` on hashed tokens, and the label model (`labels`) used to train it.

    If fitted on empty input, `labels` is None and every text with at least one word scores 0.5.
    """

    labels: LabelModel | None
    scorer: LinearScorer
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = PROSE_LABELLING_FUNCTIONS,
        sample_rows: int = 10_000,
        hash_bits: int = 14,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit the label model to all documents, and the scorer to at most `sample_rows` of them.

        The sample is deduplicated by text.
        """
        docs = docs.select("doc_id", "text")
        n_features = _BIN_SLOTS + (1 << hash_bits)
        vote_counts = (
            docs.groupBy(apply_labelling_functions(labelling_functions))
            .count()
            .collect()
        )
        if not vote_counts:
            return cls(None, LinearScorer(np.zeros(n_features)), hash_bits)
        label_model = LabelModel.fit(
            {tuple(votes): count for votes, count in sorted(vote_counts)}
        )

        sample = repartition_by_keys(
            bounded_sample(docs, sample_rows, seed).select("text").distinct(), "text"
        )
        examples = sample.select(
            F.xxhash64("text").alias("row"),
            _hashed_features(hash_bits).alias("features"),
            label_model.posterior(apply_labelling_functions(labelling_functions)).alias(
                "label"
            ),
        )
        return cls(
            label_model, LinearScorer.fit(materialize(examples), n_features), hash_bits
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's `doc_id`, `score` in [0, 1], and a `kept` flag for `score >= threshold`.

        Rows are scored independently on their full text, so duplicates get the same score and ids
        may be null. Text with no words, including null or empty text, scores 0.
        """
        probability = self.scorer.probability(_hashed_features(self.hash_bits))
        score = F.when(T.text_or_empty().rlike(T.WORD_PATTERN), probability).otherwise(
            0.0
        )
        scored = docs.select("doc_id", score.alias("score"))
        return scored.withColumn("kept", F.col("score") >= threshold)


def _hashed_features(hash_bits: int) -> Column:
    """Build hashed word and punctuation frequencies for `text`, plus three extra hashed features.

    The frequencies sum to 1. The extra features are a bias term and the binned length and lexical
    diversity, which normalised frequencies do not capture.
    """

    def hash_features(
        names: Column, offset: int, n_features: int, value: Column
    ) -> Column:
        def hash_feature(name: Column) -> Column:
            feature_idx = offset + F.pmod(F.hash(name), F.lit(n_features))
            return F.struct(feature_idx.alias("slot"), value.alias("value"))

        return F.transform(names, hash_feature)

    def build_features(tokens: Column) -> Column:
        length_bin = F.format_string("length %s", F.floor(F.log2(F.size(tokens) + 1)))
        diversity_bin = F.format_string(
            "variety %s", F.floor(10 * _lexical_diversity(F.col("text"), tokens))
        )
        return F.concat(
            hash_features(
                F.array(F.lit("constant"), length_bin, diversity_bin),
                0,
                _BIN_SLOTS,
                F.lit(_BIN_VALUE),
            ),
            hash_features(tokens, _BIN_SLOTS, 1 << hash_bits, 1 / F.size(tokens)),
        )

    return T.let(
        T.extract_matches(T.text_or_empty(), r"[^\s\p{Punct}]+|\p{Punct}+"),
        build_features,
    )
