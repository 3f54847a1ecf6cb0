"""Test the weakly supervised classifier with simulated labelling functions and held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.llm import tables
from quakelake.llm.quality_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    QualityClassifier,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    """Return a classifier trained on the unlabelled documents."""
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    return QualityClassifier.fit(
        tables.documents(spark, sample_dir).join(labels_df, "doc_id", "anti")
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.65, 0.9]
    true_labels = (rng.random((50_000, 1)) < 0.7).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, 1 - true_labels
    )
    votes[rng.random(votes.shape) < [0.1, 0.5, 0.2, 0.0, 0.7]] = ABSTAIN
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior[GOOD] == pytest.approx(0.7, abs=0.02)

    # The most accurate labelling function outweighs the two least accurate ones.
    conflicting_votes = F.lit([BAD, ABSTAIN, GOOD, GOOD, ABSTAIN])
    odds = 0.7 / 0.3 * 0.05 / 0.95 * 0.75 / 0.25 * 0.65 / 0.35
    posterior = spark.range(1).select(model.posterior(conflicting_votes)).first()[0]
    assert posterior == pytest.approx(odds / (1 + odds), abs=0.05)


def test_predicts_held_out_labels(spark, sample_dir, classifier):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = classifier.score(tables.documents(spark, sample_dir)).join(
        labels_df, "doc_id"
    )
    confusion_matrix = count_row_occurrences(scored_df, "quality", "kept")
    assert (
        confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
        and confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    )
    # An undertrained model would still rank well, but its scores would stay near the prior.
    mean_scores = dict(scored_df.groupBy("quality").avg("score").collect())
    assert mean_scores[0] < 0.15 and mean_scores[1] > 0.95


def test_scores_all_edge_case_rows(spark, classifier):
    scored_rows = classifier.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert Counter((row.doc_id, row.score > 0) for row in scored_rows) == Counter(
        (doc_id, bool(split_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert len({row.score for row in scored_rows if row.doc_id == 905}) == 1


def test_retains_prose_when_trained_on_clean_or_empty_corpus(spark):
    clean_rows = [(n, generate_text(n)) for n in range(100)]
    for training_rows in ([*clean_rows, *EDGE_CASE_ROWS], []):
        classifier = QualityClassifier.fit(
            documents(spark, training_rows), hash_bits=10
        )
        assert count_row_occurrences(
            classifier.score(documents(spark, clean_rows)), "kept"
        ) == {(True,): len(clean_rows)}
    assert classifier.score(documents(spark)).isEmpty()
