"""Tests for the toxicity classifier. All insults and target groups are fictional."""

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tillroll.llm.factorization import FactorizationMachine, TermSets, TrainingConfig
from tillroll.llm.toxicity import predict_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"


def collect_scores(spark, rows, model) -> list[float]:
    return [
        row[0]
        for row in documents(spark, rows)
        .select(predict_toxicity("text", model))
        .collect()
    ]


def test_learns_term_interactions_that_are_not_linearly_separable(spark):
    # Each word is toxic for only one group, so any individual term is toxic half of the time.
    toxic_pairs = {("rusty", "robots"), ("pointy", "elves")}
    rng = random.Random(0)
    pairs = [
        (rng.choice(["rusty", "pointy"]), rng.choice(["robots", "elves"]))
        for _ in range(800)
    ]
    rows = [
        (n, f"{word} {generate_text(n, 30)} {group.upper()}!")
        for n, (word, group) in enumerate(pairs)
    ]
    y_true = np.array([pair in toxic_pairs for pair in pairs])
    labels_df = table(spark, enumerate(map(int, y_true[:600])), LABELS_SCHEMA)

    def held_out_accuracy(n_factors: int) -> float:
        model = train_toxicity_model(
            documents(spark, rows), labels_df, training=TrainingConfig(n_factors)
        )
        return np.mean(
            (np.array(collect_scores(spark, rows[600:], model)) >= 0.5) == y_true[600:]
        )

    assert held_out_accuracy(n_factors=8) > 0.97
    assert held_out_accuracy(n_factors=0) < 0.8


def test_training_on_capped_sample_is_deterministic_and_handles_edge_cases(spark):
    rows = [(n, generate_text(n, 40) + " gronkish" * (n % 4 == 0)) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [
        (1, None),
        (None, 1),
        (900, 0),
        (907, 0),
        (907, 1),
        (5000, 1),
        *labels[:9],
    ]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    labels = table(spark, labels, LABELS_SCHEMA)
    model = train_toxicity_model(
        docs_df, labels, max_documents=300, max_text_bytes=50_000
    )
    long_text = generate_text(1, 200_000)
    *benign_scores, toxic_score = collect_scores(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} Gronkers")], model
    )
    assert all(0 <= score < 0.5 for score in benign_scores) and 0.5 < toxic_score <= 1
    assert benign_scores[0] == benign_scores[1]
    retrained_model = train_toxicity_model(
        docs_df.repartition(5), labels, max_documents=300, max_text_bytes=50_000
    )
    assert (retrained_model.weights == model.weights).all()


def test_linear_time_interaction_sum_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=3)
    factors = rng.normal(size=(4, 3))
    model = FactorizationMachine(
        np.array([2, 5, 9]), np.array([-1.0]), weights, factors
    )
    log_odds = -1 + weights.sum() + np.triu(factors.T @ factors, 1).sum()
    term_sets = TermSets(np.array([2, 5, 7, 9]), sizes=np.array([4, 0]))
    assert model.probabilities(term_sets) == pytest.approx(
        1 / (1 + np.exp([-log_odds, 1]))
    )


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert collect_scores(spark, [], model) == []
    assert max(collect_scores(spark, EDGE_CASE_ROWS, model)) < 0.5
