"""Test that the model is normalised, has exact counts and outperforms the unigram baseline."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    index_by_id,
    make_corpus,
    read_sample_rows,
    words,
)
from tests.support.rows import table, values
from tillhouse.llm import language_model as lm
from tillhouse.llm.log_bilinear import LogBilinear

SMALL_CONFIG = lm.TrainingConfig(
    own_classes=4, ending_classes=1, averagings=1, max_common_words=20
)


def test_sample_corpus_counts_are_exact_and_held_out_scores_beat_baseline(
    spark, corpus_dir
):
    scores = index_by_id(lm.language_model_scores(spark, corpus_dir))
    rows = read_sample_rows(corpus_dir, "documents")
    tokens = {
        row["doc_id"]: [*row["text"].encode().lower().split(), None] for row in rows
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not scores[doc_id].held_out
        for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        row, n_known = scores[doc_id], sum(token in counts for token in doc_tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(doc_tokens),
            n_known,
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-11)
    held_out = [row for row in scores.values() if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_next_token_probabilities_sum_to_one_and_depend_on_context(spread_spark):
    rare_words = words("rare", 10).split()
    train_texts = [f"{'a b c ' * 5_000} {word} {word}" for word in rare_words]
    model = lm.train_language_model(
        make_corpus(spread_spark, train_texts), SMALL_CONFIG._replace(averagings=3)
    )
    assert len(model.predictor.lexicon.words) == 3
    next_tokens = ["a", "b", "c", *rare_words, "unseen", ""]
    scores = index_by_id(
        lm.score_documents(
            make_corpus(spread_spark, [f"a b {x}" for x in next_tokens]), model
        )
    )

    def compute_log10_probs(classes: list[int], counts: list[int]) -> np.ndarray:
        log10_per_count = model.predictor.log10_per_share(
            np.array(classes), np.array([0])
        )
        return log10_per_count + np.log10(np.array(counts) + 1)

    probabilities = {}
    for doc_id, next_token in enumerate(next_tokens):
        a, b, _, eos = compute_log10_probs(
            [0, 1, min(doc_id, 3), 3], [50_000, 50_000, 0, 10]
        )
        probabilities[next_token] = 10 ** (
            scores[doc_id].score - a - b - (eos if next_token else 0)
        )
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-4)
    assert probabilities["c"] > 0.9


def test_contrastive_gradient_matches_finite_differences():
    unigram = np.array([0.5, 0.3, 0.2])
    model = LogBilinear.untrained(unigram, 2, seed=1)
    model.weights += np.random.default_rng(2).normal(0, 0.5, len(model.weights))
    contexts = np.array([[3, 0], [0, 2]])
    targets = np.array([2, 1])
    noise = np.array([[0, 1]])

    def objective(delta: np.ndarray) -> float:
        perturbed_model = model.with_weights(model.weights + delta)
        samples = [(1, targets), *[(-1, np.full(2, noise_id)) for noise_id in noise[0]]]
        log_noise_odds = np.log(2 * model.noise_odds)
        logits = [
            sign * (perturbed_model.scores(contexts, x) - log_noise_odds[x])
            for sign, x in samples
        ]
        return -np.logaddexp(0, -np.array(logits)).sum()

    numerical_gradient = [
        (objective(h) - objective(-h)) / 0.02 for h in 0.01 * np.eye(len(model.weights))
    ]
    assert model.contrastive_gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-3
    )


def test_handles_edge_case_rows_and_empty_training_set(spark):
    rows = [(1, None), (1, " \n"), (None, "a b"), (2, words("w", 200_000))]
    docs = table(spark, f"{DOCS_SCHEMA}, score double, row int", rows)
    model = lm.train_language_model(
        docs.limit(0), SMALL_CONFIG._replace(ending_classes=4)
    )
    scores = lm.score_documents(docs, model)
    assert values(scores.withColumn("score", scores["score"] < 0)) == [
        (doc_id, n_tokens, 0, 0, 0.0, True)
        for doc_id, n_tokens in [(1, 1), (1, 1), (2, 200_001), (None, 3)]
    ]
    assert lm.score_documents(docs.limit(0), model).count() == 0
