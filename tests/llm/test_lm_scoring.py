from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from packlane.llm import gru, lm_scoring, queries, ragged
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_empty_corpus,
    make_edge_case_documents,
)


@pytest.fixture
def network():
    """Return a GRU with 12 symbols in 3 classes and random float64 weights."""
    untrained = gru.Network.untrained(np.ones((3, 4)), hidden=5, seed=0)
    return untrained.with_weights(
        np.random.default_rng(1).normal(0, 0.5, len(untrained.flat()))
    )


def reference_log_likelihood(network, symbols):
    """Compute the log-likelihood with the standard GRU recurrence, one symbol at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(5), 0.0
    for prev_symbol, symbol in zip([gru.EOS_SYMBOL, *symbols], symbols):
        projected = (
            network.input_weights @ network.embedding[prev_symbol]
            + network.gate_bias[:, 0]
        )
        input_proj, state_proj = np.split(projected, 3), np.split(
            network.state_weights @ state, 3
        )
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[n] + state_proj[n]))) for n in range(2)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(symbol, 4)
        total += log_softmax(network.class_weights @ state + network.class_bias[:, 0])[
            class_id
        ]
        member_logits = (
            network.member_weights[class_id] @ state
            + network.member_bias[class_id, :, 0]
        )
        total += log_softmax(member_logits)[member_id]
    return total


def test_hidden_state_persists_within_documents_and_resets_between_them(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, size), gru.EOS_SYMBOL] for size in (3, 0, 5000, 40, 40)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), ragged.lengths_to_offsets(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


def test_gradients_match_finite_differences(network):
    sequences = [[3, 7, 0], [11, 0], [5, 5, 2, 9, 0]]
    symbols = np.concatenate(sequences)
    inputs, targets = (
        array.reshape(2, 5).T for array in (np.roll(symbols, 1), symbols)
    )
    gradients, _ = network.gradient(inputs, targets, network.blank_state(2))

    def loss(weights):
        return (
            -sum(
                reference_log_likelihood(network.with_weights(weights), seq)
                for seq in sequences
            )
            / 10
        )

    weights = network.flat()
    steps = 1e-6 * np.eye(len(weights))
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    assert gradients == pytest.approx(expected, abs=1e-7)


def assert_count_scores_match(scores, train_corpus, corpus):
    expected = brute_force.count_scores(train_corpus, corpus)
    actual = collect_by_id(scores, "n_tokens", "n_known", "base_score")
    assert actual == {
        doc_id: pytest.approx(values) for doc_id, values in expected.items()
    }


def test_edge_case_scores_use_exact_counts_for_listed_and_unlisted_words(
    spark, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "LISTED_WORDS", 20)
    docs = make_edge_case_documents(spark)
    scores = (
        lm_scoring.train(docs.filter("doc_id < 6"), classes=4).score(docs).toArrow()
    )
    assert_count_scores_match(
        scores,
        {key: EDGE_CASE_TEXTS[key] for key in EDGE_CASE_TEXTS if key < 6},
        EDGE_CASE_TEXTS,
    )
    score_by_id = collect_by_id(scores, "score")
    assert all(math.isfinite(value) and value < 0 for value in score_by_id.values())
    assert [score_by_id[-5], score_by_id[2], score_by_id[5]] == pytest.approx(
        [score_by_id[0], score_by_id[3], score_by_id[6]]
    )


def test_training_on_empty_corpus_yields_empty_vocabulary(spark):
    model = lm_scoring.train(make_empty_corpus(spark))
    assert model.score(make_empty_corpus(spark)).isEmpty()
    assert_count_scores_match(
        model.score(documents(spark, {1: "any words"})), {}, {1: "any words"}
    )


def test_model_learns_word_order_and_probabilities_sum_to_at_most_one(spark):
    sentences = ["red fox runs", "blue bird sings loudly"]
    model = lm_scoring.train(
        documents(spark, {n: sentences[n % 2] for n in range(6000)})
    )
    eval_texts = [*sentences, "runs fox red", "red bird runs", "", "red fox", "unseen"]
    scores = collect_by_id(
        model.score(documents(spark, enumerate(eval_texts))), "score"
    )
    probabilities = [10 ** scores[doc_id] for doc_id in range(len(eval_texts))]
    assert min(probabilities[:2]) > 0.4 and max(probabilities[2:]) < 0.01
    assert sum(probabilities) <= 1


def test_model_beats_count_baseline_on_held_out_documents(spark, sample_dir, sample):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    train_corpus = {
        key: text for key, text in sample.items() if zlib.crc32(b"%d" % key) % 10
    }
    assert_count_scores_match(scores, train_corpus, sample)
    scores_pdf = scores.to_pandas()
    held_out = scores_pdf[scores_pdf.held_out]
    assert set(held_out.doc_id) == set(sample) - set(train_corpus)
    assert set(scores_pdf.train_tokens) == {
        scores_pdf[~scores_pdf.held_out].n_tokens.sum()
    }
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
