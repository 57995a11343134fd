"""Tests for the log-bilinear model: gradients, normalisation, counts and held-out likelihood."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    VOCABULARY,
    documents,
    make_edge_case_rows,
    prose,
    split_on_whitespace,
)
from tests.support import values
from tiltbook.llm import language_model
from tiltbook.llm.bilinear import Network
from tiltbook.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_language_model,
)


def reference_tokenize(text: str | None) -> list[str | None]:
    return [
        *split_on_whitespace(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        None,
    ]


def compute_unigram_scores(
    train_texts: list, texts: list
) -> list[tuple[int, int, float]]:
    """Return the token count, known-token count and smoothed unigram score of each text."""
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_text = [
        [counts[token] for token in reference_tokenize(text)] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / total) for count in freqs),
        )
        for freqs in freqs_by_text
    ]


def chain(seed: int, length: int = 400) -> str:
    """Generate text from a 60-word Markov chain in which each word has two possible successors."""
    steps = random.Random(seed).choices((1, 2), k=length)
    states = itertools.accumulate(steps, lambda state, step: (7 * state + step) % 60)
    return " ".join(VOCABULARY[state] for state in states)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return Network(
        *(rng.normal(0, 0.5, param.shape) for param in Network.untrained(6, 2, 3, 0))
    )


def test_gradient_matches_finite_differences_of_nce_loss(network):
    rng = np.random.default_rng(1)
    contexts, targets, noise = (
        rng.integers(0, 6, shape) for shape in ((8, 2), 8, (2, 3))
    )

    def nce_loss() -> float:
        predicted = network.inputs[contexts].reshape(8, -1) @ network.mixer
        logits = (
            predicted @ network.outputs[:, :-1].T + network.outputs[:, -1] - math.log(3)
        )
        pos_logits = logits[range(8), targets]
        neg_logits = np.take_along_axis(logits, noise.repeat(4, 0), 1)
        return np.logaddexp(0, -pos_logits).sum() + np.logaddexp(0, neg_logits).sum()

    base_loss = nce_loss()
    for param, grad in zip(network, network.gradient(contexts, targets, noise)):
        for idx in np.ndindex(param.shape):
            param[idx] += 1e-6
            assert (nce_loss() - base_loss) / 1e-6 == pytest.approx(grad[idx], abs=1e-4)
            param[idx] -= 1e-6


def test_probabilities_sum_to_one_in_every_context(network):
    trigrams = np.array(list(itertools.product(range(6), repeat=3)))
    log_probs = network.log_probabilities(
        trigrams[:, :2], trigrams[:, 2], np.arange(1, 7) / 21
    )
    np.testing.assert_allclose(np.exp(log_probs).reshape(36, 6).sum(axis=1), 1)


def test_learns_word_order_across_partitions(spark):
    model = train_language_model(
        documents(spark, map(chain, range(600))).repartition(3)
    )
    held_out_text = chain(1000)
    reversed_text = " ".join(reversed(held_out_text.split()))
    scored_df = score_texts(documents(spark, [held_out_text, reversed_text]), model)
    (_, base_score, score), (_, reversed_base_score, reversed_score) = values(
        scored_df, "doc_id base_score score"
    )
    assert base_score == pytest.approx(reversed_base_score)
    assert reversed_score < base_score
    # The best achievable perplexity on this chain is 2; a unigram model gives 60.
    assert 2 < 10 ** (-score / 401) < 4


@pytest.mark.parametrize("words", [10, 50_000])
def test_every_phase_trains_on_all_texts_regardless_of_size(spark, monkeypatch, words):
    phase_row_counts = []

    def fake_train_phase(texts, start, *_):
        phase_row_counts.append(texts.count())
        return start

    monkeypatch.setattr(language_model, "_train_phase", fake_train_phase)
    train_language_model(
        spark.range(100).selectExpr(f"repeat(concat(id, ' '), {words}) AS text")
    )
    assert phase_row_counts == [100] * LanguageModelConfig().phases


@pytest.mark.parametrize("common_words", [2**18, 40, 0])
def test_counts_are_exact_regardless_of_how_many_words_are_joined(spark, common_words):
    texts = [*map(prose, range(60)), "É é E e", "É unseen"]
    config = LanguageModelConfig(
        symbols=24, endings=8, phases=1, common_words=common_words
    )
    model = train_language_model(documents(spark, texts[20:-1]), config)
    scored_df = score_texts(documents(spark, texts), model)
    rows = np.array(values(scored_df, "doc_id n_tokens n_known base_score"))
    np.testing.assert_allclose(
        rows[:, 1:], compute_unigram_scores(texts[20:-1], texts), rtol=1e-12
    )
    # The total symbol mass covers exactly the training words plus one unseen word per ending.
    assert model.alphabet.mass.sum() == model.train_tokens + 0.5 * (
        model.distinct_tokens + 8
    )


def test_edge_case_rows(odd_docs):
    texts = [text for _, text, _ in make_edge_case_rows()]
    scored_df = score_texts(odd_docs, train_language_model(odd_docs))
    rows = values(scored_df, "n_tokens n_known base_score")
    np.testing.assert_allclose(
        rows, sorted(compute_unigram_scores(texts, texts)), rtol=1e-9
    )
    assert all(-math.inf < score < 0 for (score,) in values(scored_df, "score"))


def test_empty_input(odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    assert score_texts(no_docs, empty_model).collect() == []
    rows = score_texts(odd_docs, empty_model).collect()
    assert all(row.n_known == 0 and -math.inf < row.score < 0 for row in rows)
    assert [row.base_score for row in rows] == pytest.approx([0] * len(rows))
