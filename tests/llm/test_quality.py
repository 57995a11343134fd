"""Tests for the positive-unlabelled classifier on held-out texts. Junk texts are synthetically corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_multiset,
    documents,
    create_df,
    get_executed_plan,
    prose,
)
from tests.support import values
from tiltbook.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tiltbook.llm.text_signals import FEATURE_NAMES, compute_text_signals


def good(seed: int) -> str:
    return prose(seed, 30 + seed * 37 % 300)


def junk(seed: int) -> str:
    words = good(seed).split()
    return [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words[:6] for _ in range(20)),
        " ".join(f"{word} {len(word) * seed}" for word in words),
    ][seed % 4]


def ids(spark, doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def fit_test_model(spark, n_good: int, n_junk: int, **options):
    corpus_df = documents(spark, [*map(good, range(n_good)), *map(junk, range(n_junk))])
    return fit_quality_model(
        corpus_df, ids(spark, [None, 0, *range(0, n_good, 2)]), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark, 800, 200)


@pytest.mark.parametrize(
    "n_junk, sample_rows", [(0, 20_000), (150, 20_000), (500, 250)]
)
def test_prior_and_held_out_accuracy(spark, n_junk, sample_rows):
    model = fit_test_model(spark, 1000 - n_junk, n_junk, sample_rows=sample_rows)
    assert model.prior == pytest.approx(1 - n_junk / 1000, abs=0.06)
    held_out_texts = [*map(good, range(2000, 2200)), *map(junk, range(3000, 3200))]
    scores = values(
        score_quality(documents(spark, held_out_texts), model), "doc_id score"
    )
    passed = np.array(scores)[:, 1] >= 0.3
    assert passed[:200].mean() >= 0.99
    assert n_junk == 0 or passed[200:].mean() <= 0.02


def test_learns_rare_junk_type_missing_from_sample(spark):
    def make_uppercase_texts(seeds):
        return [good(seed).upper() for seed in seeds]

    common_texts = [*map(good, range(800)), *map(junk, range(0, 800, 4))]
    corpus_df = documents(spark, [*common_texts, *make_uppercase_texts(range(80))])
    # Sampling takes the lowest hashes, so this keeps the rare junk type out of every sample.
    corpus_df = corpus_df.filter("doc_id < 1000 OR xxhash64(text) > 0")
    model = fit_quality_model(corpus_df, ids(spark, range(0, 800, 2)), sample_rows=250)
    held_out_df = documents(
        spark, [*map(good, range(2000, 2200)), *make_uppercase_texts(range(3000, 3200))]
    )
    passed = (
        np.array(values(score_quality(held_out_df, model), "doc_id score"))[:, 1] >= 0.3
    )
    assert passed[:200].mean() >= 0.99
    assert passed[200:].mean() <= 0.02


def test_detects_junk_at_end_of_long_text(spark, model):
    clean_prefix = prose(1, 3000)
    docs = documents(
        spark, [clean_prefix, f"{clean_prefix} {' | '.join(prose(2, 9000).split())}"]
    )
    scored_df = score_quality(docs, model)
    assert [score >= 0.3 for _, score in values(scored_df, "doc_id score")] == [
        True,
        False,
    ]
    assert "Exchange" not in get_executed_plan(scored_df)


def test_accepts_prose_much_longer_than_trusted_texts(spark, model):
    assert (
        score_quality(documents(spark, [prose(1, 200_000)]), model).first().score > 0.9
    )


def test_signals_match_hand_computed_values_regardless_of_batch():
    text = "ab ab 12!\nAB |\nAB |"
    signals = compute_text_signals(pa.array([text]))[0]
    np.testing.assert_array_equal(
        compute_text_signals(pa.array(["", "x ab", text, "|", ""]))[2], signals
    )
    ratios = dict(zip(FEATURE_NAMES, signals**2))
    expected = {
        "capitals": 4 / 19,
        "digits": 2 / 19,
        "symbols": 2 / 19,
        "words_without_letters": 3 / 7,
        "doubled_words": 1 / 7,
        "repeated_1_grams": 3 / 7,
        "repeated_2_grams": 1 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_edge_case_rows(spark, odd_docs, model):
    scores = values(score_quality(odd_docs, model), "doc_id score")
    assert len(scores) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (1, 2, 3)] == [0, 0, 0]
    filtered_df = drop_low_quality(odd_docs, model, 0.3)
    assert collect_multiset(filtered_df) <= collect_multiset(odd_docs)
    assert filtered_df.count() == sum(score >= 0.3 for _, score in scores)
    assert filtered_df.filter("doc_id = 8").count() == 3
    assert 0 < fit_quality_model(odd_docs, ids(spark, [8, 8, None])).prior < 1


def test_empty_trusted_set_and_empty_input(spark, odd_docs, no_docs):
    neutral_model = fit_quality_model(odd_docs, ids(spark, []))
    assert set(values(score_quality(odd_docs, neutral_model), "score")) == {
        (0.0,),
        (0.5,),
    }
    assert (
        score_quality(no_docs, fit_quality_model(no_docs, ids(spark, [1]))).collect()
        == []
    )
