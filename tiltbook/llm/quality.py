"""A text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and the corpus is an unlabelled mixture of good and bad text.
Given the class prior (the fraction of good text), the negative-class loss is the corpus loss minus
the prior-weighted loss on the positives, clamped at zero (Kiryo et al., NeurIPS 2017). The prior is
estimated from the purest top bin of an initial ranking model (Garg et al., NeurIPS 2021).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltbook.llm.batches import pack_lists, split_batches, unpack_lists
from tiltbook.llm.frames import cast_id_to_long, limit_arrow_batch_size, clean_text
from tiltbook.llm.text_signals import FEATURE_NAMES, compute_text_signals
from tiltbook.skew import join_summary
from tiltbook.storage.scratch import cut_lineage

MIN_TRUSTED_TEXTS = 20

_TRAINING_STEPS = 400
_STEPS_PER_FULL_PASS = 20
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-4
# Quantiles of the trusted margins, used as candidate top-bin cutoffs when estimating the prior.
_BIN_EDGES = (0, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
# Sums of integer multiples of this unit are exact, so they do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-24
_FEATURE_COLUMNS = tuple(f"double(signals[{i}])" for i in range(len(FEATURE_NAMES)))


@dataclass(frozen=True)
class _RiskGradients:
    """Gradients of a risk function with respect to the margins (logits).

    ``at_mixed`` takes the unlabelled scores. ``at_good`` takes the positive scores and the mean
    unlabelled score, and also returns whether the unlabelled term is active.
    """

    at_good: Callable[[np.ndarray, float], tuple[np.ndarray, bool]]
    at_mixed: Callable[[np.ndarray | Column], np.ndarray | Column]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``FEATURE_NAMES``; ``prior`` is the estimated fraction of good text."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Return a score in [0, 1] based only on the text. Nulls and texts without words score 0."""

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})])
            features = np.concatenate(
                [compute_text_signals(batch["text"]) for batch in batches]
            )
            has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
            return pa.array(
                _sigmoid((features * self.weights).sum(axis=1) + self.bias) * has_words
            )

        return score_batch(clean_text(text))


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Fit a quality model, using the documents whose ``doc_id`` is in ``trusted`` as positives.

    Weights are fitted on at most ``sample_rows`` trusted texts, sampled by hash, against all texts.
    The prior is also estimated on all texts. Identical texts count once, and null or duplicate
    trusted ids are ignored. With fewer than ``MIN_TRUSTED_TEXTS`` trusted texts there is too little
    evidence to reject anything, so the model scores every text that has words as 0.5.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        features_df = _extract_distinct_features(docs, trusted)
    positives = _collect_sample(features_df.filter("trusted"), sample_rows)
    if len(positives) < MIN_TRUSTED_TEXTS:
        return QualityModel((0.0,) * len(FEATURE_NAMES), 0.0, 0.5)
    corpus_sample = _collect_sample(features_df, sample_rows)
    # The ranking model overrates its training texts, so estimate the prior on held-out positives.
    ranking_weights, _ = _minimise_risk(
        _build_logistic_risk(), positives[::2], features_df, corpus_sample
    )
    prior = _estimate_class_prior(features_df, ranking_weights, positives[1::2])
    # Overestimating the prior lets that much bad text pass unpenalised, while a slight underestimate
    # leaves the optimal decision boundary unchanged, so reduce it by about one standard error.
    conservative_prior = prior * (1 - 1 / np.sqrt(len(positives)))
    weights, bias = _minimise_risk(
        _build_non_negative_risk(conservative_prior),
        positives,
        features_df,
        corpus_sample,
    )
    return QualityModel(tuple(weights.tolist()), bias, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` without a shuffle. Equal texts get equal scores."""
    return docs.select(cast_id_to_long(), model.score(F.col("text")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``."""
    return docs.filter(model.score(F.col("text")) >= threshold)


def _extract_distinct_features(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return ``signals``, ``trusted`` and a sampling key ``draw`` in [0, 1) per text with words."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = compute_text_signals(batch["text"])
            packed = pack_lists(
                features.ravel(), np.arange(len(features) + 1) * len(FEATURE_NAMES)
            )
            feature_batch = batch.drop_columns("text").append_column("signals", packed)
            yield feature_batch.filter(
                features[:, FEATURE_NAMES.index("log_words")] > 0
            )

    sample_key = (F.xxhash64(clean_text()) / 2.0**64 + 0.5).alias("draw")
    features_df = docs.select(cast_id_to_long(), sample_key, clean_text()).mapInArrow(
        extract_features, "doc_id long, draw double, signals array<float>"
    )
    trusted_ids = trusted.select(
        cast_id_to_long(), F.lit(True).alias("trusted")
    ).distinct()
    labelled_df = join_summary(features_df, trusted_ids, ["doc_id"], "left")
    return cut_lineage(
        labelled_df.groupBy("draw", "signals").agg(F.max("trusted").alias("trusted"))
    )


def _collect_sample(features_df: DataFrame, max_rows: int) -> np.ndarray:
    # Pre-filter to about max_rows so that few rows are transferred only to be dropped by the limit.
    prefiltered_df = features_df.filter(F.col("draw") * features_df.count() <= max_rows)
    sample = prefiltered_df.orderBy("draw").limit(max_rows).select("signals").toArrow()
    return (
        unpack_lists(sample["signals"])[0]
        .astype(np.float64)
        .reshape(-1, len(FEATURE_NAMES))
    )


def _estimate_class_prior(
    features_df: DataFrame, ranking_weights: np.ndarray, positives: np.ndarray
) -> float:
    """Estimate the prior as the ratio of corpus to positive fractions in the purest top bin."""
    positive_margins = positives @ ranking_weights
    cutoffs = np.quantile(positive_margins, _BIN_EDGES, method="lower") - 1e-9
    margin = sum(
        F.col("signals")[i] * float(weight) for i, weight in enumerate(ranking_weights)
    )
    count_exprs = [F.count_if(F.col("margin") >= float(cutoff)) for cutoff in cutoffs]
    total, *counts = (
        features_df.select(margin.alias("margin"))
        .agg(F.count("*"), *count_exprs)
        .first()
    )

    corpus_frac = np.array(counts) / total
    positive_frac = (positive_margins[:, None] >= cutoffs).mean(axis=0)
    std_error = 0.5 * np.sqrt(1 / len(positives) + 1 / total)
    best_bin = np.argmin((corpus_frac + 3 * std_error) / positive_frac)
    return float(np.clip(corpus_frac[best_bin] / positive_frac[best_bin], 0.01, 0.99))


def _build_logistic_risk() -> _RiskGradients:
    """Return gradients of the positive-vs-unlabelled logistic loss, which ranks bad text lowest."""
    return _RiskGradients(
        lambda pos_scores, _: (pos_scores - 1, True), lambda scores: scores
    )


def _build_non_negative_risk(prior: float) -> _RiskGradients:
    """Return gradients of ``prior * mean(1 - pos) + max(0, mean(unlabelled) - prior * mean(pos))``."""

    def positive_gradient(
        pos_scores: np.ndarray, mean_unlabelled: float
    ) -> tuple[np.ndarray, bool]:
        unlabelled_active = mean_unlabelled > prior * pos_scores.mean()
        return (
            -prior * (1 + unlabelled_active) * pos_scores * (1 - pos_scores),
            unlabelled_active,
        )

    return _RiskGradients(positive_gradient, lambda scores: scores * (1 - scores))


def _minimise_risk(
    risk: _RiskGradients,
    positives: np.ndarray,
    features_df: DataFrame,
    corpus_sample: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run Adam on standardised features and return the weights and bias for raw features.

    Each full pass computes the unlabelled term over all of ``features_df``. ``corpus_sample`` only
    tracks how that term changes between passes (SVRG; Johnson and Zhang, NeurIPS 2013), so the
    objective is still the risk over the whole corpus.
    """
    square_exprs = [f"{feature} * {feature}" for feature in _FEATURE_COLUMNS]
    means, mean_squares = np.split(
        _compute_means(features_df, [*_FEATURE_COLUMNS, *square_exprs]), 2
    )
    scales = np.sqrt(np.maximum(mean_squares - means**2, 0)) + 0.05
    # Maps standardised weights to raw weights; the bias is the last element of both.
    to_raw = np.diag(np.append(1 / scales, 1))
    to_raw[-1, :-1] = -means / scales
    x_pos, x_unlabelled = (
        np.column_stack([features, np.ones(len(features))]) @ to_raw
        for features in (positives, corpus_sample)
    )
    weights, first_moment, second_moment = np.zeros((3, x_pos.shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = _sigmoid(x_unlabelled @ weights)
        sample_score = scores.mean()
        sample_grad = risk.at_mixed(scores) @ x_unlabelled / len(x_unlabelled)
        if (step - 1) % _STEPS_PER_FULL_PASS == 0:
            full_score, full_grad = _compute_full_gradient(
                features_df, risk, to_raw @ weights
            )
            score_correction = full_score - sample_score
            grad_correction = full_grad @ to_raw - sample_grad
        pos_grad, unlabelled_active = risk.at_good(
            _sigmoid(x_pos @ weights), sample_score + score_correction
        )
        gradient = pos_grad @ x_pos / len(x_pos) + unlabelled_active * (
            sample_grad + grad_correction
        )
        gradient += _WEIGHT_DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / denominator
    raw_params = to_raw @ weights
    return raw_params[:-1], float(raw_params[-1])


def _compute_full_gradient(
    features_df: DataFrame, risk: _RiskGradients, raw_params: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and unlabelled-term gradient over all texts at ``raw_params``."""
    *weights, bias = (f"{value!r}D" for value in raw_params.tolist())
    products = (
        f"zip_with(signals, array({', '.join(weights)}), (x, weight) -> x * weight)"
    )
    margin = f"aggregate({products}, {bias}, (sum, x) -> sum + x)"
    scored_df = features_df.selectExpr(
        "signals", f"0.5D + 0.5D * tanh({margin} / 2) AS score"
    )
    gradient_df = scored_df.withColumn("slope", risk.at_mixed(F.col("score")))
    means = _compute_means(
        gradient_df,
        ["score", *(f"slope * {feature}" for feature in _FEATURE_COLUMNS), "slope"],
    )
    return means[0], means[1:]


def _compute_means(df: DataFrame, exprs: list[str]) -> np.ndarray:
    fixed_point_avgs = ", ".join(
        f"avg(rint({expr} / {_FIXED_POINT_UNIT!r}D))" for expr in exprs
    )
    return (
        np.array(df.selectExpr(f"array({fixed_point_avgs})").first()[0])
        * _FIXED_POINT_UNIT
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
