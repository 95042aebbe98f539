"""Toxicity scoring: a conditional random field (CRF) tags toxic spans, and its marginals yield a document score.

Training has three steps: derive token labels from document labels, fit the tagger to the labelled tokens (which can
also come from annotators), and fit a logistic calibration that maps the tagger's marginals to a probability. Scores
depend only on the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import crf
from tickloom.llm.arrays import (
    flatten_list_column,
    to_list_array,
    lengths_to_offsets,
    ranges,
    sums,
)
from tickloom.llm.batches import Columns, map_slices, with_batch_columns
from tickloom.llm.tables import bounded_sample, stage, uniform
from tickloom.llm.toxic_tokens import (
    FEATURES_PER_TOKEN,
    NO_FEATURE,
    SLICE_BYTES,
    SPANS_SCHEMA,
    lookup_feature_indices,
    label_tokens,
    tags_to_spans,
    spans_to_tags,
    extract_token_features,
    tokenise,
)
from tickloom.llm.words import TokenisedTexts, text_or_empty
from tickloom.models.numerics.adam import AdamState, adam_step

_WINDOW_TOKENS = 12
_WINDOW_SCHEMA = "stratum int, origin long, features array<int>, tags array<boolean>"

_CALIBRATION_STEPS = 1500
# Prior weights, which apply when there are no labels: one confidently toxic token gives a score of about 0.5.
_CALIBRATION_PRIOR = np.array([-3.0, 0.1, 4.3, 0.0])


@dataclass(frozen=True)
class SamplingConfig:
    """Sample size limits for training. They do not apply to scoring.

    At most `documents` labelled documents are read. Every feature of their toxic tokens gets a weight. The weights are
    fitted on at most `windows` 12-token windows from each of three strata: toxic, clean with toxic features, and other.
    """

    documents: int = 20_000
    windows: int = 3_000


@dataclass(frozen=True)
class Tagger:
    """A linear-chain CRF and its vocabulary of sorted feature hashes."""

    features: np.ndarray
    chain: crf.LinearChainCrf

    def marginals(self, words: TokenisedTexts) -> np.ndarray:
        return self.chain.marginals(
            lookup_feature_indices(words, self.features), words.offsets
        )[0]


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    curve: np.ndarray


def fit(
    docs: DataFrame, labels: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> ToxicityModel:
    """Train a toxicity model on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1).

    Labels with a null in either column are ignored, and a document with several labels is toxic if any of them is.
    Without toxic examples the model tags no spans.
    """
    sample = _sample_labelled_docs(docs, labels, sampling.documents)
    tagger = _fit_tagger_on_sample(stage(label_tokens(sample)), sampling)

    def featurise_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenise(batch["text"])
        return {
            "toxic": batch["toxic"],
            "evidence": list(
                _build_calibration_features(tagger.marginals(words), words)
            ),
        }

    calibration_data = map_slices(
        sample, featurise_batch, "toxic boolean, evidence array<double>", SLICE_BYTES
    ).toArrow()
    features = flatten_list_column(calibration_data["evidence"]).reshape(
        -1, len(_CALIBRATION_PRIOR)
    )
    return ToxicityModel(
        tagger, _fit_calibration(features, calibration_data["toxic"].to_numpy())
    )


def fit_tagger(
    tagged_docs: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> Tagger:
    """Fit the CRF to texts annotated with toxic `spans` (start, end) in code points. All other tokens are clean."""
    sample = bounded_sample(
        tagged_docs.select(text_or_empty("text").alias("text"), "spans"),
        sampling.documents,
    )
    return _fit_tagger_on_sample(stage(sample), sampling)


def _fit_tagger_on_sample(sample: DataFrame, sampling: SamplingConfig) -> Tagger:
    tagged_docs = sample.select("text", "spans", F.xxhash64("text").alias("text_hash"))
    features = map_slices(
        tagged_docs, _extract_toxic_features, "feature long", SLICE_BYTES
    ).distinct()
    features = np.sort(features.toArrow()["feature"].to_numpy())

    windows = stage(
        map_slices(
            tagged_docs,
            partial(_build_training_windows, known=features),
            _WINDOW_SCHEMA,
            SLICE_BYTES,
        )
    )
    stratum_sizes = dict(windows.groupBy("stratum").count().collect())
    sample_weight = F.get(
        F.lit(
            [
                max(stratum_sizes.get(stratum, 0) / sampling.windows, 1.0)
                for stratum in range(3)
            ]
        ),
        "stratum",
    )
    sampled_windows = windows.withColumns(
        {"importance": sample_weight, "draw": uniform("origin") * sample_weight}
    ).filter("draw < 1")
    sampled_windows = (
        sampled_windows.orderBy("draw").limit(3 * sampling.windows).toArrow()
    )
    feature_indices = flatten_list_column(sampled_windows["features"]).reshape(
        -1, FEATURES_PER_TOKEN
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(sampled_windows["tags"]).to_numpy()
    )
    crf_model = crf.fit(
        feature_indices,
        flatten_list_column(sampled_windows["tags"]),
        offsets,
        sampled_windows["importance"].to_numpy(),
        len(features),
    )
    return Tagger(features, crf_model)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `docs` with `score`, the probability that the whole `text` is toxic, and its toxic `spans`.

    Spans are the code-point offsets (start, end) of runs of tokens whose marginal probability is at least 0.5. Null or
    empty text gets no spans and the baseline score. Rows are scored independently, and empty input returns no rows.
    Each text is loaded whole and needs about 40 times its size in memory.
    """
    tagger = model.tagger
    calibration_weights = model.curve

    def score_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenise(batch["text"])
        marginals = tagger.marginals(words)
        scores = _predict_probability(
            _build_calibration_features(marginals, words), calibration_weights
        )
        return {"score": scores, "spans": tags_to_spans(words, marginals >= 0.5)}

    return with_batch_columns(
        docs,
        score_batch,
        {"text": text_or_empty("text")},
        f"score double, spans {SPANS_SCHEMA}",
        SLICE_BYTES,
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` documents as (text, toxic), keeping one text per doc_id and dropping duplicate rows."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = stage(
        doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sampled_labels = F.broadcast(bounded_sample(doc_labels, limit))
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    return stage(
        texts.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def _extract_toxic_features(batch: pa.RecordBatch) -> Columns:
    batch = batch.filter(pc.greater(pc.list_value_length(batch["spans"]), 0))
    words = tokenise(batch["text"])
    features, inverse = extract_token_features(words)
    toxic_features = features[inverse[spans_to_tags(words, batch["spans"])]]
    return {"feature": toxic_features[toxic_features != NO_FEATURE]}


def _build_training_windows(batch: pa.RecordBatch, known: np.ndarray) -> Columns:
    words = tokenise(batch["text"])
    feature_indices = lookup_feature_indices(words, known)
    tags = spans_to_tags(words, batch["spans"])
    windows_per_text = -(-words.counts // _WINDOW_TOKENS)
    rows = np.repeat(np.arange(len(batch)), windows_per_text)
    window_indices = ranges(0, windows_per_text)
    offsets = np.append(
        words.offsets[rows] + _WINDOW_TOKENS * window_indices, len(words)
    )
    return {
        "stratum": np.select(
            [
                sums(tags, offsets) > 0,
                sums((feature_indices >= 0).any(axis=1), offsets) > 0,
            ],
            [0, 1],
            2,
        ),
        "origin": batch["text_hash"].to_numpy()[rows] ^ window_indices,
        "features": to_list_array(
            FEATURES_PER_TOKEN * offsets, feature_indices.ravel()
        ),
        "tags": to_list_array(offsets, tags),
    }


def _build_calibration_features(
    marginals: np.ndarray, words: TokenisedTexts
) -> np.ndarray:
    """Return per-text features: an intercept and the log-scaled maximum marginal, sum of squared marginals and length.

    Squaring keeps the tiny marginals of many clean words from adding up to the equivalent of a toxic word.
    """
    max_marginals = np.full(len(words.counts), 1e-6)
    np.maximum.at(max_marginals, words.rows(), marginals)
    sum_squares = sums(marginals**2, words.offsets)
    return np.column_stack(
        [
            np.ones(len(sum_squares)),
            np.log(max_marginals),
            np.log1p(sum_squares),
            np.log1p(words.counts / 500),
        ]
    )


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.einsum("ij,j->i", features, weights)))


def _fit_calibration(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    order = np.lexsort((labels, *features.T))
    features, labels = features[order], labels[order]
    state = AdamState(
        _CALIBRATION_PRIOR,
        np.zeros_like(_CALIBRATION_PRIOR),
        np.zeros_like(_CALIBRATION_PRIOR),
    )
    for step in range(1, _CALIBRATION_STEPS + 1):
        errors = _predict_probability(features, state.weights) - labels
        gradient = (
            np.einsum("ij,i->j", features, errors) + state.weights - _CALIBRATION_PRIOR
        )
        state = adam_step(state, gradient, step, 0.1 * (1 - step / _CALIBRATION_STEPS))
    return state.weights
