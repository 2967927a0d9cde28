"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: ``P(grade >= g) = sigmoid(score - threshold[g])``. Unlike separate per-grade
classifiers, it always gives rank-consistent probabilities, and unlike linear regression, it doesn't assume
that grades are evenly spaced.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from chargesift.llm.corpus import sample_labelled_documents, with_struct_fields
from chargesift.llm.fitting import minimize, sigmoid
from chargesift.llm.ragged import (
    BYTE_MASKS,
    WHITESPACE,
    Ragged,
    Words,
    build_normalization_table,
    mix64,
    find_run_offsets,
    build_struct_array,
)
from chargesift.llm.workers import make_arrow_udf

FEATURE_BITS = 17

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE, lower_case=False)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model with ``grades`` in ascending order and one threshold between each adjacent pair."""

    grades: tuple[float, ...]
    thresholds: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame, ratings: DataFrame, max_documents: int = 6_000, ridge: float = 0.01
) -> OrdinalModel:
    """Fit by maximum likelihood on at most ``max_documents`` of the ``ratings`` (``doc_id``, ``grade``).

    Sampling and feature hashing run in Spark; only the sparse features are collected to the driver. Ratings
    containing nulls are ignored, and a document with two different grades counts once for each. If the sample
    has only one grade, the model always predicts that grade; if it is empty, the model predicts 0.
    """
    features_udf = make_arrow_udf(
        docs.sparkSession,
        _extract_feature_lists,
        "features array<int>, strengths array<float>",
    )
    labelled_df = sample_labelled_documents(
        docs, ratings.select("doc_id", col("grade").alias("label")), max_documents
    )
    sample = (
        with_struct_fields(labelled_df, features_udf("text"))
        .select(xxhash64("text").alias("draw"), "label", "features", "strengths")
        .orderBy("draw", "label")
        .limit(max_documents)
        .toArrow()
    )
    grades, levels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            tuple(grades.tolist()) or (0,),
            np.zeros(0),
            np.zeros(1 << FEATURE_BITS, np.float32),
        )
    features, strengths = (
        Ragged.of_lists(sample[name].combine_chunks())
        for name in ("features", "strengths")
    )
    objective = partial(
        penalized_loss,
        features=features,
        strengths=strengths.values,
        levels=levels,
        ridge=ridge,
    )
    parameters, _ = minimize(
        objective, np.zeros((1 << FEATURE_BITS) + len(grades) - 1), tolerance=1e-4
    )
    weights, thresholds, _ = _unpack_parameters(parameters)
    return OrdinalModel(tuple(grades.tolist()), thresholds, weights.astype(np.float32))


def grade(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``selected``.

    Null or empty text is scored using only its length feature.
    """
    spark = docs.sparkSession
    kernel = partial(
        _predict, shared=spark.sparkContext.broadcast(model), min_grade=min_grade
    )
    predict_udf = make_arrow_udf(
        spark, kernel, "expected_grade double, tail_probability double"
    )
    return with_struct_fields(docs, predict_udf("text")).withColumn(
        "selected", col("tail_probability") >= min_probability
    )


def extract_hashed_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's hashed feature indices and their values (strengths), ``sqrt(count / word count)``.

    Each word contributes three features: its first eight bytes, its last two bytes, and whether it repeats
    the previous word. Each text also gets one feature for its log-scale length bucket.
    """
    tokenized = Words.split(Ragged.of_bytes(texts).translate(_NORMALIZATION_TABLE))
    words = tokenized.words
    rows = np.arange(len(texts), dtype=np.uint64)
    prefixes = words.heads()
    suffixes = (
        words.octets_at(np.maximum(words.offsets[1:] - 3, words.offsets[:-1]))
        & BYTE_MASKS[2]
    )
    word_rows = np.repeat(rows, tokenized.counts)
    is_repeat = np.zeros(len(words), np.uint64)
    is_repeat[1:] = (prefixes[1:] == prefixes[:-1]) & (word_rows[1:] == word_rows[:-1])

    def build_keys(row_ids, namespace, tokens):
        return row_ids << FEATURE_BITS | mix64(tokens ^ np.uint64(namespace << 60)) >> (
            64 - FEATURE_BITS
        )

    sorted_keys = np.sort(
        np.concatenate(
            [
                build_keys(word_rows, *group)
                for group in enumerate((prefixes, suffixes, is_repeat))
            ]
        )
    )
    run_offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    strengths = np.sqrt(
        np.diff(run_offsets) / tokenized.counts[unique_keys >> FEATURE_BITS]
    )
    row_offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    )
    length_keys = build_keys(rows, 3, np.log2(tokenized.counts + 1).astype(np.uint64))
    features = (
        np.insert(unique_keys, row_offsets[:-1], length_keys) % (1 << FEATURE_BITS)
    ).astype(np.int32)
    return Ragged(features, row_offsets + np.arange(len(row_offsets))), np.insert(
        strengths, row_offsets[:-1], 1
    ).astype(np.float32)


def penalized_loss(
    parameters: np.ndarray,
    features: Ragged,
    strengths: np.ndarray,
    levels: np.ndarray,
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood with a ridge (L2) penalty on the weights, and its gradient."""
    weights, thresholds, gaps = _unpack_parameters(parameters)
    scores = _compute_latent_scores(
        features, strengths, weights.astype(strengths.dtype)
    )
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_at_least = sigmoid(scores - bounds[levels])
    p_above = sigmoid(scores - bounds[levels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-15)
    grad_lower = p_at_least * (1 - p_at_least) / likelihood
    grad_upper = -p_above * (1 - p_above) / likelihood
    grad_entries = np.repeat(-grad_lower - grad_upper, features.lengths)
    grad_entries *= strengths
    grad_weights = (
        np.bincount(features.values, grad_entries, len(weights)) + ridge * weights
    )
    grad_bounds = np.bincount(levels, grad_lower, len(bounds)) + np.bincount(
        levels + 1, grad_upper, len(bounds)
    )
    grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate([[1], gaps])
    return ridge * weights @ weights / 2 - np.log(likelihood).sum(), np.concatenate(
        [grad_weights, grad_gaps]
    )


def _unpack_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return weights, thresholds and threshold gaps. Gaps are fitted in log space to keep the thresholds ordered."""
    weights, (first_threshold,), log_gaps = np.split(
        parameters, [1 << FEATURE_BITS, (1 << FEATURE_BITS) + 1]
    )
    gaps = np.exp(np.minimum(log_gaps, 50))
    return weights, first_threshold + np.concatenate([[0], np.cumsum(gaps)]), gaps


def _compute_latent_scores(
    features: Ragged, strengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return Ragged(weights[features.values] * strengths, features.offsets).sums(
        np.float64
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features, strengths = extract_hashed_features(texts)
    return build_struct_array(
        features=features.to_list_array(),
        strengths=Ragged(strengths, features.offsets).to_list_array(),
    )


def _predict(texts: pa.Array, shared: Broadcast, min_grade: float) -> pa.Array:
    model = shared.value
    bounds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    tail_probs = sigmoid(
        _compute_latent_scores(*extract_hashed_features(texts), model.weights)
        - bounds[:, None]
    )
    expected_grades = np.array(model.grades, float) @ -np.diff(tail_probs, axis=0)
    return build_struct_array(
        expected_grade=expected_grades,
        tail_probability=tail_probs[bisect_left(model.grades, min_grade)],
    )
