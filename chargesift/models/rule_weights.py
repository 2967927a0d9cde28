"""Weights for the four rules, learned from the labels."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargesift.analytics.tuning import count_labels_by_flags
from chargesift.rule_set import FLAG_COLUMNS

TERMS = ["intercept", *(flag.removeprefix("flag_") for flag in FLAG_COLUMNS)]

_RESULT_SCHEMA = pa.schema(
    [
        ("term", pa.string()),
        ("coefficient", pa.float64()),
        ("training_rows", pa.int64()),
    ]
)
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-13


def learn_rule_weights(scored: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of the label on the flags and return its log-odds coefficients.

    Minimises the mean log loss plus ``l2_penalty`` times the sum of the squared flag coefficients.
    The loss depends only on the label counts per flag pattern, so Spark scans the data once instead of
    once per iteration. Null flags count as false. The result is empty unless both classes are present.
    """
    pattern_counts = count_labels_by_flags(scored).collect()
    fraud_counts = np.array([row.frauds for row in pattern_counts])
    legit_counts = np.array([row.legits for row in pattern_counts])
    result = _RESULT_SCHEMA.empty_table()
    if fraud_counts.any() and legit_counts.any():
        features = np.array(
            [
                [1.0, *(bool(row[flag]) for flag in FLAG_COLUMNS)]
                for row in pattern_counts
            ]
        )
        num_rows = int(fraud_counts.sum() + legit_counts.sum())
        coefficients = _fit_logistic_regression(
            features, fraud_counts / num_rows, legit_counts / num_rows, l2_penalty
        )
        result = pa.table(
            [TERMS, coefficients, [num_rows] * len(TERMS)], schema=_RESULT_SCHEMA
        )
    return scored.sparkSession.createDataFrame(result)


def _fit_logistic_regression(
    x: np.ndarray, w_fraud: np.ndarray, w_legit: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit by Newton's method, damped so that no step changes a pattern's log odds by more than 1."""
    ridge = 2 * l2_penalty * np.diag([0.0] + [1.0] * len(FLAG_COLUMNS))
    coefficients = np.zeros(len(TERMS))
    for _ in range(_MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-x @ coefficients))
        gradient = (
            x.T @ ((w_fraud + w_legit) * probability - w_fraud) + ridge @ coefficients
        )
        hessian = (
            x.T * (w_fraud + w_legit) * probability * (1 - probability)
        ) @ x + ridge
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(x @ step).max()
        coefficients -= step / max(max_logit_change, 1.0)
        if max_logit_change < _TOLERANCE:
            break
    return coefficients
