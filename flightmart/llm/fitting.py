"""Fit small classifiers on a bounded sample of labelled rows."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, row_number, xxhash64

NEWTON_ITERATIONS = 50


def sample_per_label(labelled: DataFrame, label_counts: dict, bound: int) -> DataFrame:
    """Sample at most ``bound`` distinct ``(doc_id, label)`` rows per label by hashing the id.

    ``label_counts`` maps each label to its row count. The scan uses it to downsample every label to
    about twice the bound, so ranking a label in a single task stays cheap regardless of its size.
    """
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    fraction = lit(0.0)
    if label_counts:
        fractions = [2 * bound / count for count in label_counts.values()]
        fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[
            col("label")
        ]
    rank = row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    sampled = (
        labelled.select("doc_id", "label").filter(uniform_hash < fraction).distinct()
    )
    return sampled.withColumn("rank", rank).filter(col("rank") <= bound).drop("rank")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression by Newton's method and return (coefficients, intercept).

    ``l2_penalty`` applies to the standardised features. It keeps the coefficients finite when the
    classes are separable or one is missing. Empty input returns all zeros.
    """
    if not len(features):
        return np.zeros(features.shape[1]), 0.0
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = 1.0
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(features))])
    params = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_ITERATIONS):
        probs = sigmoid(design_matrix @ params)
        gradient = design_matrix.T @ (weights * (probs - labels)) + l2_penalty * params
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(params)), gradient)
        params -= step / max(1.0, np.abs(step).max())
    coefficients = params[:-1] / std
    return coefficients, float(params[-1] - coefficients @ mean)
