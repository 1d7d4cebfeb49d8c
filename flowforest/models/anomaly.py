"""Anomaly detection based on distance from normal traffic. Requires no attack examples."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowforest.errors import MissingClassError
from flowforest.models.batches import with_computed_columns
from flowforest.models.scaling import log_scale_features
from flowforest.operators.cleaning import filter_scorable
from flowforest.operators.moments import Moments, compute_moments
from flowforest.operators.ordering import exact_quantiles
from flowforest.runtime import checkpoint
from flowforest.schema import FEATURES, NORMAL

# Added to every variance to keep distances finite when a feature is constant in normal traffic.
_VARIANCE_FLOOR = 1e-3


def anomaly_scores(sessions: DataFrame, normal_percent: int = 99) -> DataFrame:
    """Score every scorable session and flag those above the ``normal_percent`` percentile of normal scores.

    The score is the Mahalanobis distance of the log-scaled features from the distribution of normal
    sessions (label 0), so it also detects unusual combinations of otherwise typical values.
    """
    scaled = log_scale_features(filter_scorable(sessions))
    is_normal = col("label") == NORMAL
    normal_moments = compute_moments(scaled.filter(is_normal), FEATURES)
    if not normal_moments.count:
        raise MissingClassError("there is no normal session (label 0) to learn from")
    mean = normal_moments.mean
    whitening = _compute_whitening_matrix(normal_moments)

    def compute_distance(values: np.ndarray) -> list[np.ndarray]:
        # Use explicit sums for determinism: rounding in a matrix product can depend on a row's position in the batch.
        deviations = values - mean[:, None]
        squares = (
            sum(map(np.multiply, row[: i + 1], deviations)) ** 2
            for i, row in enumerate(whitening)
        )
        return [np.sqrt(sum(squares))]

    scores = checkpoint(
        with_computed_columns(
            scaled, ["session_id", "label"], compute_distance, ["anomaly_score"]
        )
    )
    normal_scores = scores.filter(is_normal).select(
        "label", col("anomaly_score").alias("value")
    )
    threshold = (
        exact_quantiles(normal_scores, ["label"], [normal_percent], 100)
        .select("value")
        .scalar()
    )
    return scores.withColumn("is_anomaly", col("anomaly_score") > threshold)


def _compute_whitening_matrix(moments: Moments) -> np.ndarray:
    """Return the lower triangular matrix that decorrelates centred features and scales them to unit variance."""
    covariance = moments.scatter / max(moments.count - 1, 1) + _VARIANCE_FLOOR * np.eye(
        len(FEATURES)
    )
    return np.linalg.inv(np.linalg.cholesky(covariance))
