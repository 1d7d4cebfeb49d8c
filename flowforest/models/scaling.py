"""Feature scaling for models that, unlike trees, are sensitive to scale."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from flowforest.operators.moments import Moments, compute_moments
from flowforest.runtime import checkpoint
from flowforest.schema import FEATURES


def log_scale_features(examples: DataFrame) -> DataFrame:
    """Replace each feature x with sign(x) * ln(1 + |x|) to compress the heavy tails of sizes and rates."""
    return examples.withColumns(
        {name: expr(f"signum({name}) * log1p(abs({name}))") for name in FEATURES}
    )


def standardise_features(
    examples: DataFrame, keep_columns: Sequence[str]
) -> tuple[DataFrame, Moments]:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0.

    Return a DataFrame of ``keep_columns`` and a ``features`` vector, checkpointed for iterative fitting,
    along with the moments used for scaling.
    """
    moments = compute_moments(examples, FEATURES)
    scaled_columns = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, moments.mean.tolist(), moments.stddev.tolist(), strict=True
        )
    ]
    return (
        checkpoint(
            examples.select(
                *keep_columns, array_to_vector(array(*scaled_columns)).alias("features")
            )
        ),
        moments,
    )
