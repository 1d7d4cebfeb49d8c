"""Logistic regression detector with interpretable coefficients."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from flowforest.models.scaling import standardise_features
from flowforest.operators.sampling import with_class_weights
from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES


def logistic_coefficients(examples: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Fit a class-weighted logistic regression on standardised features and return one row per term.

    The ``objective`` is the weighted mean log loss plus ``penalty`` times the sum of the squared
    coefficients, excluding the intercept.
    """
    scaled_df, moments = standardise_features(
        with_class_weights(examples), ["label", "weight"]
    )
    # MLlib halves its regularisation term, and its built-in standardisation would use the row weights.
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, weightCol="weight", maxIter=500
    )
    model = estimator.fit(scaled_df)
    objective = model.summary.objectiveHistory[-1]
    terms = [
        *zip(
            FEATURES,
            moments.mean,
            moments.stddev,
            model.coefficients.toArray(),
            strict=True,
        ),
        ("intercept", None, None, model.intercept),
    ]
    schema = "term string, mean_value double, stddev_value double, coefficient double, objective double"
    return create_small_dataframe(
        examples.sparkSession, [(*term, objective) for term in terms], schema
    )
