"""Jobs that preprocess sessions and write them as training tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flowforest.functions.arrays import columns_to_array, select_elements
from flowforest.models.examples import distinct_examples
from flowforest.operators.cleaning import normalize_sessions, clean, deduplicate
from flowforest.operators.sampling import with_class_weights
from flowforest.runtime import checkpoint
from flowforest.schema import FEATURES
from flowforest.sources.collections import Collection


def write_training_table(raw_df: DataFrame, target: Collection) -> DataFrame:
    """Write the cleaned, rounded and deduplicated sessions with their ``features`` and class-balancing ``weight``."""
    deduplicated_df = deduplicate(clean(normalize_sessions(raw_df), rounded=True))
    features_df = checkpoint(
        deduplicated_df.select(
            "session_id", "label", columns_to_array().alias("features")
        )
    )
    return target.store(
        with_class_weights(features_df).select(
            "session_id", "label", "weight", "features"
        )
    )


def write_reduced_table(
    raw_df: DataFrame, feature_indices: Sequence[int], target: Collection
) -> DataFrame:
    """Write the training sessions with only the selected features, as ``top_features`` and ``feature_names``."""
    features_df = distinct_examples(normalize_sessions(raw_df)).withColumn(
        "features", columns_to_array()
    )
    return target.store(
        features_df.select(
            "session_id",
            "label",
            select_elements("features", feature_indices).alias("top_features"),
            lit([FEATURES[index] for index in feature_indices]).alias("feature_names"),
        )
    )
