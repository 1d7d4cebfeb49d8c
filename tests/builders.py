"""Builders for small synthetic test tables."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowforest.runtime import create_small_dataframe
from flowforest.schema import FEATURES
from tests.awkward_data import NOON

NODE_SCHEMA = "tree_no int, node_no int, feature_index int, threshold double, weight0 double, weight1 double"

# Each attack category increases one feature; every category except stealth also increases ``sttl``.
SIGNAL_FEATURES = {"flood": "spkts", "probe": "ct_dst_ltm", "stealth": "dur"}


def make_feature_table(
    spark: SparkSession, values: np.ndarray, labels=None, **extra_columns
) -> DataFrame:
    """Build one session per row of the feature matrix ``values``, with IDs starting at 0."""
    label_array = pa.array(
        [0] * len(values) if labels is None else list(labels), pa.int32()
    )
    features = dict(zip(FEATURES, np.asarray(values, float).T, strict=True))
    table = pa.table(
        {
            "session_id": np.arange(len(values)),
            **features,
            "label": label_array,
            **extra_columns,
        }
    )
    return spark.createDataFrame(table)


def make_synthetic_sessions(spark: SparkSession, num_rows: int = 1500) -> DataFrame:
    """Generate three weeks of random sessions; every fifth is an attack with increased :data:`SIGNAL_FEATURES`."""
    values = np.random.default_rng(7).normal(size=(num_rows, len(FEATURES))).round(3)
    values[:, FEATURES.index("swin")] = 255
    categories = [
        list(SIGNAL_FEATURES)[row % 3] if row % 5 == 0 else ""
        for row in range(num_rows)
    ]
    for row, category in enumerate(categories):
        if category:
            values[row, FEATURES.index(SIGNAL_FEATURES[category])] += 8
            values[row, FEATURES.index("sttl")] += 0 if category == "stealth" else 8
    start_times = [
        NOON + timedelta(days=21) * row / num_rows for row in range(num_rows)
    ]
    labels = [int(bool(category)) for category in categories]
    return make_feature_table(
        spark, values, labels, attack_cat=categories, stime=start_times
    ).repartition(2)


def make_node_table(spark: SparkSession, rows) -> DataFrame:
    """Build a forest node table from ``rows``."""
    return create_small_dataframe(spark, rows, NODE_SCHEMA)


def recall_by_label(predictions: DataFrame) -> dict[float, float]:
    """Return the fraction of rows predicted correctly for each label."""
    predictions_pdf = predictions.select("label", "prediction").toPandas()
    return (
        (predictions_pdf.label == predictions_pdf.prediction)
        .groupby(predictions_pdf.label)
        .mean()
        .to_dict()
    )
