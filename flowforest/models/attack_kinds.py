"""Classification of attacks into analyst-labelled categories, and unsupervised clustering by behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    get,
    lit,
    zip_with,
)

from flowforest.errors import MissingClassError
from flowforest.models.detector import ForestSettings, fit_forest
from flowforest.models.scaling import log_scale_features, standardise_features
from flowforest.operators.sampling import SPLIT_SEED, split
from flowforest.runtime import collect_bounded, map_concurrently, create_small_dataframe


def predict_categories(
    attacks: DataFrame,
    settings: ForestSettings = ForestSettings(),
    max_categories: int = 10_000,
) -> DataFrame:
    """Train a class-weighted random forest and predict the most likely ``category`` for each held-out attack."""
    train, test = split(attacks.drop("label"))
    counts = dict(
        sorted(
            collect_bounded(
                train.groupBy("category").count(), max_categories, "attack categories"
            )
        )
    )
    if not counts and test.isEmpty():
        return test.selectExpr(
            "session_id",
            "category",
            "category AS predicted_category",
            "1D AS confidence",
        )
    if not counts:
        raise MissingClassError("there are no attacks with a category to train on")
    rows_per_class = sum(counts.values()) / len(counts)
    weights = create_small_dataframe(
        attacks.sparkSession,
        [
            (name, float(label), rows_per_class / count)
            for label, (name, count) in enumerate(counts.items())
        ],
        "category string, label double, weight double",
    )
    # Safe to broadcast: the number of classes was checked against ``max_categories`` above.
    detector = fit_forest(
        train.join(broadcast(weights), "category"),
        settings=settings,
        classes=max(len(counts), 2),
    )
    return detector.score(test).select(
        "session_id",
        "category",
        get(lit(list(counts)), col("prediction").cast("int")).alias(
            "predicted_category"
        ),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def cluster_attacks(
    attacks: DataFrame, num_clusters: int = 8, restarts: int = 3, seed: int = SPLIT_SEED
) -> DataFrame:
    """Cluster sessions with k-means on log-scaled, standardised features, keeping the best of ``restarts`` runs.

    ``squared_distance`` is measured to the mean of a cluster's final members, which can differ slightly
    from the fitted centroid if k-means stops before convergence.
    """
    spark = attacks.sparkSession
    points, summary = standardise_features(log_scale_features(attacks), ["session_id"])
    if not summary.varies.any():
        return attacks.selectExpr(
            "session_id", "0 AS cluster_no", "0D AS squared_distance"
        )

    def fit_kmeans(run_index: int):
        return KMeans(
            k=num_clusters, seed=seed + run_index, predictionCol="cluster_no"
        ).fit(points)

    model = min(
        map_concurrently(spark, fit_kmeans, range(restarts)),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    assignments = model.transform(points)
    # One mean per cluster, so the broadcast is bounded by ``num_clusters``.
    means = assignments.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squares = zip_with(
        vector_to_array("features"),
        "mean",
        lambda value, mean: (value - mean) * (value - mean),
    )
    squared_distance = aggregate(squares, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(broadcast(means), "cluster_no").select(
        "session_id", "cluster_no", squared_distance.alias("squared_distance")
    )
