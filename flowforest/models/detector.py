"""MLlib tree ensembles packaged with their input feature lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowforest.models.ranking import TOP_FEATURE_COUNT, by_importance
from flowforest.runtime import collect_bounded
from flowforest.schema import ATTACK, CLASSES, FEATURES
from flowforest.sources import files

# MLlib's default random forest seed on the JVM. PySpark's own default varies between processes.
FOREST_SEED = 207336481

_INDEXED_SUFFIX = "__indexed"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Splits minimise Gini impurity; other parameters use MLlib's defaults.

    The model stores every distinct value of its string features, so training fails if their total number
    exceeds ``max_names``.
    """

    trees: int = 100
    depth: int = 5
    bins: int = 32
    seed: int = FOREST_SEED
    max_names: int = 10_000


class Detector:
    """A fitted pipeline that assembles feature columns into a vector and classifies it."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline

    @classmethod
    def load(cls, path: str) -> "Detector":
        """Load a detector written to ``path`` by :meth:`save`."""
        return cls(PipelineModel.load(str(path)))

    def save(self, path: str) -> None:
        """Save the model and its ordered feature list, overwriting any existing model."""
        files.require_safe_to_overwrite(SparkSession.active(), path, "metadata,stages")
        self.pipeline.write().overwrite().save(str(path))

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns, in vector order."""
        return tuple(
            name.removesuffix(_INDEXED_SUFFIX)
            for name in self.pipeline.stages[-2].getInputCols()
        )

    @cached_property
    def categories(self) -> dict[str, list[str]]:
        """The categories seen during training for each string feature, including unselected features."""
        indexer = self.pipeline.stages[0]
        if not isinstance(indexer, StringIndexerModel):
            return {}
        return dict(
            zip(indexer.getInputCols(), map(list, indexer.labelsArray), strict=True)
        )

    @property
    def model(self):
        """The fitted MLlib classifier."""
        return self.pipeline.stages[-1]

    @cached_property
    def importances(self) -> dict[str, float]:
        """Feature importances (normalised mean decrease in impurity), in vector order."""
        return dict(
            zip(
                self.features,
                self.model.featureImportances.toArray().tolist(),
                strict=True,
            )
        )

    def score(self, sessions: DataFrame) -> DataFrame:
        """Add ``prediction`` and the vectors ``features``, ``raw_prediction`` and ``probability``."""
        return self.pipeline.transform(sessions)

    def verdicts(self, sessions: DataFrame) -> DataFrame:
        """Add ``attack_probability`` and a binary ``prediction`` that is 1 when the probability exceeds 0.5."""
        probability = vector_to_array("probability")[ATTACK].alias("attack_probability")
        scored = self.score(sessions).select(*sessions.columns, probability)
        return scored.withColumn(
            "prediction", (col("attack_probability") > 0.5).cast("double")
        )


def fit_forest(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
    classes: int = len(CLASSES),
) -> Detector:
    """Train a random forest to predict ``label``.

    The ``weight`` column, if present, provides sample weights. String features are treated as unordered
    categories, with an extra category for values not seen during training.
    """
    forest = _LazyForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
    )
    return _fit(forest, examples, features, classes, settings.max_names)


def fit_two_stage_forest(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
    top_k: int = TOP_FEATURE_COUNT,
) -> tuple[Detector, Detector]:
    """Train one forest on all ``features`` and a second on the first's ``top_k`` most important features."""
    full_detector = fit_forest(examples, features, settings)
    return full_detector, fit_forest(
        examples, by_importance(full_detector.importances)[:top_k], settings
    )


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    num_trees: int = 20,
    max_depth: int = 5,
) -> Detector:
    """Train gradient-boosted trees to predict ``label``, using ``weight`` as sample weights if present."""
    classifier = GBTClassifier(maxIter=num_trees, maxDepth=max_depth, seed=FOREST_SEED)
    return _fit(classifier, examples, features, len(CLASSES), ForestSettings.max_names)


def _fit(
    classifier: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    classes: int,
    max_categories: int,
) -> Detector:
    classifier.setRawPredictionCol("raw_prediction")
    if "weight" in examples.columns:
        classifier.setWeightCol("weight")
    string_cols = [
        name
        for name, dtype in examples.dtypes
        if name in {*features, *FEATURES} and dtype == "string"
    ]
    input_cols = [
        name + _INDEXED_SUFFIX if name in string_cols else name for name in features
    ]
    stages = [VectorAssembler(inputCols=input_cols, outputCol="features")]
    if string_cols:
        indexer = _fit_indexer(examples, string_cols, max_categories)
        classifier.setMaxBins(
            max(
                classifier.getMaxBins(),
                *(len(labels) + 1 for labels in indexer.labelsArray),
            )
        )
        stages.insert(0, indexer)
    # Setting the class count in the label metadata saves MLlib a pass and fixes the probability vector's length.
    train = examples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )
    return Detector(
        PipelineModel([*stages, classifier.fit(PipelineModel(stages).transform(train))])
    )


def _fit_indexer(
    examples: DataFrame, string_cols: list[str], max_categories: int
) -> StringIndexerModel:
    """Fit a StringIndexer, checking cardinality first because the model stores every distinct value."""
    collect_bounded(
        examples.unpivot([], string_cols, "feature", "name").distinct(),
        max_categories,
        "names in text features",
    )
    output_cols = [name + _INDEXED_SUFFIX for name in string_cols]
    indexer = StringIndexer(
        inputCols=string_cols,
        outputCols=output_cols,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(examples)


class _LazyForestModel(RandomForestClassificationModel):
    """A forest model that creates Python wrappers for its trees lazily, saving about a second per fit.

    To discover a new model's params, PySpark evaluates every attribute that is not a property.
    """

    trees = property(RandomForestClassificationModel.trees.func)


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)
