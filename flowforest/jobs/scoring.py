"""Batch inference jobs. Predictions include the ``session_id`` and, if present, the source document's ``_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, count, lit

from flowforest.jobs.training import TrainingOptions, train_detector
from flowforest.models.detector import Detector
from flowforest.models.inference import score
from flowforest.models.saved_forest import load_forest
from flowforest.operators.captures import LINE_KEY, accepted_sessions
from flowforest.operators.categories import encode_categories
from flowforest.operators.cleaning import (
    cast_categorical,
    normalize_sessions,
    filter_scorable,
)
from flowforest.schema import FEATURES
from flowforest.sources.catalog import Field
from flowforest.sources.collections import Collection, write_reports

_ID_COLUMNS = ("session_id", "_id")


def score_with_saved_forest(
    raw_df: DataFrame, nodes: DataFrame, target: Collection, report_dir: str
) -> DataFrame:
    """Score all scorable sessions with the forest in ``nodes`` and overwrite ``target`` with the predictions.

    Also writes a ``coverage`` report with the counts of scored and unscorable sessions.
    """
    forest = load_forest(nodes)
    sessions = normalize_sessions(raw_df, keep=_ID_COLUMNS)
    predictions = target.store(
        score(filter_scorable(sessions), forest, _get_id_columns(sessions))
    )
    unscored_count = raw_df.agg(count("*")).scalar() - col("scored_rows")
    coverage = predictions.agg(count("*").alias("scored_rows")).withColumn(
        "unscored_rows", unscored_count
    )
    write_reports(report_dir, {"coverage": coverage})
    return predictions


def classify_unlabelled(
    raw_df: DataFrame,
    model_dir: str,
    target: Collection,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train and save the two-stage forest on all labelled sessions, then use it to classify the unlabelled ones."""
    sessions = normalize_sessions(raw_df, keep=_ID_COLUMNS)
    train_detector(sessions, model_dir, options)
    return classify_with_saved_model(
        sessions.filter(col("label").isNull()), model_dir, target
    )


def classify_with_saved_model(
    raw_df: DataFrame, model_dir: str, target: Collection
) -> DataFrame:
    """Classify all scorable sessions with a saved :class:`Detector` and overwrite ``target`` with the predictions.

    Features that the model treats as categorical may hold any category; all others must be finite numbers.
    """
    sessions = normalize_sessions(raw_df, keep=_ID_COLUMNS)
    scored_df = _classify(sessions, Detector.load(model_dir), _get_id_columns(sessions))
    return target.store(scored_df.drop(*FEATURES))


def classify_captures(
    lines: DataFrame,
    fields: Sequence[Field],
    codes: DataFrame,
    model_dir: str,
    target: Collection,
) -> DataFrame:
    """Overwrite ``target`` with a saved :class:`Detector`'s predictions for all scorable capture lines.

    Each prediction includes the line's key, categorical features and original ``label``. ``unseen_category``
    flags rows with a category that was absent from the training data, so the model learnt nothing about it.
    """
    detector = Detector.load(model_dir)
    scored_df = _classify(
        encode_categories(accepted_sessions(lines, fields), codes),
        detector,
        [*LINE_KEY, "label"],
    )
    seen_flags = array(
        lit(True),
        *(col(feature).isin(values) for feature, values in detector.categories.items())
    )
    has_unseen = array_contains(seen_flags, False).alias("unseen_category")
    return target.store(
        scored_df.select(
            *LINE_KEY,
            *detector.categories,
            has_unseen,
            "label",
            "attack_probability",
            "prediction"
        )
    )


def _classify(
    sessions: DataFrame, detector: Detector, keep_cols: Sequence[str]
) -> DataFrame:
    numeric_cols = [name for name in FEATURES if name not in detector.categories]
    return detector.verdicts(
        cast_categorical(
            filter_scorable(sessions, numeric_cols), detector.categories
        ).select(*keep_cols, *FEATURES)
    )


def _get_id_columns(sessions: DataFrame) -> list[str]:
    return [name for name in _ID_COLUMNS if name in sessions.columns]
