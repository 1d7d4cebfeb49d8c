"""Streaming detector that monitors its error rate and retrains its forest when it degrades."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from flowforest.models.detector import fit_forest
from flowforest.models.examples import checkpoint_examples
from flowforest.models.inference import score
from flowforest.models.node_tables import node_table
from flowforest.models.saved_forest import SavedForest, load_forest
from flowforest.operators.cleaning import filter_scorable
from flowforest.operators.reviews import filter_decided_reviews
from flowforest.operators.sampling import with_class_weights, count_by_class
from flowforest.runtime import (
    checkpoint,
    run_actions_concurrently,
    create_small_dataframe,
)
from flowforest.schema import ATTACK, FEATURES
from flowforest.sources.batch_tables import AppendTable
from flowforest.streaming.job import (
    StreamingJob,
    deduplicate_stream,
    keep_latest_per_arrow_batch,
)
from flowforest.streaming.succession import RetrainingPolicy, Standing

_REVIEW_COLUMNS = ("reviewed_at", "review_id", "label")
_HISTORY_SCHEMA = f"""
    batch_no bigint, model_version int, scored_rows bigint, alert_rows bigint, reviewed_rows bigint,
    error_rows bigint, error_rate double, candidate_error_rows bigint, event string,
    standing struct<{", ".join(f"{field.name}: bigint" for field in fields(Standing))}>
"""


class AdaptiveDetector(StreamingJob):
    """Scores a session stream, evaluates the active forest against a review stream, and retrains automatically.

    A stream-stream join matches each review to its session regardless of arrival order or lateness, so a batch
    does not need to read earlier sessions. A candidate is trained in the background while scoring continues, then
    evaluated on newly reviewed sessions outside its training set. ``policy`` decides when to retrain and promote.

    ``verdicts`` holds every scored session with the ``model_version`` that scored it, ``forests`` holds each
    candidate under the batch that triggered its training, and ``history`` holds one row per batch. The history
    row is written last and identifies the forest for the next batch, which makes model promotion atomic.
    """

    def __init__(
        self,
        folder: str,
        initial_forest: SavedForest,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ):
        super().__init__(folder)
        self._policy = policy
        self._loaded: dict[int | None, SavedForest] = {None: initial_forest}
        self._trainer = ThreadPoolExecutor(1)
        self._training: Future | None = None
        self._examples = AppendTable(self.location("examples"))
        self.verdicts = AppendTable(self.location("verdicts"))
        self.forests = AppendTable(self.location("forests"))
        self.history = AppendTable(self.location("history"))

    def transform(self, sessions: DataFrame, reviews: DataFrame) -> DataFrame:
        scorable = filter_scorable(sessions).select("session_id", *FEATURES)
        latest_reviews = keep_latest_per_arrow_batch(
            filter_decided_reviews(reviews).select("session_id", *_REVIEW_COLUMNS),
            "session_id",
            _REVIEW_COLUMNS,
        )
        reviewed = scorable.join(
            deduplicate_stream(latest_reviews, ["review_id"]), "session_id"
        )
        return scorable.unionByName(reviewed, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = (
            Standing(*self.history.read_batches(spark, batch_id - 1).first().standing)
            if batch_id
            else Standing()
        )
        checkpointed = checkpoint(batch_df)
        is_reviewed = col("review_id").isNotNull()
        forest = self._forest(spark, state.forest_batch)
        scored = score(checkpointed.filter(~is_reviewed), forest).withColumn(
            "model_version", lit(state.version)
        )
        predictions, examples = run_actions_concurrently(
            spark,
            lambda: self.verdicts.append(scored, batch_id),
            lambda: self._examples.append(
                _keep_latest_review(checkpointed.filter(is_reviewed)), batch_id
            ),
        )
        prediction_counts = predictions.agg(
            count("*"), count_if(col("prediction") == ATTACK)
        ).first()
        (review_count, error_count, candidate_error_count), (event, next_state) = (
            self._review(examples, state, batch_id)
        )
        error_rate = error_count / review_count if review_count else None
        history_row = (
            batch_id,
            state.version,
            *prediction_counts,
            review_count,
            error_count,
            error_rate,
            candidate_error_count,
            event,
            asdict(next_state),
        )
        self.history.append(
            create_small_dataframe(spark, [history_row], _HISTORY_SCHEMA), batch_id
        )
        retained_batches = (None, next_state.forest_batch, next_state.candidate_batch)
        self._loaded = {
            forest_batch: cached_forest
            for forest_batch, cached_forest in self._loaded.items()
            if forest_batch in retained_batches
        }
        if next_state.candidate_batch is not None:
            self._ensure_training(spark, next_state.candidate_batch)

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Run the streaming job, then wait for any candidate that is still training."""
        try:
            super().run(*streams, every=every)
        finally:
            self.await_training()

    def await_training(self) -> None:
        """Block until background training finishes, re-raising its exception if it failed."""
        if self._training:
            self._training.result()

    def _review(
        self, examples: DataFrame, state: Standing, batch_id: int
    ) -> tuple[tuple, tuple[str, Standing]]:
        """Return the batch's counts of reviews, active forest errors and candidate errors, and the policy decision."""
        spark = examples.sparkSession
        forest = self._forest(spark, state.forest_batch)
        if state.candidate_batch is None:
            counts = _count_rows_and_errors(examples, forest)
            event, next_state = self._policy.decide(state.counting(*counts), batch_id)
            if event == "worse" and not all(
                count_by_class(
                    _keep_latest_review(self._lessons(spark, batch_id))
                ).values()
            ):
                next_state = next_state.reopened(candidate_batch=None)
            return (*counts, None), (event, next_state)
        if not self.forests.has_batch(spark, state.candidate_batch):
            return (*_count_rows_and_errors(examples, forest), None), (
                "training",
                state,
            )
        holdout = checkpoint(
            examples.join(
                self._lessons(spark, state.candidate_batch), "session_id", "left_anti"
            )
        )
        counts = (
            *_count_rows_and_errors(holdout, forest),
            _count_rows_and_errors(holdout, self._forest(spark, state.candidate_batch))[
                1
            ],
        )
        return counts, self._policy.decide(state.counting(*counts), batch_id)

    def _forest(self, spark: SparkSession, batch_id: int | None) -> SavedForest:
        if batch_id not in self._loaded:
            self._loaded[batch_id] = load_forest(
                self.forests.read_batches(spark, batch_id)
            )
        return self._loaded[batch_id]

    def _lessons(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the reviewed sessions used to train the candidate for ``batch_id``."""
        return self._examples.read_batches(
            spark, *range(batch_id + 1)[-self._policy.training_batches :]
        )

    def _ensure_training(self, spark: SparkSession, batch_id: int) -> None:
        """Train the candidate for ``batch_id`` unless it exists or is in progress; start over after a restart."""

        def train() -> None:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
            training_data = self._lessons(spark, batch_id)
            examples = with_class_weights(
                checkpoint_examples(
                    _keep_latest_review(training_data), source=training_data
                )
            )
            self.forests.append(
                node_table(spark, fit_forest(examples, settings=self._policy.forest)),
                batch_id,
            )

        if self._training is None or self._training.done():
            self.await_training()
            if not self.forests.has_batch(spark, batch_id):
                self._training = self._trainer.submit(train)


def _keep_latest_review(reviewed: DataFrame) -> DataFrame:
    """Deduplicate by session, keeping the label from the latest review."""
    latest = F.max(struct(*_REVIEW_COLUMNS, *FEATURES)).alias("latest")
    return reviewed.groupBy("session_id").agg(latest).select("session_id", "latest.*")


def _count_rows_and_errors(examples: DataFrame, forest: SavedForest) -> tuple[int, int]:
    """Return the number of ``examples`` and the number that ``forest`` misclassifies."""
    predictions = score(examples, forest, ["label"])
    return tuple(
        predictions.agg(count("*"), count_if(col("prediction") != col("label"))).first()
    )
