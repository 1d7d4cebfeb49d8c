"""Policy for detecting model degradation and promoting a candidate forest."""

import math
from dataclasses import dataclass, replace

from flowforest.models.detector import ForestSettings


@dataclass(frozen=True)
class Standing:
    """Detector state after a batch. Its size is constant regardless of how long the detector has run.

    ``version`` identifies the active forest, which was trained after batch ``forest_batch`` (``None`` for the
    initial forest). The ``usual_*`` fields hold its baseline counts from the evaluation windows it has passed,
    and the ``recent_*`` fields hold the counts for the current window. The candidate, if any, was trained after
    ``candidate_batch`` and has made ``candidate_errors`` errors in the current window.
    """

    version: int = 0
    forest_batch: int | None = None
    usual_reviews: int = 0
    usual_errors: int = 0
    recent_reviews: int = 0
    recent_errors: int = 0
    candidate_batch: int | None = None
    candidate_errors: int = 0

    def counting(
        self, review_count: int, error_count: int, candidate_error_count: int = 0
    ) -> "Standing":
        """Return a copy with the given counts added to the current window."""
        return replace(
            self,
            recent_reviews=self.recent_reviews + review_count,
            recent_errors=self.recent_errors + error_count,
            candidate_errors=self.candidate_errors + candidate_error_count,
        )

    def reopened(self, **overrides) -> "Standing":
        """Return a copy with the current window reset and ``overrides`` applied."""
        return replace(
            self, recent_reviews=0, recent_errors=0, candidate_errors=0, **overrides
        )


@dataclass(frozen=True)
class RetrainingPolicy:
    """Decides when to retrain the forest and when to promote a candidate.

    An evaluation window closes with the batch that brings it to ``min_reviews``. The forest has degraded if the
    window's error rate exceeds the baseline by more than both ``tolerance`` and ``min_deviations`` standard
    errors. ``min_deviations`` must be high because every window is tested (multiple comparisons). A candidate
    is then trained on the sessions reviewed in the last ``training_batches`` batches, and is promoted if it
    makes fewer errors than the active forest on a window of held-out sessions.
    """

    min_reviews: int = 100
    tolerance: float = 0.03
    min_deviations: float = 4.0
    training_batches: int = 100
    forest: ForestSettings = ForestSettings()

    def decide(self, state: Standing, batch_id: int) -> tuple[str, Standing]:
        """Return the event (``watching``, ``steady``, ``worse``, ``promoted`` or ``refused``) and the next state."""
        if state.recent_reviews < max(self.min_reviews, 1):
            return "watching", state
        if state.candidate_batch is not None:
            if state.candidate_errors < state.recent_errors:
                candidate_counts = state.recent_reviews, state.candidate_errors
                return "promoted", Standing(
                    state.version + 1, state.candidate_batch, *candidate_counts
                )
            return "refused", state.reopened(candidate_batch=None)
        if self._is_worse(state):
            return "worse", state.reopened(candidate_batch=batch_id)
        return "steady", state.reopened(
            usual_reviews=state.usual_reviews + state.recent_reviews,
            usual_errors=state.usual_errors + state.recent_errors,
        )

    def _is_worse(self, state: Standing) -> bool:
        baseline_reviews = state.usual_reviews
        recent_reviews = state.recent_reviews
        if not baseline_reviews:
            return False
        rate_increase = (
            state.recent_errors / recent_reviews - state.usual_errors / baseline_reviews
        )
        pooled_rate = (state.usual_errors + state.recent_errors) / (
            baseline_reviews + recent_reviews
        )
        standard_error = math.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / baseline_reviews + 1 / recent_reviews)
        )
        return rate_increase > max(self.tolerance, self.min_deviations * standard_error)
