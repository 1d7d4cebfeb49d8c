"""Deficit round-robin scheduling of token queues, in a closed form that any task can evaluate at any round.

In each round, every queue in turn adds its quantum to its deficit, emits as many whole tokens as that
covers, and carries the remainder into the next round (Shreedhar and Varghese, SIGCOMM 1995). The quanta sum
to one window. Since documents can be split anywhere, a queue's emitted token count is the integer part of
its cumulative credit, and its deficit is the fractional part. Each partition can therefore compute its exact
starting deficits without waiting for other partitions.
"""

from collections.abc import Sequence

import numpy as np

# Fixed-point scale for storing credit as integers. Leaves room for 10^14 tokens per queue.
CREDIT_PER_TOKEN = 2**16


class DeficitRoundRobin:
    """A schedule that interleaves tokens from queues of the given sizes according to ``weights``.

    When a queue is exhausted, a new phase begins and its quantum is redistributed among the rest. Zero-weight
    queues are deferred until all others are exhausted, then interleaved in proportion to their sizes.
    """

    def __init__(
        self, queue_sizes: Sequence[int], weights: Sequence[float], window: int
    ):
        self._tokens = np.array(queue_sizes, np.int64)
        credits = [np.zeros_like(self._tokens)]
        quanta = []
        while (backlog := self._tokens * CREDIT_PER_TOKEN - credits[-1]).max() > 0:
            active_weights = np.where(backlog > 0, weights, 0)
            active_weights = (
                active_weights
                if active_weights.any()
                else np.where(backlog > 0, self._tokens, 0)
            )
            quantum = np.ceil(
                active_weights / active_weights.sum() * window * CREDIT_PER_TOKEN
            ).astype(np.int64)
            n_rounds = (-(-backlog[quantum > 0] // quantum[quantum > 0])).min()
            quanta.append(quantum)
            credits.append(credits[-1] + n_rounds * quantum)
        self._credits = np.array(credits)
        self._quanta = np.array(quanta)

    def locate(
        self, queue_ids: np.ndarray, token_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output position and the number of tokens left in its turn, including itself."""
        rows = np.arange(len(queue_ids))
        required_credit = (token_offsets + 1) * CREDIT_PER_TOKEN
        phases = (self._credits[:, queue_ids] < required_credit).sum(axis=0) - 1
        quanta = self._quanta[phases]
        rounds_into_phase = (
            required_credit - 1 - self._credits[phases, queue_ids]
        ) // quanta[rows, queue_ids]
        credited, deficits = np.divmod(
            self._credits[phases] + rounds_into_phase[:, None] * quanta,
            CREDIT_PER_TOKEN,
        )
        emitted = np.minimum(credited, self._tokens)
        turn_sizes = np.minimum(
            (deficits + quanta) // CREDIT_PER_TOKEN, self._tokens - emitted
        )
        remaining = (emitted + turn_sizes)[rows, queue_ids] - token_offsets
        return (
            emitted.sum(axis=1)
            + turn_sizes.cumsum(axis=1)[rows, queue_ids]
            - remaining,
            remaining,
        )
