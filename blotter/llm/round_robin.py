"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, 1996).

In every round, each queue's deficit grows by its quantum. The queue emits as many whole tokens as
the deficit covers and carries the remainder into the next round. Because all tokens are the same
size, a queue has emitted ``floor(rounds * quantum)`` tokens, capped at its length. Each task can
therefore compute the deficits from earlier rounds without waiting for other tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

# Fixed-point units per token. Integer quanta and deficits avoid accumulating rounding error.
PARTS = 1 << 16


@dataclass(frozen=True)
class RoundRobin:
    """A schedule defined by queue ``lengths`` (in tokens) and ``quanta``, in service order."""

    lengths: np.ndarray
    quanta: np.ndarray

    @classmethod
    def sharing(
        cls, window_size: int, lengths: Sequence[int], weights: Sequence[float]
    ) -> Self:
        """Build a schedule with quanta proportional to the weights, filling one window per round."""
        bounds = np.rint(np.cumsum(weights) / (sum(weights) or 1) * window_size * PARTS)
        quanta = np.maximum(np.diff(bounds, prepend=0), 1).astype(np.int64)
        return cls(np.array(lengths, np.int64), quanta)

    def without_idle_turns(self) -> Self:
        """Return a copy with quanta of at least one token, preserving each queue's split points."""
        return replace(self, quanta=np.maximum(self.quanta, PARTS))

    def sent_before(
        self, queue: np.ndarray | int, round_index: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens a queue emits before the given zero-based round."""
        length = self.lengths[queue]
        quantum = self.quanta[queue]
        round_index = np.minimum(round_index, length * PARTS // quantum + 1)
        return np.minimum(round_index * quantum // PARTS, length)

    def turn_of(self, queue: np.ndarray, token_index: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits the token at ``token_index``."""
        return ((token_index + 1) * PARTS - 1) // self.quanta[queue]

    def output_place(self, queue: np.ndarray, token_index: np.ndarray) -> np.ndarray:
        """Return the token's zero-based position in the interleaved output of all queues."""
        round_index = self.turn_of(queue, token_index)
        position = token_index.copy()
        for other in range(len(self.lengths)):
            position += np.where(
                other == queue,
                0,
                self.sent_before(other, round_index + (other < queue)),
            )
        return position
