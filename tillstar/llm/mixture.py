"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, SIGCOMM 1995).

Each round grants every queue a quantum: its share of one window, usually fractional. The queue
emits as many whole tokens as its credit covers and carries the remainder (its deficit) into the
next round. Once a queue is exhausted, its quantum is redistributed among the remaining queues.

Credit grows linearly between these few exhaustion points, so the emitted token counts and deficits
for any round can be derived from a small table. Each task can therefore start at its exact position
in the schedule without waiting for the tasks that handle earlier rounds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Credit uses fixed-point arithmetic so that all tasks round identically.
CREDIT_PER_TOKEN = 1 << 14


@dataclass(frozen=True)
class Schedule:
    """Each phase ends when a queue is exhausted. ``credit`` and ``quanta`` have a row per phase."""

    totals: np.ndarray
    first_rounds: np.ndarray
    credit: np.ndarray
    quanta: np.ndarray

    @classmethod
    def plan(
        cls, totals: Sequence[int], weights: Sequence[float], window: int
    ) -> "Schedule":
        """Build a schedule for queues of ``totals`` tokens. Totals and weights must be positive."""
        totals = np.array(totals, np.int64)
        max_credit = totals * CREDIT_PER_TOKEN
        phases = []
        first_round = 0
        credit = np.zeros_like(max_credit)
        while (active := credit < max_credit).any():
            shares = np.where(active, weights, 0.0)
            quanta = np.ceil(shares / shares.sum() * window * CREDIT_PER_TOKEN).astype(
                np.int64
            )
            phases.append((first_round, credit, quanta))
            rounds = _ceil_div((max_credit - credit)[active], quanta[active]).min()
            first_round = first_round + rounds
            credit = np.minimum(credit + rounds * quanta, max_credit)
        return cls(totals, *map(np.array, zip(*phases)))

    def state(self, queue: int, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a queue's emitted token count and deficit at the start of each round."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        accrued = (rounds - self.first_rounds[phase]) * self.quanta[phase, queue]
        max_credit = self.totals[queue] * CREDIT_PER_TOKEN
        return np.divmod(
            np.minimum(self.credit[phase, queue] + accrued, max_credit),
            CREDIT_PER_TOKEN,
        )

    def round_of(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits the token at each zero-based index."""
        required_credit = (token_indices + 1) * CREDIT_PER_TOKEN
        phase = np.searchsorted(self.credit[:, queue], required_credit) - 1
        rounds = _ceil_div(
            required_credit - self.credit[phase, queue], self.quanta[phase, queue]
        )
        return self.first_rounds[phase] + rounds - 1

    def turns(self, queue: int, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the turns that emit a queue's tokens in the range ``[start, stop)``.

        Each turn is given as its first token's offset in the queue and in the interleaved stream.
        """
        first_round, last_round = self.round_of(queue, np.array([start, stop - 1]))
        if last_round - first_round < stop - start:
            rounds = np.arange(first_round, last_round + 1)
        else:
            # A low-weight queue only accrues credit in most rounds, so skip those with no output.
            rounds = np.unique(self.round_of(queue, np.arange(start, stop)))
        # Queues with a lower index have already taken their turn in this round.
        emitted = (
            self.state(other, rounds + (other < queue))[0]
            for other in range(len(self.totals))
        )
        return self.state(queue, rounds)[0], sum(emitted)


def _ceil_div(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return -(-dividend // divisor)
