"""Deficit round-robin scheduling of token queues, with random access to any window.

In each window the queues take turns. A queue adds its share of the remaining capacity to its
deficit, emits the integer part as tokens, and carries the fraction to the next window. The last
queue gets all remaining capacity, so each window is filled exactly. When a queue is exhausted, the
shares are recomputed for the others, which keep their deficits.

Because only fractions are carried, consecutive windows get the same total allocation as one long
window. The state at any window can therefore be computed from a few numbers, and each task can
derive its starting deficits without replaying the earlier windows.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np

# Shares and deficits are fixed-point integers with this scale, so that sums are exact.
FIXED_POINT_SCALE = 1 << 30


class DeficitRoundRobin:
    """A schedule for filling windows of ``length`` tokens from queues of the given ``sizes``.

    A queue of weight 0 waits until the others are empty. A phase ends when a queue is exhausted.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], length: int
    ) -> None:
        self.length, self.total = length, sum(sizes)
        backlogs, deficits, phases = list(sizes), [0] * len(sizes), []
        while any(backlogs):
            active_weights = [
                Fraction(weight) * bool(size) for weight, size in zip(weights, backlogs)
            ]
            shares = _compute_shares(
                active_weights if any(active_weights) else backlogs
            )
            served = [size - backlog for size, backlog in zip(sizes, backlogs)]
            phases.append((sum(served), served, shares, deficits))

            def exhausts_any_queue(capacity: int) -> bool:
                turns = _allocate_capacity(capacity, shares, deficits)
                return any(
                    0 < backlog <= allocated
                    for backlog, (allocated, _) in zip(backlogs, turns)
                )

            capacity = bisect_left(
                range(sum(backlogs) + 1), True, key=exhausts_any_queue
            )
            allocated, deficits = zip(*_allocate_capacity(capacity, shares, deficits))
            backlogs = [backlog - count for backlog, count in zip(backlogs, allocated)]
        self.starts, self.served, self.shares, self.deficits = map(
            np.array, zip(*phases)
        )

    def before(self, queue: int, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens served before each window, by ``queue`` and by the preceding queues."""
        offsets = np.minimum(windows * self.length, self.total)
        phase = np.searchsorted(self.starts, offsets, "right") - 1
        shares = (self.shares[phase, i] for i in range(queue + 1))
        deficits = (self.deficits[phase, i] for i in range(queue + 1))
        served = preceding_served = np.zeros_like(offsets)
        for i, (allocated, _) in enumerate(
            _allocate_capacity(offsets - self.starts[phase], shares, deficits)
        ):
            served, preceding_served = (
                self.served[phase, i] + allocated,
                preceding_served + served,
            )
        return served, preceding_served

    def windows_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each of the given token positions in the queue."""
        windows = np.zeros_like(positions)
        for bit in reversed(range((self.total // self.length).bit_length())):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.before(queue, candidates)[0] <= positions, candidates, windows
            )
        return windows

    def turns(
        self, queue: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the turns that serve the queue's tokens in the range ``[start, end)``.

        Returns each turn's window, and its start offsets in the queue and in that window.
        """
        low, high = self.windows_of(queue, np.array([start, end - 1]))
        if high - low < end - start:
            windows = np.arange(low, high + 1)
        else:
            windows = np.unique(self.windows_of(queue, np.arange(start, end)))
        served, preceding_served = self.before(queue, windows)
        return windows, served, self.before(queue, windows + 1)[1] - preceding_served


def _compute_shares(weights: Sequence[Fraction | int]) -> list[int]:
    """Return each queue's fixed-point share of the capacity left by the preceding queues."""
    suffix_sums = reversed(list(accumulate(reversed(weights))))
    return [
        FIXED_POINT_SCALE * weight // total if weight else 0
        for weight, total in zip(weights, suffix_sums)
    ]


def _allocate_capacity(
    capacity: int | np.ndarray, shares: Iterable, deficits: Iterable
) -> Iterator[tuple]:
    """Yield each queue's allocation of ``capacity`` and its new deficit, for scalars or arrays."""
    for share, deficit in zip(shares, deficits):
        # Split the multiplication in two to avoid 64-bit overflow.
        quotient, remainder = divmod(capacity, FIXED_POINT_SCALE)
        extra, new_deficit = divmod(deficit + remainder * share, FIXED_POINT_SCALE)
        allocated = quotient * share + extra
        yield allocated, new_deficit
        capacity = capacity - allocated
