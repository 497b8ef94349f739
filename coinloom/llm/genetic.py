"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing assigns a bin index to each item. Its genes are whole bins, because a well-filled bin
remains well filled in any other packing.
"""

import heapq
from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 3
_ELIMINATED_BINS = 2
_SWAPS_PER_CHILD = 100


class Packing(NamedTuple):
    """A solution, ranked by fewest ``bins`` and then highest ``fill`` (sum of squared loads)."""

    bins: int
    fill: int
    assignment: np.ndarray


class Island:
    """Evolves packings of items whose ``lengths`` are at most the ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        volume_bound = -(-int(lengths.sum()) // capacity)
        self._fewest_bins = max(
            1, volume_bound, np.count_nonzero(2 * lengths > capacity)
        )

    def founders(self, size: int) -> list[Packing]:
        """Build the initial population by best-fit decreasing, with noise increasing from zero."""
        noise = self._random.normal(size=(size, len(self._lengths)))
        perturbed = self._lengths * (1 + 0.05 * np.arange(size)[:, None] * noise)
        return [
            self.rated(self._best_fit(np.argsort(-lengths))) for lengths in perturbed
        ]

    def evolve(
        self, population: list[Packing], size: int, num_children: int
    ) -> list[Packing]:
        """Return the best ``size`` packings after ``num_children`` children or a proven optimum."""
        population = _select_fittest(population, size)
        for _ in range(num_children):
            if population[0].bins <= self._fewest_bins:
                break
            *tournament, donor_idx = self._random.integers(len(population), size=3)
            child = self.cross(
                population[min(tournament)].assignment, population[donor_idx].assignment
            )
            population = _select_fittest(
                [self.rated(self.refill(self._mutate(child))), *population], size
            )
        return population

    def rated(self, assignment: np.ndarray) -> Packing:
        """Renumber the bins from 0 and return the packing with its fitness."""
        _, renumbered = np.unique(assignment, return_inverse=True)
        loads = self._loads(renumbered)
        return Packing(len(loads), int(loads @ loads), renumbered)

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and empty overlapping recipient bins."""
        loads = self._loads(donor)
        donor_bins = self._random.choice(
            np.flatnonzero(loads >= np.median(loads)), _INJECTED_BINS
        )
        is_injected = np.isin(donor, donor_bins)
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _UNASSIGNED, recipient
        )
        child[is_injected] = (
            recipient.max()
            + 1
            + np.searchsorted(np.sort(donor_bins), donor[is_injected])
        )
        return child

    def refill(self, assignment: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items using best-fit decreasing.

        An item may also evict a shorter one if that leaves less free space, since the shorter
        item is easier to reinsert.
        """
        lengths = self._lengths
        unassigned = np.flatnonzero(assignment == _UNASSIGNED)
        # Empty spare bins, followed by a full sentinel bin for unassigned items.
        spare_loads = [*[0] * len(unassigned), 2 * self._capacity]
        free_space = self._capacity - np.concatenate(
            [self._loads(assignment), spare_loads]
        )
        pending = sorted(
            zip((-lengths[unassigned]).tolist(), unassigned.tolist(), strict=True)
        )
        swaps_left = _SWAPS_PER_CHILD
        while pending:
            item = heapq.heappop(pending)[1]
            length = lengths[item]
            target_bin = np.where(
                free_space >= length, free_space, 2 * self._capacity
            ).argmin()
            if swaps_left and free_space[target_bin] > length:
                free_after_swap = free_space[assignment] + lengths - length
                free_after_swap[(free_after_swap < 0) | (lengths >= length)] = (
                    self._capacity
                )
                evicted = free_after_swap.argmin()
                if free_after_swap[evicted] < free_space[target_bin] - length:
                    target_bin, assignment[evicted] = assignment[evicted], _UNASSIGNED
                    free_space[target_bin] += lengths[evicted]
                    heapq.heappush(pending, (-int(lengths[evicted]), int(evicted)))
                    swaps_left -= 1
            assignment[item] = target_bin
            free_space[target_bin] -= length
        return assignment

    def _mutate(self, assignment: np.ndarray) -> np.ndarray:
        """Unassign the items in a few random bins, weighted by free space."""
        loads = self._loads(assignment)
        weights = np.where(loads > 0, self._capacity - loads, 0) + 1e-3
        eliminated = self._random.choice(
            len(loads), _ELIMINATED_BINS, p=weights / weights.sum()
        )
        return np.where(np.isin(assignment, eliminated), _UNASSIGNED, assignment)

    def _best_fit(self, order: np.ndarray) -> np.ndarray:
        assignment = np.empty(len(order), np.intp)
        bins: list[tuple[int, int]] = []
        for item, length in zip(
            order.tolist(), self._lengths[order].tolist(), strict=True
        ):
            idx = bisect_left(bins, (length, 0))
            free_space, target_bin = (
                bins.pop(idx) if idx < len(bins) else (self._capacity, len(bins))
            )
            insort(bins, (free_space - length, target_bin))
            assignment[item] = target_bin
        return assignment

    def _loads(self, assignment: np.ndarray) -> np.ndarray:
        is_assigned = assignment != _UNASSIGNED
        return np.bincount(assignment[is_assigned], self._lengths[is_assigned]).astype(
            np.int64
        )


def _select_fittest(packings: list[Packing], size: int) -> list[Packing]:
    """Return the best ``size`` packings, keeping the first per fitness to preserve diversity."""
    by_fitness = {
        (packing.bins, -packing.fill): packing for packing in reversed(packings)
    }
    return [by_fitness[fitness] for fitness in sorted(by_fitness)[:size]]
