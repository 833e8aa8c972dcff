"""Grouping genetic algorithm for bin packing, run by each island between migrations.

Based on Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). Each gene is a whole bin. A
packing is an array mapping each item to its bin, with bins numbered consecutively from 0.
"""

from bisect import bisect_left, insort

import numpy as np

from payloom.llm.common.ragged import start_offsets

Packing = np.ndarray

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 8
_MAX_MUTATED_BINS = 6
_MUTATION_RATE = 0.5


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_possible = bin_count_lower_bound(self._lengths, capacity)

    def found(self, population_size: int) -> list[Packing]:
        """Initialize a population using best-fit decreasing with progressively noisier item orders."""
        population = []
        for noise_scale in np.linspace(0, 1, population_size):
            order = np.argsort(
                -self._lengths
                * self._random.lognormal(0, noise_scale, len(self._lengths))
            )
            population.append(self._best_fit(np.full(len(order), _UNASSIGNED), order))
            if self.is_optimal(population[-1]):
                break
        return population

    def evolve(
        self, population: list[Packing], population_size: int, num_children: int
    ) -> list[Packing]:
        """Generate up to ``num_children`` offspring and return the top ``population_size`` packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_children):
            parents = [packings_by_cost[cost] for cost in sorted(packings_by_cost)]
            if self.is_optimal(parents[0]):
                break
            receiver = parents[self._random.integers(len(parents), size=2).min()]
            child = self.cross(receiver, parents[self._random.integers(len(parents))])
            if self._random.random() < _MUTATION_RATE:
                child = self._mutate(child)
            # A child can replace only the parent it resembles, which preserves donor diversity.
            if (cost := self.cost(child)) < (
                parent_cost := self.cost(receiver)
            ) and cost not in packings_by_cost:
                del packings_by_cost[parent_cost]
                packings_by_cost[cost] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Apply crossover: inject well-filled donor bins, drop overlapping bins and reinsert displaced items."""
        donor_loads = self._fills(donor)
        receiver_loads = self._fills(receiver)
        min_receiver_loads = np.full(len(donor_loads), self._capacity)
        np.minimum.at(min_receiver_loads, donor, receiver_loads[receiver])
        candidate_bins = np.flatnonzero(
            (donor_loads >= np.median(donor_loads)) & (donor_loads > min_receiver_loads)
        )
        is_injected = np.isin(donor, self._some(candidate_bins, _MAX_INJECTED_BINS))
        child = np.where(
            np.isin(receiver, receiver[is_injected]), _UNASSIGNED, receiver
        )
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        return self._refit(child)

    def cost(self, packing: Packing) -> tuple[int, float]:
        """Rank by bin count, then prefer slack concentrated in a few bins, since those are easier to empty."""
        loads = self._fills(packing)
        return len(loads), -float(np.square(loads, dtype=float).sum())

    def is_optimal(self, packing: Packing) -> bool:
        return bool(packing.max() < self._fewest_possible)

    def layout(self, packing: Packing) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each item, the index of the first item in its bin and its own offset within that bin."""
        order = np.argsort(packing, kind="stable")
        first_items = order[start_offsets(np.bincount(packing))][packing]
        global_offsets = np.empty_like(self._lengths)
        global_offsets[order] = start_offsets(self._lengths[order])
        return first_items, global_offsets - global_offsets[first_items]

    def _mutate(self, packing: Packing) -> Packing:
        """Repack the items from the least-loaded bin and a few random bins with spare capacity."""
        loads = self._fills(packing)
        sampled_bins = self._some(
            np.flatnonzero(loads < self._capacity), _MAX_MUTATED_BINS
        )
        return self._refit(
            np.where(
                np.isin(packing, [loads.argmin(), *sampled_bins]), _UNASSIGNED, packing
            )
        )

    def _refit(self, packing: Packing) -> Packing:
        is_assigned = packing != _UNASSIGNED
        packing[is_assigned] = (np.cumsum(np.bincount(packing[is_assigned]) > 0) - 1)[
            packing[is_assigned]
        ]
        unassigned_items = np.flatnonzero(~is_assigned)
        return self._best_fit(
            packing, unassigned_items[np.argsort(-self._lengths[unassigned_items])]
        )

    def _best_fit(self, packing: Packing, items: np.ndarray) -> Packing:
        """Assign each item in order to the tightest-fitting bin, opening a new bin if none fits."""
        residuals = self._capacity - self._fills(packing)
        usable_bins = np.flatnonzero(
            residuals >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = sorted(
            zip(residuals[usable_bins].tolist(), usable_bins.tolist(), strict=True)
        )
        num_bins = len(residuals)
        for item, length in zip(
            items.tolist(), self._lengths[items].tolist(), strict=True
        ):
            best_fit_index = bisect_left(open_bins, (length,))
            if best_fit_index < len(open_bins):
                residual, bin_id = open_bins.pop(best_fit_index)
            else:
                residual = self._capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        return packing

    def _fills(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self._lengths)[1:].astype(np.int64)

    def _some(self, bins: np.ndarray, max_bins: int) -> np.ndarray:
        return self._random.permutation(bins)[: self._random.integers(1, max_bins + 1)]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    Takes the larger of two bounds. The Martello-Toth bound uses the fact that items at or above a length
    threshold cannot fit in smaller residual space. The cardinality bound limits how many such items fit per bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    thresholds = np.unique(
        np.append(sorted_lengths[2 * sorted_lengths <= capacity], (capacity + 1) // 2)
    )
    medium_start = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    capacity_bounds = (
        len(lengths)
        - large_start
        - (prefix_sums[medium_start] - prefix_sums[large_start]) // capacity
    )
    cardinality_bounds = -(np.arange(-len(lengths), 0) // (capacity // sorted_lengths))
    return int(max(capacity_bounds.max(), cardinality_bounds.max()))
