"""Candidate generation for Hamming distance search, using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m parts and assign
each a threshold of at least -1, such that the thresholds sum to ``distance - m + 1``. Two fingerprints within
the distance are then within the threshold in at least one part. Thresholds are chosen per fingerprint to
minimise cost: parts where its bucket is dense are skipped, and sparse parts get a larger search radius.
Corpus statistics affect only performance; every valid allocation finds all neighbours.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from payloom.llm.simhash.fingerprints import BITS, bit_matrix
from payloom.runtime.tasks import Batches, Columns, map_batches

# Shuffling one probe costs about as much as verifying this many candidates inside a task.
PROBE_COST = 20

_HISTOGRAM_BITS = 16
_FINGERPRINTS_PER_TASK = 20_000


@dataclass(frozen=True)
class FingerprintPart:
    """A subset of the fingerprint bits and the distribution of their values in the corpus.

    Attributes:
        bits: The bit positions.
        shares: One array per run of up to 16 bits, holding the fraction of the corpus at each Hamming
            distance from each value, indexed by ``[value, distance]``.
        corpus_size: The number of distinct fingerprints.
    """

    bits: np.ndarray
    shares: list[np.ndarray]
    corpus_size: int

    def signatures(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Return one row per fingerprint, listing all values of this part within ``threshold`` bit flips."""
        mask = np.bitwise_or.reduce(np.int64(1) << self.bits)
        return (fingerprints & mask)[:, None] ^ _build_flip_masks(
            tuple(self.bits.tolist()), threshold
        )

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost at each threshold from -1 up, one row per fingerprint.

        Candidate counts are exact within a run. Separate runs are assumed to be independent.
        """
        runs = zip(self.shares, _run_values(bits, self.bits), strict=True)
        distance_distribution = reduce(
            _convolve, (distribution[values] for distribution, values in runs)
        )
        candidate_counts = np.cumsum(distance_distribution, axis=1) * self.corpus_size
        probe_counts = np.array(
            [
                hamming_ball_size(len(self.bits), radius)
                for radius in range(candidate_counts.shape[1])
            ],
            float,
        )
        return np.pad(candidate_counts + PROBE_COST * probe_counts, ((0, 0), (1, 0)))


def learn_parts(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    num_parts: int | None = None,
) -> list[FingerprintPart]:
    """Partition the bits into parts and compute their value distributions over all distinct fingerprints."""
    num_parts = num_parts or choose_part_count(num_fingerprints, max_distance)
    coalesced = fingerprints.select("fingerprint").coalesce(
        1 + num_fingerprints // _FINGERPRINTS_PER_TASK
    )
    pair_counts = _sum_counters(coalesced, _count_bit_pairs, BITS * BITS).reshape(
        BITS, BITS
    )
    groups = group_correlated_bits(pair_counts / max(num_fingerprints, 1), num_parts)

    sizes = [1 << len(run) for group in groups for run in _split_into_runs(group)]
    counts = _sum_counters(coalesced, partial(_count_run_values, groups), sum(sizes))
    distributions = (
        _compute_distance_distribution(histogram, max_distance)
        for histogram in np.split(counts, np.cumsum(sizes))
    )
    return [
        FingerprintPart(
            group,
            [next(distributions) for _ in _split_into_runs(group)],
            num_fingerprints,
        )
        for group in groups
    ]


def choose_part_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated search cost.

    Larger corpora favour fewer, wider parts, which need more probes but produce far fewer false positives.
    """

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            hamming_ball_size(width, (max_distance - part_id) // num_parts)
            for part_id in range(num_parts)
        )
        return (
            PROBE_COST * (num_parts + num_probes)
            + num_probes * num_fingerprints / 2**width
        )

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Build evenly sized parts by greedily adding the bit most correlated with those already in the part.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Concentrating the skew in a few
    parts keeps the others selective, so threshold allocation can avoid the skewed ones.
    """
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    correlation = np.abs(covariance) / np.outer(stddev, stddev) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_parts)):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost thresholds given each part's ``FingerprintPart.costs``, one row per fingerprint.

    A threshold of t uses t + 1 units of a budget of exactly ``distance + 1``. Dynamic programming over the
    parts tracks the minimum cost of allocating each number of units.
    """
    num_rows, num_options = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = np.full((num_rows, num_options, num_options), np.inf)
        for units in range(num_options):
            totals[:, units:, units] = (
                min_costs[:, : num_options - units] + cost[:, units, None]
            )
        min_costs = totals.min(axis=2)
        backpointers.append(totals.argmin(axis=2))
    remaining = np.full(num_rows, num_options - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def hamming_ball_size(width: int, threshold: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``threshold`` of a given value."""
    return sum(math.comb(width, num_flips) for num_flips in range(threshold + 1))


@cache
def _build_flip_masks(bits: tuple[int, ...], threshold: int) -> np.ndarray:
    subsets = (
        subset
        for num_flips in range(threshold + 1)
        for subset in combinations(bits, num_flips)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _split_into_runs(group: np.ndarray) -> list[np.ndarray]:
    return np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))


def _run_values(bits: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
    return [
        bits[:, run] @ (1 << np.arange(len(run))) for run in _split_into_runs(group)
    ]


def _compute_distance_distribution(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compute, bit by bit, the fraction of the corpus at each exact Hamming distance, one row per value."""
    values = np.arange(len(histogram))
    distribution = np.zeros((len(histogram), max_distance + 1), np.float32)
    distribution[:, 0] = histogram / max(histogram.sum(), 1)
    for bit in range(len(histogram).bit_length() - 1):
        distribution[:, 1:] += distribution[values ^ (1 << bit), :-1]
    return distribution


def _convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    sums = [
        (first[:, : total + 1] * second[:, total::-1]).sum(axis=1)
        for total in range(first.shape[1])
    ]
    return np.column_stack(sums)


def _count_bit_pairs(bits: np.ndarray) -> np.ndarray:
    return (bits.T.astype(float) @ bits.astype(float)).astype(np.int64).ravel()


def _count_run_values(groups: list[np.ndarray], bits: np.ndarray) -> np.ndarray:
    runs = (
        pair
        for group in groups
        for pair in zip(_split_into_runs(group), _run_values(bits, group), strict=True)
    )
    return np.concatenate(
        [np.bincount(values, minlength=1 << len(run)) for run, values in runs]
    )


def _sum_counters(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    num_counters: int,
) -> np.ndarray:
    """Sum a fixed-size array of counters over all fingerprints, pre-aggregating within each partition."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        batch_counts = (
            count_fn(bit_matrix(batch["fingerprint"].to_numpy())) for batch in batches
        )
        totals = sum(batch_counts, np.zeros(num_counters, np.int64))
        yield {"counter": np.flatnonzero(totals), "total": totals[totals != 0]}

    aggregated = (
        map_batches(fingerprints, sum_partition, "counter long, total long")
        .groupBy("counter")
        .sum("total")
    )
    counter_ids, totals = (column.to_numpy() for column in aggregated.toArrow().columns)
    return np.bincount(counter_ids, totals, num_counters)
