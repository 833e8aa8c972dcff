"""Spherical-cap filters from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016). A vector
passes a filter if its inner product with the filter's direction reaches a threshold, the cap height. Similar
vectors tend to pass the same filters. A code's directions are all concatenations of one codeword per block, so
a few thousand codewords define millions of filters, and list decoding finds the matches without a full scan.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from payloom.llm.common.ragged import concat_ranges, start_offsets
from payloom.llm.vectors.geometry import normalize_rows, random_rotation

# Each code has this many directions per vector to keep random collisions rare.
_DIRECTIONS_PER_VECTOR = 32
_MIN_DIRECTIONS = 1 << 16
# A few large blocks decode more slowly than many small ones, but halve the number of filters to shuffle.
_MAX_WORDS_PER_BLOCK = 2048
_MIN_BLOCK_WIDTH = 16
_CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class ProductCode:
    """A product code defined by a ``rotation``, per-block codewords (``words``) and a cap ``height``.

    Codewords are scaled so that their concatenations are unit vectors. Each block also implicitly includes
    the negated codewords, whose scores need no extra dot products.
    """

    rotation: np.ndarray
    words: np.ndarray
    height: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter ids, with an entry for every filter a vector passes."""
        return self.decode_rotated(unit_vectors.astype(np.float32) @ self.rotation)

    def decode_rotated(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode rotated vectors block by block, pruning prefixes whose best completion cannot reach ``height``."""
        blocks = np.split(rotated, len(self.words), axis=1)
        scores = [
            block @ codewords.T
            for block, codewords in zip(blocks, self.words, strict=True)
        ]
        max_scores = np.array([np.abs(score).max(axis=1) for score in scores])
        matched_rows = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        max_slack = max_scores[:, matched_rows].sum(axis=0) - self.height
        rows = np.arange(len(matched_rows))
        filter_ids = np.zeros(len(matched_rows), np.int64)
        slack = max_slack
        for block_scores, block_max in zip(
            scores, max_scores[:, matched_rows], strict=True
        ):
            score = np.hstack([block_scores[matched_rows], -block_scores[matched_rows]])
            candidate_rows, candidate_ids = np.divmod(
                np.flatnonzero(score >= (block_max - max_slack)[:, None]),
                score.shape[1],
            )
            counts = np.bincount(candidate_rows, minlength=len(matched_rows))
            prefix = np.repeat(np.arange(len(rows)), counts[rows])
            codeword_ids = candidate_ids[
                concat_ranges(start_offsets(counts)[rows], counts[rows])
            ]
            rows = rows[prefix]
            slack = slack[prefix] - (block_max[rows] - score[rows, codeword_ids])
            filter_ids = filter_ids[prefix] * score.shape[1] + codeword_ids
            rows = rows[slack >= 0]
            filter_ids = filter_ids[slack >= 0]
            slack = slack[slack >= 0]
        return matched_rows[rows], filter_ids


@lru_cache(maxsize=4)
def product_codes(
    dimension: int, vectors: int, cosine: float, miss_probability: float, seed: int
) -> list[ProductCode]:
    """Build enough independent codes to limit the false negative rate at ``cosine`` to ``miss_probability``.

    Code size grows with the number of ``vectors``, and a vector passes one filter per code on average. The
    result is deterministic given the arguments, so every executor builds the same codes.
    """
    num_directions = max(_MIN_DIRECTIONS, _DIRECTIONS_PER_VECTOR * vectors)
    num_blocks = math.ceil(math.log2(num_directions) / math.log2(_MAX_WORDS_PER_BLOCK))
    codebook_size = math.ceil(num_directions ** (1 / num_blocks) / 2)
    block_width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / num_blocks))
    height = cap_height(num_blocks * block_width, 1 / (2 * codebook_size) ** num_blocks)
    rng = np.random.default_rng([seed, dimension])

    def sample_code() -> ProductCode:
        codewords, _ = normalize_rows(
            rng.standard_normal((num_blocks * codebook_size, block_width))
        )
        scaled = codewords.reshape(num_blocks, codebook_size, block_width) / math.sqrt(
            num_blocks
        )
        rotation = random_rotation(dimension, num_blocks * block_width, rng)
        return ProductCode(
            rotation.astype(np.float32), scaled.astype(np.float32), height
        )

    collision_probability = _estimate_collision_probability(sample_code(), cosine, rng)
    return [
        sample_code()
        for _ in range(
            math.ceil(math.log(miss_probability) / math.log1p(-collision_probability))
        )
    ]


def cap_height(dimension: int, area_fraction: float) -> float:
    """Return the inner product threshold of a spherical cap covering ``area_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(area, area_fraction * area[-1])])


def _estimate_collision_probability(
    code: ProductCode, cosine: float, rng: np.random.Generator
) -> float:
    """Conservatively estimate the probability that two vectors with similarity ``cosine`` share a filter of a code."""
    shape = _CALIBRATION_PAIRS, code.rotation.shape[1]
    first, _ = normalize_rows(rng.standard_normal(shape))
    noise = rng.standard_normal(shape)
    orthogonal, _ = normalize_rows(
        noise - first * (noise * first).sum(axis=1, keepdims=True)
    )
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    filter_matches = (
        set(zip(*code.decode_rotated(side), strict=True)) for side in (first, second)
    )
    num_collisions = len({row for row, _ in set.intersection(*filter_matches)})
    if num_collisions < 20:
        raise ValueError(
            f"vectors at a cosine of {cosine} are too far apart for these filters"
        )
    return (num_collisions - 2 * math.sqrt(num_collisions)) / _CALIBRATION_PAIRS
