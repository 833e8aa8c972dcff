"""Cluster salaries into pay bands using k-means on log salary.

Spark aggregates the salaries into a fine-grained histogram. In one dimension the optimal clustering of its
bins can be computed exactly, so there is no iteration over the workers and no dependence on initialization.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

DEFAULT_BAND_COUNT = 5

# A 64-bit salary has a logarithm below 44, so a histogram has fewer than 5,700 bins.
BINS_PER_LOG_UNIT = 128


def salary_bands(worker: DataFrame, band_count: int = DEFAULT_BAND_COUNT) -> DataFrame:
    """Assign each paid worker a ``band``, numbered by ascending salary, and the band's geometric mean salary."""
    salaries = worker.filter(F.col("salary") > 0).select("worker_id", "salary")
    bins = _build_histogram(salaries)
    if 0 < len(bins) < band_count:
        # The salaries span too few bins. Give each of the lowest salaries its own bin so every band can be filled.
        salary_cutoff = (
            salaries.select("salary")
            .distinct()
            .orderBy("salary")
            .take(band_count)[-1]
            .salary
        )
        bins = _build_histogram(salaries, F.least("salary", F.lit(salary_cutoff)))

    band = F.lit(None).cast("int")
    centroid = F.lit(None).cast("double")
    for number, (start, end) in enumerate(
        pairwise(_find_optimal_boundaries(bins, min(band_count, len(bins)))), start=1
    ):
        band_bins = bins[start:end]
        mean_log = sum(row.log_sum for row in band_bins) / sum(
            row.workers for row in band_bins
        )
        meets_lower_bound = F.col("salary") >= band_bins[0].lowest
        band = F.when(meets_lower_bound, number).otherwise(band)
        centroid = F.when(meets_lower_bound, math.exp(mean_log)).otherwise(centroid)
    return salaries.withColumns({"band": band, "band_centre": centroid})


def _build_histogram(salaries: DataFrame, *extra_group_cols: Column) -> list[Row]:
    bins = salaries.groupBy(
        F.floor(F.log("salary") * BINS_PER_LOG_UNIT), *extra_group_cols
    ).agg(
        F.min("salary").alias("lowest"),
        F.count("*").alias("workers"),
        F.sum(F.log("salary")).alias("log_sum"),
    )
    return sorted(bins.collect(), key=lambda row: row.lowest)


def _find_optimal_boundaries(bins: list[Row], band_count: int) -> list[int]:
    """Return the boundary indices, including both endpoints, that minimize the within-band sum of squares.

    This is equivalent to maximizing the sum of ``log_sum ** 2 / workers`` over the bands, which is solved
    by dynamic programming, one band at a time.
    """
    cum_counts = np.cumsum([0, *(row.workers for row in bins)])
    cum_logs = np.cumsum([0.0, *(row.log_sum for row in bins)])
    score = np.array([0.0, *[-np.inf] * len(bins)])
    backpointers = []
    for _ in range(band_count):
        prev_score = score
        score = np.full(len(bins) + 1, -np.inf)
        best_start = np.zeros(len(bins) + 1, dtype=int)
        for end in range(1, len(bins) + 1):
            candidates = prev_score[:end] + (cum_logs[end] - cum_logs[:end]) ** 2 / (
                cum_counts[end] - cum_counts[:end]
            )
            best_start[end], score[end] = candidates.argmax(), candidates.max()
        backpointers.append(best_start)

    boundaries = [len(bins)]
    for best_start in reversed(backpointers):
        boundaries.append(int(best_start[boundaries[-1]]))
    return boundaries[::-1]
