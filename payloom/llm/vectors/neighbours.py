"""Maximum inner product search using randomly rotated one-bit quantization.

Based on Gao and Long, "RaBitQ" (2024). Each vector is centred, randomly rotated and quantized to its sign
bits. Together with two scalars, these bits give an unbiased estimate of any inner product and an error bound.
A search computes exact scores for the rows with the best estimates, then prunes rows whose upper bound is
below the k-th best of those scores. Query blocks are compared with index blocks in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.llm.common.samples import hash_sample
from payloom.llm.common.tiles import build_cross_join_tiles
from payloom.llm.vectors.geometry import (
    as_matrix,
    group_by_dimension,
    normalize_rows,
    is_valid_vector,
    random_rotation,
)
from payloom.operators.unions import union_by_name
from payloom.runtime.scratch import materialize
from payloom.runtime.tasks import Batches, Columns, map_batches

_WORD_BITS = 64
_QUERIES_PER_BATCH = 64
# Tolerance for float32 rounding error in an estimate, relative to the norms of the two vectors.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by ``centres``, keyed by vector dimension, and a rotation ``seed``."""

    centres: dict[int, np.ndarray]
    seed: int

    def encode(self, vectors: np.ndarray) -> Columns:
        """Encode each row as packed sign bits (``code``), an estimate ``scale`` and a standard ``error``."""
        dimension = vectors.shape[1]
        unit_residuals, norms = normalize_rows(vectors - self.centre(dimension))
        rotated = unit_residuals @ _rotation(dimension, self.seed)
        num_bits = rotated.shape[1]
        # Cosine between the rotated residual and its sign vector. A vector at the centre has no estimation error.
        alignment = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / np.sqrt(num_bits), 1
        )
        return {
            "code": [code.tobytes() for code in np.packbits(rotated > 0, axis=1)],
            "scale": norms / alignment / np.sqrt(num_bits),
            "error": norms
            / alignment
            * np.sqrt(np.maximum(1 - alignment**2, 0) / (num_bits - 1)),
        }

    def estimates(
        self, queries: np.ndarray, codes: list[bytes], scales: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the estimated inner products of each unit-length query with the encoded vectors."""
        packed = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        dimension = queries.shape[1]
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            chunk = queries[start : start + _QUERIES_PER_BATCH]
            rotated = (chunk @ _rotation(dimension, self.seed)).astype(np.float32)
            yield from (rotated @ signs.T) * scales + (chunk @ self.centre(dimension))[
                :, None
            ]

    def centre(self, dimension: int) -> np.ndarray:
        return self.centres.get(dimension, np.zeros(dimension))


@dataclass(frozen=True)
class OneBitIndex:
    """Encoded ``rows`` (``vec_id``, ``embedding``, ``code``, ``scale``, ``error``) and their ``quantizer``."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    embeddings: DataFrame, sample_rows: int = 4096, seed: int = 0
) -> OneBitIndex:
    """Build a one-bit index over all rows with a non-null ``vec_id`` and a valid ``embedding``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are dropped. Duplicate
    rows are all indexed, and other columns are ignored. Only the centre is fitted, as the median of at
    most ``sample_rows`` vectors sampled by ID hash.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    sample = _filter_valid_embeddings(
        hash_sample(embeddings.select("vec_id", "embedding"), sample_rows, "vec_id")
    ).toArrow()
    batches = sample.combine_chunks().to_batches()
    groups = (
        item
        for batch in batches
        for item in group_by_dimension(batch, "embedding").items()
    )
    centres = {
        dimension: np.median(as_matrix(group["embedding"]), axis=0)
        for dimension, group in groups
    }
    quantizer = Quantizer(centres, seed)
    schema = StructType(
        [
            *valid_df.schema,
            *StructType.fromDDL("code binary, scale double, error double"),
        ]
    )
    return OneBitIndex(
        materialize(map_batches(valid_df, partial(_encode_batches, quantizer), schema)),
        quantizer,
    )


def search(
    index: OneBitIndex,
    queries: DataFrame,
    count: int,
    deviations: float = 2.5,
    tile_rows: int = 8192,
) -> DataFrame:
    """Find the approximate top ``count`` rows by inner product for each query, or all rows if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in double
    precision. Ties are broken by lowest ID. Each query is compared with all rows of the same dimension,
    except those with its own ID. Queries are validated like index rows and deduplicated by ID, keeping the
    lexicographically greatest vector. A neighbour is missed only if its score is underestimated by more than
    ``deviations`` standard errors. The result is empty if the index or ``queries`` is empty.
    """
    unique_queries = (
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    sides = union_by_name(
        df.select(F.size("embedding").alias("dimension"), F.struct("*").alias(side))
        for side, df in (("left", materialize(unique_queries)), ("right", index.rows))
    )
    candidates = map_batches(
        build_cross_join_tiles(sides, "dimension", tile_rows),
        partial(_search_batches, index.quantizer, count, deviations),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))


@lru_cache(maxsize=4)
def _rotation(dimension: int, seed: int) -> np.ndarray:
    num_bits = -(-dimension // _WORD_BITS) * _WORD_BITS
    return random_rotation(
        dimension, num_bits, np.random.default_rng([seed, dimension])
    )


def _encode_batches(quantizer: Quantizer, batches: Batches) -> Iterator[Columns]:
    for rows in (
        rows
        for batch in batches
        for rows in group_by_dimension(batch, "embedding").values()
    ):
        encoded = quantizer.encode(as_matrix(rows["embedding"]))
        yield {"vec_id": rows["vec_id"], "embedding": rows["embedding"]} | encoded


def _search_batches(
    quantizer: Quantizer, count: int, deviations: float, tiles: Batches
) -> Iterator[Columns]:
    for batch in tiles:
        for queries, rows in zip(batch["left"], batch["right"], strict=True):
            results = _search_tile(
                quantizer, queries.values, rows.values, count, deviations
            )
            ids, scores = zip(*results, strict=True)
            query_ids = np.repeat(
                queries.values.field("vec_id").to_numpy(),
                [len(top_ids) for top_ids in ids],
            )
            yield {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }


def _search_tile(
    quantizer: Quantizer,
    queries: pa.StructArray,
    rows: pa.StructArray,
    count: int,
    deviations: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the IDs and exact scores of each query's top ``count`` rows in the tile."""
    ids = rows.field("vec_id").to_numpy()
    vectors = as_matrix(rows.field("embedding"))
    margins = (
        deviations * rows.field("error").to_numpy()
        + _ROUNDING_TOLERANCE * normalize_rows(vectors)[1]
    )
    query_ids = queries.field("vec_id").to_numpy()
    query_vectors = as_matrix(queries.field("embedding"))
    unit_queries, norms = normalize_rows(query_vectors)
    all_estimates = quantizer.estimates(
        unit_queries, rows.field("code").to_pylist(), rows.field("scale").to_numpy()
    )
    for query_id, query, norm, estimates in zip(
        query_ids, query_vectors, norms, all_estimates, strict=True
    ):
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > (shortlist_size := 8 * count):
            shortlist = candidates[
                np.argpartition(estimates[candidates], -shortlist_size)[
                    -shortlist_size:
                ]
            ]
            threshold = np.partition(
                _inner_products(vectors[shortlist], query), -count
            )[-count]
            is_candidate = (estimates + margins >= threshold / norm) & (ids != query_id)
            is_candidate[shortlist] = True
            candidates = np.flatnonzero(is_candidate)
        scores = _inner_products(vectors[candidates], query)
        top_k = np.lexsort((ids[candidates], -scores))[:count]
        yield ids[candidates[top_k]], scores[top_k]


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing each row in the same order (unlike matmul) so identical vectors tie."""
    return np.einsum("ij,j->i", vectors, query)
