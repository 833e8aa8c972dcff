"""Near-duplicate embedding detection: join on spherical-cap filters, then verify by exact cosine similarity.

Identical vectors are first deduplicated into a single *node*, and the join on filters carries only node IDs.
The minimum node ID in a shared filter is its *pivot*. Filters with the same pivot are merged, because
near-duplicates share dozens of filters but few pivots. The nodes of each pivot are compared in tiles. A pair is
counted only under its lowest shared pivot, so it is counted once without being materialized as a row. The core
of a hot bucket that would span several tiles is counted by ``cliques`` instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.components import compute_star_edges, with_components
from payloom.llm.common.summaries import ROW_COUNT_COLUMN, Summary, summarize
from payloom.llm.common.tiles import build_self_join_tiles
from payloom.llm.vectors.cap_filters import ProductCode, product_codes
from payloom.llm.vectors.cliques import (
    build_clique_edges,
    tiles_around_cliques,
    with_cliques,
)
from payloom.llm.vectors.geometry import (
    as_matrix,
    group_by_dimension,
    normalize_rows,
    is_valid_vector,
)
from payloom.runtime.scratch import materialize
from payloom.runtime.tasks import Batches, Columns, map_batches

_CONTENT_HASH_KEYS = ["hash_low", "hash_high"]
_MATCH_SCHEMA = "node long, links long, root long"
_NO_CLIQUE = -1
_VECTORS_PER_BATCH = 1024
_PIVOTS_PER_BATCH = 1024


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    miss_probability: float = 1e-4,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with probability at
    most about ``miss_probability``, and more similar pairs far less often.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum ID in its connected component) and ``kept`` (whether that is its own ID).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other. ``component_id`` is null only if all
    IDs in the component are null. Other columns are ignored, and empty input produces empty output.
    """
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    hash_columns = (
        F.xxhash64(F.lit(name), "embedding").alias(name) for name in _CONTENT_HASH_KEYS
    )
    valid_df = df.filter(is_valid_vector("embedding")).select("*", *hash_columns)
    distinct = summarize(
        valid_df,
        _CONTENT_HASH_KEYS,
        node=F.monotonically_increasing_id(),
        first_id=F.min("vec_id"),
        embedding=F.first("embedding"),
    )
    codes = partial(
        product_codes,
        vectors=distinct.groups,
        cosine=min_cosine,
        miss_probability=miss_probability,
        seed=seed,
    )
    matches = _find_verified_edges(
        materialize(_with_pivots(distinct.table, codes)), min_cosine, tile_rows
    )
    linked_df = (
        _with_groups(distinct, materialize(matches))
        .join(valid_df)
        .select("vec_id", "n_links", "component_id")
    )
    invalid_df = df.filter(~is_valid_vector("embedding")).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return linked_df.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _with_pivots(
    nodes: DataFrame, codes: Callable[[int], list[ProductCode]]
) -> DataFrame:
    """Return nodes that share a filter with another node, adding sorted ``pivots`` and the lowest as ``home``."""
    schema = "node long, dimension int, code int, direction long"
    decoded = map_batches(
        nodes.select("node", "embedding"), partial(_decode_batches, codes), schema
    )
    node_filters = materialize(
        decoded.select(
            "node", F.xxhash64("dimension", "code", "direction").alias("filter")
        )
    )
    shared = summarize(
        node_filters,
        ["filter"],
        having=F.col(ROW_COUNT_COLUMN) > 1,
        pivot=F.min("node"),
    )
    pivots = (
        shared.join(node_filters)
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
    )
    joined = nodes.join(pivots, "node").select(
        "node", F.col(ROW_COUNT_COLUMN).alias("copies"), "embedding", "pivots"
    )
    return joined.withColumns(
        {"home": F.col("pivots")[0], "clique": F.lit(None).cast("long")}
    )


def _find_verified_edges(
    nodes: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Verify candidate pairs and return each ``node`` with partial ``links`` counts and a connected ``root``."""
    verify = partial(
        map_batches, function=partial(_verify_batches, min_cosine), schema=_MATCH_SCHEMA
    )
    hot_buckets = summarize(nodes, ["home"], having=F.col(ROW_COUNT_COLUMN) > tile_rows)
    if not hot_buckets.groups:
        return verify(build_self_join_tiles(_explode_pivots(nodes), "pivot", tile_rows))
    nodes = materialize(with_cliques(nodes, hot_buckets, min_cosine))
    return verify(tiles_around_cliques(_explode_pivots(nodes), tile_rows)).union(
        build_clique_edges(nodes)
    )


def _explode_pivots(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``pivot``, with the node's data in a ``member`` struct."""
    exploded = nodes.select("*", F.posexplode("pivots").alias("rank", "pivot"))
    lower_pivots = F.slice("pivots", 1, F.col("rank")).alias("lower_pivots")
    member = F.struct("node", "copies", "clique", "embedding", lower_pivots)
    # Include the dimension in the key so vectors of different lengths stay separate even if filter hashes collide.
    return exploded.select(
        F.struct("pivot", F.size("embedding")).alias("pivot"), member.alias("member")
    )


def _with_groups(distinct: Summary, matches: DataFrame) -> Summary:
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col(ROW_COUNT_COLUMN) - 1).alias(
        "n_links"
    )
    nodes = distinct.table.join(link_counts, "node", "left").select(
        *_CONTENT_HASH_KEYS, "node", "first_id", n_links
    )
    edges = (
        matches.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    return distinct.with_table(with_components(nodes, edges))


def _decode_batches(
    codes: Callable[[int], list[ProductCode]], batches: Batches
) -> Iterator[Columns]:
    for dimension, rows in (
        item
        for batch in batches
        for item in group_by_dimension(batch, "embedding").items()
    ):
        for start in range(0, len(rows), _VECTORS_PER_BATCH):
            chunk = rows.slice(start, _VECTORS_PER_BATCH)
            unit_vectors, _ = normalize_rows(as_matrix(chunk["embedding"]))
            row_indices, directions = zip(
                *(code.decode(unit_vectors) for code in codes(dimension)), strict=True
            )
            counts = [len(indices) for indices in row_indices]
            yield {
                "node": chunk["node"].take(np.concatenate(row_indices)),
                "dimension": np.full(sum(counts), dimension),
                "code": np.repeat(np.arange(len(counts)), counts),
                "direction": np.concatenate(directions),
            }


@dataclass(frozen=True)
class _Side:
    """The members on one side of a tile. ``lower_pivots[i]`` belongs to the member at index ``holders[i]``."""

    nodes: np.ndarray
    copies: np.ndarray
    cliques: np.ndarray
    units: np.ndarray
    lower_pivots: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Side":
        nodes, copies, cliques, vectors, pivots = members.flatten()
        unit_vectors, _ = normalize_rows(as_matrix(vectors))
        member_indices = np.repeat(
            np.arange(len(members)), pc.list_value_length(pivots).to_numpy()
        )
        scalar_columns = (
            column.to_numpy()
            for column in (nodes, copies, cliques.fill_null(_NO_CLIQUE))
        )
        return cls(
            *scalar_columns, unit_vectors, pivots.flatten().to_numpy(), member_indices
        )

    def holding(self, pivots: np.ndarray) -> np.ndarray:
        """Return a member-by-pivot indicator matrix of ``lower_pivots``. ``pivots`` must be sorted ascending."""
        mask = np.isin(self.lower_pivots, pivots)
        matrix = np.zeros((len(self.nodes), len(pivots)), np.float32)
        matrix[self.holders[mask], np.searchsorted(pivots, self.lower_pivots[mask])] = 1
        return matrix


def _verify_batches(min_cosine: float, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        matches = [np.zeros((3, 0), np.int64)]
        for left, right, diagonal in zip(
            batch["left"], batch["right"], batch["diagonal"], strict=True
        ):
            if diagonal.as_py():
                side = _Side.of(left.values)
                matches.append(_verify_tile(side, side, min_cosine))
            elif len(left) and len(right):
                matches.append(
                    _verify_tile(
                        _Side.of(left.values), _Side.of(right.values), min_cosine
                    )
                )
        yield dict(zip(("node", "links", "root"), np.hstack(matches), strict=True))


def _verify_tile(left: _Side, right: _Side, min_cosine: float) -> np.ndarray:
    """Return a 3 x N array of the tile's linked nodes, their linked row counts and their lowest reachable nodes."""
    adjacency = left.units @ right.units.T >= min_cosine
    adjacency &= (left.cliques[:, None] != right.cliques) | (
        right.cliques == _NO_CLIQUE
    )
    if left is right:
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return np.zeros((3, 0), np.int64)
    shared_pivots = np.intersect1d(left.lower_pivots, right.lower_pivots)
    for start in range(0, len(shared_pivots), _PIVOTS_PER_BATCH):
        chunk = shared_pivots[start : start + _PIVOTS_PER_BATCH]
        adjacency &= left.holding(chunk) @ right.holding(chunk).T == 0

    link_counts = np.concatenate([adjacency @ right.copies, left.copies @ adjacency])
    nodes = np.concatenate([left.nodes, right.nodes])[link_counts > 0]
    left_indices, right_indices = np.nonzero(adjacency)
    leaves, leaf_roots = compute_star_edges(
        left.nodes[left_indices], right.nodes[right_indices]
    )
    roots = nodes.copy()
    is_leaf = np.isin(nodes, leaves)
    roots[is_leaf] = leaf_roots[np.searchsorted(leaves, nodes[is_leaf])]
    return np.stack([nodes, link_counts[link_counts > 0], roots])
