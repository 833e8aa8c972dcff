"""Cluster near-duplicate pairs into connected components."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.summaries import summarize
from payloom.operators.graphs import connected_components
from payloom.operators.sizes import get_max_group_rows
from payloom.runtime.scratch import materialize, materialize_with_metrics
from payloom.runtime.tasks import Batches, Columns, map_batches

EDGE_SCHEMA = "a long, b long"

Edges = tuple[np.ndarray, np.ndarray]

_MAX_EDGES_IN_MEMORY = 1 << 20


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` and ``component_id``, the minimum ``first_id`` in that component.

    Each task first contracts its own partition of the edges, so the distributed algorithm needs fewer iterations.
    """
    edges_df, metrics = materialize_with_metrics(edges_df, links=F.count("*"))
    if not metrics.links:
        return nodes_df.withColumns(
            {"component": F.col("node"), "component_id": F.col("first_id")}
        )
    coalesced_df = edges_df.coalesce(
        math.ceil(metrics.links / get_max_group_rows(edges_df))
    )
    components_df = connected_components(
        map_batches(coalesced_df, _contract_batches, EDGE_SCHEMA)
    )
    component_or_self = F.coalesce("component", "node")
    assigned_df = materialize(
        nodes_df.join(components_df, "node", "left").withColumn(
            "component", component_or_self
        )
    )
    return summarize(assigned_df, ["component"], component_id=F.min("first_id")).join(
        assigned_df
    )


def contract_edges(edge_batches: Iterable[Edges]) -> Iterator[Columns]:
    """Contract a stream of edges into star graphs with the same connectivity, in bounded memory."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(np.stack(edges))
        edge_count += len(edges[0])
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield dict(zip("ab", compute_star_edges(*np.hstack(buffer)), strict=True))
            buffer, edge_count = [], 0
    if edge_count:
        yield dict(zip("ab", compute_star_edges(*np.hstack(buffer)), strict=True))


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_batches(batches: Batches) -> Iterator[Columns]:
    return contract_edges(
        (batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches
    )
