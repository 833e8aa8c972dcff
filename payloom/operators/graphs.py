"""Iterative graph operators. Each iteration is materialized to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.sizes import get_max_group_rows, materialize_for_stats
from payloom.operators.skew import with_group_aggregates
from payloom.runtime.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with ``component``, its smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and each iteration shortens a chain by a constant factor.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current_edges = materialize(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize_for_stats(_large_star(current_edges)))
        )
    return current_edges.union(current_edges.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    )
    return edges.select(F.inline(F.array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], lowest=F.min("neighbour")
    )
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("node"))
    return larger_neighbours.select(
        F.col("neighbour").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    adjacency = with_group_aggregates(edges, ["high"], lowest=F.min("low"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return adjacency.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return degrees.filter(
        (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` per reachable pair of different nodes, given distinct ``(source, target)`` edges.

    Any shortest path not yet found starts with a known path of maximum length, so each iteration extends
    only that frontier. Joining it to all known paths doubles the search depth, which covers a long chain
    in few iterations. In a dense graph that join would be far larger than the result, so the frontier is
    extended by single edges instead, as in a breadth-first search.
    """
    non_loop_edges = edges.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )
    one_hop_paths, graph_stats = materialize_with_metrics(
        non_loop_edges.withColumn("hops", F.lit(1)),
        edges=F.count("*"),
        nodes=F.approx_count_distinct("source"),
    )
    paths = one_hop_paths
    depth = 1
    path_count = graph_stats.edges
    frontier_size = graph_stats.edges
    while frontier_size:
        estimated_join_rows = frontier_size * path_count / graph_stats.nodes
        can_double = estimated_join_rows <= max(
            graph_stats.nodes**2, get_max_group_rows(paths)
        )
        candidates = paths.unionByName(
            _extend_paths(paths, depth, paths if can_double else one_hop_paths)
        )
        depth += depth if can_double else 1
        paths, (path_count, frontier_size) = materialize_with_metrics(
            candidates.groupBy("source", "target").agg(F.min("hops").alias("hops")),
            known=F.count("*"),
            longest=F.count_if(F.col("hops") == depth),
        )
    return paths


def _extend_paths(paths: DataFrame, hops: int, extensions: DataFrame) -> DataFrame:
    """Extend each path of length ``hops`` with the extensions that start at its target."""
    prefixes = paths.filter(F.col("hops") == hops).select(
        "source", F.col("target").alias("via")
    )
    suffixes = extensions.select(
        F.col("source").alias("via"), "target", (F.col("hops") + hops).alias("hops")
    )
    return (
        prefixes.join(suffixes, "via")
        .filter(F.col("source") != F.col("target"))
        .drop("via")
    )
