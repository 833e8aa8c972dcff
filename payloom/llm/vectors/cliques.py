"""Avoid all-pairs comparison in large clusters of near-duplicate vectors.

By the triangle inequality, vectors within half the threshold angle of a centroid all match each other. They
form a *clique* whose edges can be counted directly, so only pairs with a vector outside it need comparing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.common.summaries import ROW_COUNT_COLUMN, Summary, summarize
from payloom.llm.common.tiles import build_cross_join_tiles, build_self_join_tiles
from payloom.runtime.scratch import materialize

# Prevents floating-point error from including a vector on the clique boundary.
_SAFETY_MARGIN = 1e-9


def with_cliques(
    nodes: DataFrame, large_clusters: Summary, min_cosine: float
) -> DataFrame:
    """Set ``clique`` to ``home`` for nodes whose home cluster is large and that are close enough to its centroid."""
    with_norm = nodes.withColumn(
        "norm", evaluate_once(F.sqrt(_dot("embedding", "embedding")))
    )
    exploded = large_clusters.join(with_norm).select(
        "home", "norm", F.posexplode("embedding").alias("axis", "value")
    )
    sums = exploded.groupBy("home", "axis").agg(
        F.sum(F.try_divide("value", "norm")).alias("total")
    )
    centroids = sums.groupBy("home").agg(
        F.sort_array(F.collect_list(F.struct("axis", "total")))["total"].alias("centre")
    )
    with_centroid = large_clusters.with_table(materialize(centroids)).join(
        with_norm, "left"
    )
    cosine = F.try_divide(
        _dot("embedding", "centre"), F.col("norm") * F.sqrt(_dot("centre", "centre"))
    )
    in_clique = cosine.between(
        math.sqrt((1 + min_cosine) / 2) + _SAFETY_MARGIN, 1 + _SAFETY_MARGIN
    )
    return with_centroid.withColumn("clique", F.when(in_clique, F.col("home"))).select(
        nodes.columns
    )


def build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return each clique ``node``, its edge count to the clique's other rows (``links``) and the ``root`` node."""
    members = nodes.filter(F.col("clique").isNotNull())
    cliques = summarize(members, ["clique"], size=F.sum("copies"), root=F.min("node"))
    return cliques.join(members).select(
        "node", (F.col("size") - F.col("copies")).alias("links"), "root"
    )


def tiles_around_cliques(members: DataFrame, tile_rows: int) -> DataFrame:
    """Build tiles per ``pivot`` like ``build_self_join_tiles``, but skip pairs within its largest clique."""
    clique = F.col("member.clique")
    sizes = members.filter(clique.isNotNull()).groupBy("pivot", clique).count()
    largest_cliques = summarize(
        sizes,
        ["pivot"],
        having=F.col(ROW_COUNT_COLUMN) > tile_rows,
        weight="count",
        core=F.max_by("clique", "count"),
    )
    joined = materialize(largest_cliques.join(members, "left"))
    in_largest_clique = F.coalesce(clique == F.col("core"), F.lit(False))
    sides = joined.select(
        "pivot",
        F.when(in_largest_clique, joined.member),
        F.when(~in_largest_clique, joined.member),
    )
    cross_join_tiles = build_cross_join_tiles(
        sides.toDF("pivot", "left", "right"), "pivot", tile_rows
    )
    self_join_tiles = build_self_join_tiles(
        joined.filter(~in_largest_clique), "pivot", tile_rows
    )
    return self_join_tiles.unionByName(
        cross_join_tiles.withColumn("diagonal", F.lit(False))
    )


def _dot(left_col: str, right_col: str) -> Column:
    products = F.zip_with(
        left_col, right_col, lambda a, b: a.cast("double") * b.cast("double")
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
