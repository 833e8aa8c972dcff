import random
from collections import Counter
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from payloom.llm.common.components import compute_star_edges, with_components
from payloom.llm.common.ragged import concat_ranges, split_by_weight
from payloom.llm.common.samples import hash_sample
from payloom.llm.common.summaries import summarize
from payloom.llm.common.tiles import build_cross_join_tiles, build_self_join_tiles
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import find_connected_components
from tests.support import to_multiset


def test_concat_ranges_and_split_by_weight():
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        9,
        10,
        11,
    ]
    assert list(split_by_weight(np.array([4, 4, 30, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(split_by_weight(np.zeros(0, int), 10)) == []


def test_hash_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    first, second = (
        to_multiset(hash_sample(spark.range(0, 50_000, 1, num_partitions), 30, "id"))
        for num_partitions in (1, 9)
    )
    assert first == second and len(first) == 30
    assert hash_sample(spark.range(5), 30, "id").count() == 5


def test_star_edges_point_to_smallest_node_in_component():
    src, dst = np.random.default_rng(0).integers(-500, 500, (2, 600))
    expected = find_connected_components({*src, *dst}, zip(src, dst, strict=True))
    actual = dict(zip(*compute_star_edges(src, dst), strict=True))
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_merges_components_across_partitions(spark, either_plan):
    chain = random.Random(0).sample(range(40), 30)
    edges = [*zip(chain[:-1], chain[1:], strict=True), (50, 51)]
    nodes_df = create_local_dataframe(
        spark, [(node, 100 - node) for node in range(52)], "node long, first_id long"
    )
    components_df = with_components(
        nodes_df, create_local_dataframe(spark, edges, "a long, b long")
    )
    expected = find_connected_components(
        range(49, 101), [(100 - a, 100 - b) for a, b in edges]
    )
    assert dict(components_df.select("first_id", "component_id").collect()) == expected


def test_salts_hot_key_when_joining_aggregates_back(spark, either_plan):
    df = spark.range(90).withColumn("key", F.least("id", F.lit(30)))
    summary = summarize(df, ["key"], first=F.min("id"))
    assert bool(summary.hot) == (either_plan == "split")
    assert to_multiset(summary.join(df).select("id", "first")) == to_multiset(
        (row_id, min(row_id, 30)) for row_id in range(90)
    )


def test_cross_join_tiles_are_bounded_and_cover_each_pair_once(spark):
    rows = [(0, value, None) for value in range(200)] + [
        (0, None, value) for value in range(90)
    ]
    rows += [(1, -1, None), (1, None, -2), (2, -3, None)]
    tiles = build_cross_join_tiles(
        create_local_dataframe(spark, rows, "key int, left long, right long"), "key", 20
    ).collect()
    pair_counts = Counter(
        pair for tile in tiles for pair in product(tile.left, tile.right)
    )
    assert pair_counts == Counter([*product(range(200), range(90)), (-1, -2)])
    assert max(len(tile.left) + len(tile.right) for tile in tiles) < 70


def test_self_join_tiles_are_bounded_and_cover_each_pair_once(spark):
    rows = [(0, value) for value in range(150)] + [(1, -1), (1, -2)]
    tiles = build_self_join_tiles(
        create_local_dataframe(spark, rows, "key int, member long"), "key", 20
    ).collect()
    pairs_per_tile = (
        combinations(tile.left, 2) if tile.diagonal else product(tile.left, tile.right)
        for tile in tiles
    )
    pair_counts = Counter(
        tuple(sorted(pair)) for tile_pairs in pairs_per_tile for pair in tile_pairs
    )
    assert pair_counts == Counter([*combinations(range(150), 2), (-2, -1)])
    assert max(len(tile.left) + len(tile.right) for tile in tiles) < 70
