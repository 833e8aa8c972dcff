import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.operators.graphs import connected_components, shortest_paths
from payloom.operators.groups import exact_percentiles, top_per_group
from payloom.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    dense_rank,
    previous_non_null,
    next_value,
    running_sum,
    tied_rows,
)
from payloom.operators.sizes import MAX_GROUP_ROWS_CONF
from payloom.operators.skew import find_hot_keys, lookup_join, with_group_aggregates
from payloom.runtime.session import create_local_dataframe, temporary_settings
from tests.support import to_multiset, get_physical_plan

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows have key 0, with auto-broadcast and AQE partition coalescing disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, {MAX_GROUP_ROWS_CONF: "500", **conf}):
        key_expr = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1001 + 1)
        yield spark.range(ROW_COUNT, numPartitions=24).withColumn("key", key_expr)


def get_max_hot_key_share(df):
    """Return the largest fraction of the hot key's rows in any single partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toPandas().query("key == 0").task
    )
    return partition_ids.value_counts(normalize=True).max()


def test_find_hot_keys_matches_only_skewed_key(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert to_multiset(
        skewed.where(hot_keys.match).groupBy("key").count()
    ) == to_multiset([(0, ROW_COUNT // 2)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert to_multiset(lookup_join(skewed, lookup_df, ["key"], how)) == to_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_uses_shuffled_hash_join_if_partitions_fit(
    spark, skewed, how
):
    lookup_df = spark.range(0, 1000, 3).toDF("key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
        assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))
        assert "ShuffledHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_fact_table_prefilters_large_lookup_before_shuffle(spark, how):
    fact_df = create_local_dataframe(spark, [(1,), (1,), (-1,), (None,)], "key long")
    lookup_df = spark.range(3_000_000).toDF("key")
    joined_df = lookup_join(fact_df, lookup_df, ["key"], how)
    operator_after_scan = re.search(r"(.*)\n.*Range", get_physical_plan(joined_df))[1]
    assert re.search("BroadcastHashJoin.*LeftSemi", operator_after_scan)
    assert to_multiset(joined_df) == to_multiset(
        fact_df.join(lookup_df.where("key < 9"), "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    assert (
        get_max_hot_key_share(lookup_join(skewed, spark.range(9).toDF("key"), ["key"]))
        < 0.5
    )


def test_group_aggregates_distribute_hot_key_across_partitions(skewed):
    counts_df = with_group_aggregates(skewed, ["key"], count=F.count("*"))
    assert get_max_hot_key_share(counts_df) < 0.5
    assert to_multiset(counts_df.select("key", "count").distinct()) == to_multiset(
        skewed.groupBy("key").count()
    )


def test_hot_key_slices_stay_near_row_limit(skewed):
    slice_sizes_df = (
        OrderedGroups(skewed, ["key"], ["id"])
        .with_slices(skewed)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1500


def test_tied_rows_are_distributed_and_share_running_sum(skewed):
    tied_df = skewed.withColumn("at", F.col("key") % 5)
    totals_df = OrderedGroups(tied_df, ["key"], ["at"]).annotate(
        tied_df, total=running_sum(F.lit(1))
    )
    assert get_max_hot_key_share(totals_df) < 0.5
    assert to_multiset(totals_df.select("key", "total").distinct()) == to_multiset(
        skewed.groupBy("key").count()
    )


def test_running_sums_and_ranks_with_ties(spark, either_plan):
    rng = random.Random(3)
    keys = [None, None, 1, 1, 1, 2, 3]
    times = [5] * 9 + list(range(20))
    rows = [
        (rng.choice(keys), rng.choice(times), rng.randint(-9, 9)) for _ in range(400)
    ]
    df = create_local_dataframe(spark, rows, "key long, at long, value long")
    groups = OrderedGroups(df, ["key"], ["at"])
    assert groups.is_sliced == (either_plan == "split")

    def build_expected_row(key, at, value):
        window_rows = [row for row in rows if row[0] == key and row[1] <= at]
        window_times = [row[1] for row in window_rows]
        return (
            key,
            at,
            value,
            sum(row[2] for row in window_rows),
            len(set(window_times)),
            window_times.count(at),
        )

    result_df = groups.annotate(
        df, total=running_sum(F.col("value")), rank=dense_rank(), ties=tied_rows()
    )
    assert to_multiset(
        result_df.select(*df.columns, "total", "rank", "ties")
    ) == to_multiset(build_expected_row(*row) for row in rows)


def test_previous_and_next_values_span_all_null_slices(spark, either_plan):
    rows = [(0, at, at if at % 100 == 7 else None) for at in range(300)]
    df = create_local_dataframe(spark, rows, "key long, at long, value long")
    result_df = OrderedGroups(df, ["key"], ["at"]).annotate(
        df, before=previous_non_null(F.col("value")), after=next_value(F.col("at"))
    )
    expected = [
        (at, max(range(7, at, 100), default=None), at + 1 if at < 299 else None)
        for at in range(300)
    ]
    assert to_multiset(result_df.select("at", "before", "after")) == to_multiset(
        expected
    )


def test_exact_percentiles_match_numpy_interpolation(spark, either_plan):
    groups = {1: [5], 2: [1, 2], 3: random.Random(4).choices(range(-50, 400), k=333)}
    df = create_local_dataframe(
        spark,
        [(key, pay) for key in groups for pay in groups[key]],
        "key long, pay long",
    )
    for row in exact_percentiles(df, ["key"], "pay", [0, 37, 50, 100]).collect():
        expected = np.percentile(groups[row.key], [0, 37, 50, 100])
        assert [float(value) for value in row[-4:]] == pytest.approx(expected)


def test_connected_components_of_long_chains_with_random_node_ids(spark):
    nodes = random.Random(5).sample(range(-500, 500), 260)
    chains = [nodes[:200], nodes[200:258], nodes[258:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (999, 999),
        (nodes[1], nodes[0]),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_shortest_paths_in_directed_cycle(spark):
    nodes = range(21)
    edges_df = create_local_dataframe(
        spark, [(node, (node + 1) % 21) for node in nodes], "source long, target long"
    )
    expected = [
        (start, end, (end - start) % 21)
        for start in nodes
        for end in nodes
        if start != end
    ]
    assert to_multiset(shortest_paths(edges_df)) == to_multiset(expected)


def test_shortest_paths_in_dense_graph_with_long_chain(spark, either_plan):
    rng = random.Random(7)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(300)} | set(
        pairwise(range(39, 52))
    )
    distances, frontier = {}, edges
    for length in range(1, 52):
        frontier = {
            (start, end) for start, end in frontier if start != end
        } - distances.keys()
        distances |= dict.fromkeys(frontier, length)
        frontier = {
            (start, end)
            for start, via in frontier
            for source, end in edges
            if source == via
        }
    paths_df = shortest_paths(
        create_local_dataframe(spark, edges, "source long, target long")
    )
    assert to_multiset(paths_df) == to_multiset(
        (*endpoints, length) for endpoints, length in distances.items()
    )


def test_aqe_does_not_coalesce_hot_key_slices(spark, skewed):
    lookup_df = spark.range(9).toDF("key")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        groups = OrderedGroups(skewed, ["key"], ["id"])
        totals_df = groups.annotate_and_join(
            skewed, lookup_df, "inner", total=running_sum(F.col("id"))
        )
        assert get_max_hot_key_share(totals_df) < 0.5


def test_null_sort_keys_are_distributed_and_ordered_first(skewed):
    mostly_null_df = skewed.withColumn("at", F.when(F.col("id") < 4, F.col("id")))
    totals_df = OrderedGroups(mostly_null_df, ["key"], ["at"]).annotate(
        mostly_null_df, total=running_sum(F.lit(1))
    )
    assert get_max_hot_key_share(totals_df) < 0.5
    expected = [
        (None, ROW_COUNT // 2 - 2),
        (0, ROW_COUNT // 2 - 1),
        (2, ROW_COUNT // 2),
    ]
    assert to_multiset(
        totals_df.where("key = 0").select("at", "total").distinct()
    ) == to_multiset(expected)


def test_top_per_group_keeps_and_distributes_tied_rows(skewed):
    scored_df = skewed.withColumn(
        "score", F.when(F.col("key") == 0, 1).otherwise(F.col("id"))
    )
    top_df = top_per_group(scored_df, ["key"], "score")
    max_scores_df = scored_df.groupBy("key").agg(F.max("score").alias("score"))
    assert get_max_hot_key_share(top_df) < 0.5
    assert to_multiset(top_df.select("id")) == to_multiset(
        scored_df.join(max_scores_df, ["key", "score"]).select("id")
    )
