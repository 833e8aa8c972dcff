import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from payloom.llm import queries
from payloom.llm.simhash.dedup import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_groups,
)
from payloom.llm.simhash.fingerprints import bit_matrix, compute_fingerprint
from payloom.llm.simhash.pigeonhole import (
    allocate_thresholds,
    choose_part_count,
    group_correlated_bits,
    learn_parts,
)
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_input_rows, get_physical_plan


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints():
    """Generate fingerprints by random walks that flip a few bits per step, plus a large group sharing its low 32 bits."""
    rng, fingerprints = random.Random(1), set()
    for value in (rng.getrandbits(64) for _ in range(40)):
        for _ in range(10):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    fingerprints |= {rng.getrandbits(32) << 32 for _ in range(900)}
    return [value - (value >> 63 << 64) for value in fingerprints]


@pytest.mark.parametrize(
    "text", ["", " \v", "One", "ÄB cd", "a\xa0b\x1cc d\fE e e e e", "w x y z " * 20_000]
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row[0]: reference_fingerprint(row[1])
        for row in read_input_rows(sample_dir, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints, edges).items()
    ]
    assert edges and to_multiset(
        queries.simhash_duplicates(spark, sample_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "parts"), [(3, 4), (3, 3), (3, 2), (5, 4), (0, None)]
)
def test_components_match_brute_force_for_any_part_count(spark, distance, parts):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges_df = find_hamming_edges(
        fingerprints_df,
        learn_parts(fingerprints_df, len(fingerprints), distance, parts),
        distance,
        tile_rows=100,
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_threshold_allocation_skips_parts_with_hot_buckets(spark):
    fingerprints = generate_clustered_fingerprints()
    parts = learn_parts(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        len(fingerprints),
        3,
    )
    (thresholds,) = allocate_thresholds(
        [part.costs(bit_matrix(np.array([12345 << 40]))) for part in parts]
    )
    assert sorted(thresholds) == [-1, -1, 1, 1]
    assert [part.bits.max() < 32 for part in parts] == (thresholds == -1).tolist()


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    candidates = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for row, thresholds in enumerate(allocate_thresholds(costs)):
        optimal = min(
            candidates,
            key=lambda allocation: sum(
                costs[part][row, units] for part, units in enumerate(allocation)
            ),
        )
        assert tuple(thresholds + 1) == optimal


def test_groups_correlated_bits_into_same_part():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (500, 4)), 16)
    groups = group_correlated_bits(bits.T @ bits / 500, 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [choose_part_count(10**power, 3) for power in (5, 7, 10)] == [4, 3, 2]


def test_groups_edge_case_rows_and_keeps_one_per_group(spark, either_plan):
    long_text = generate_text(random.Random(0), 5000)
    duplicates = [(doc_id, long_text) for doc_id in range(10, 40)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *duplicates,
        (5, f"{long_text.upper().replace('É', 'é').replace('Ü', 'ü')} more"),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component", "text_hash"
    )
    expected = [
        (901, 901),
        (902, 901),
        (903, 901),
        (904, 904),
        (904, 904),
        (None, None),
    ]
    expected += [(doc_id, 5) for doc_id in (5, *range(10, 40))]
    assert to_multiset(simhash_groups(df).drop("fingerprint")) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text_hash")) == to_multiset(
        (doc_id, "mine") for doc_id in (5, 901, 904, None)
    )


def test_deduplicates_without_aggregation_when_retained_ids_are_unique(
    spark, either_plan
):
    rng = random.Random(2)
    texts = [generate_text(rng, 50) for _ in range(10)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*enumerate(texts * 3), *[(99, texts[0])] * 40])
    )
    assert to_multiset(deduplicated_df) == to_multiset(enumerate(texts))
    assert "Aggregate" not in get_physical_plan(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
