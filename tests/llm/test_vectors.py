import math
from dataclasses import replace

import numpy as np
import pytest

from payloom.llm import queries
from payloom.llm.vectors import dedup
from payloom.llm.vectors.cap_filters import product_codes
from payloom.llm.vectors.cliques import tiles_around_cliques
from payloom.llm.vectors.dedup import embedding_groups
from payloom.llm.vectors.geometry import normalize_rows
from payloom.llm.vectors.neighbours import Quantizer, build_index, search
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import to_multiset, read_input_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]


def create_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<float>")


def units(rng, count, dimension=64):
    return normalize_rows(rng.standard_normal((count, dimension)))[0]


def generate_vectors_at_cosine(rng, vectors, cosine):
    """For each input unit vector, return a random unit vector with the given cosine similarity to it."""
    random_vectors = units(rng, *vectors.shape)
    orthogonal = normalize_rows(
        random_vectors - vectors * (random_vectors * vectors).sum(axis=1, keepdims=True)
    )[0]
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_nearest_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        )


def test_list_decoding_matches_brute_force_filter_evaluation():
    code = product_codes(20, 100, 0.95, 1e-4, 0)[0]
    vectors = units(np.random.default_rng(0), 200, 20)
    halves = np.split(vectors @ code.rotation, 2, axis=1)
    first_scores, second_scores = (
        half @ np.vstack([codewords, -codewords]).T
        for half, codewords in zip(halves, code.words, strict=True)
    )
    pass_mask = (first_scores[:, :, None] + second_scores[:, None, :]).reshape(
        200, -1
    ) >= code.height
    assert to_multiset(zip(*code.decode(vectors), strict=True)) == to_multiset(
        zip(*np.nonzero(pass_mask), strict=True)
    )
    assert 100 < pass_mask.sum() < 400


def test_codeword_and_its_negation_both_pass_when_other_block_alone_meets_threshold():
    code = product_codes(20, 100, 0.95, 1e-4, 0)[0]
    low_threshold_code = replace(code, words=code.words[:, :6], height=0.1)
    vectors = units(np.random.default_rng(6), 50, 20)
    halves = np.split(vectors @ low_threshold_code.rotation, 2, axis=1)
    first_scores, second_scores = (
        half @ np.vstack([codewords, -codewords]).T
        for half, codewords in zip(halves, low_threshold_code.words, strict=True)
    )
    pass_mask = (
        first_scores[:, :, None] + second_scores[:, None, :]
        >= low_threshold_code.height
    )
    assert (pass_mask[:, :6] & pass_mask[:, 6:]).any()
    assert to_multiset(
        zip(*low_threshold_code.decode(vectors), strict=True)
    ) == to_multiset(zip(*np.nonzero(pass_mask.reshape(50, -1)), strict=True))


def test_false_negative_rate_at_similarity_threshold_is_within_target():
    rng = np.random.default_rng(1)
    left_vectors = units(rng, 3000)
    right_vectors = generate_vectors_at_cosine(rng, left_vectors, 0.95)
    matched_rows = set()
    for code in product_codes(64, 6000, 0.95, 0.01, 0):
        filter_hits = (
            set(zip(*code.decode(vectors), strict=True))
            for vectors in (left_vectors, right_vectors)
        )
        matched_rows |= {row for row, _ in set.intersection(*filter_hits)}
    assert len(matched_rows) >= 0.99 * 3000


def test_link_counts_and_groups_match_all_pairs_comparison(spark, either_plan):
    rng = np.random.default_rng(2)
    base_vectors = units(rng, 60)
    dense_cluster = np.vstack(
        [
            generate_vectors_at_cosine(rng, np.tile(base_vectors[0], (75, 1)), cosine)
            for cosine in (0.995, 0.9875, 0.97)
        ]
    )
    parts = (
        base_vectors,
        generate_vectors_at_cosine(rng, base_vectors, 0.951),
        generate_vectors_at_cosine(rng, base_vectors, 0.949),
        dense_cluster,
        dense_cluster[[0] * 30],
        3 * base_vectors[:5],
    )
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)
    unit_vectors = normalize_rows(vectors.astype(float))[0]
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    groups_df = embedding_groups(
        create_embeddings_df(spark, enumerate(vectors.tolist())), tile_rows=40
    )
    assert to_multiset(groups_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    )


def test_large_near_duplicate_cluster_is_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng, captured_tiles = np.random.default_rng(5), []
    vectors = np.vstack(
        [
            generate_vectors_at_cosine(rng, np.tile(units(rng, 1), (3000, 1)), 0.995),
            units(rng, 6000),
        ]
    )

    def capture_tiles(*args):
        captured_tiles.append(tiles_around_cliques(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(dedup, "tiles_around_cliques", capture_tiles)
    groups_df = embedding_groups(
        create_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert to_multiset(groups_df.select("n_links", "kept")) == {
        (2999, True): 1,
        (2999, False): 2999,
        (0, True): 6000,
    }
    comparison_count = (
        captured_tiles[0]
        .selectExpr("sum(size(left) * size(if(diagonal, left, right)))")
        .first()[0]
    )
    assert comparison_count < 3000**2 / 20


def test_invalid_vectors_form_singleton_groups_and_duplicate_rows_are_linked(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (22, [1.0, 2.0, 0.0]),
    ]
    groups_df = embedding_groups(
        with_conflicting_columns(create_embeddings_df(spark, rows), "node", "kept")
    )
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (22, 0, 22, True),
    ]
    assert to_multiset(groups_df) == to_multiset(
        expected + [(vec_id, 0, vec_id, True) for vec_id in range(14)]
    )


def test_quantizer_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(3)
    quantizer = Quantizer({48: np.full(48, 0.5)}, seed=0)
    vectors = rng.standard_normal((2000, 48)) * rng.uniform(0.1, 5, (2000, 1))
    query_vectors = units(rng, 50, 48)
    encoded = quantizer.encode(vectors)
    estimates = np.array(
        list(quantizer.estimates(query_vectors, encoded["code"], encoded["scale"]))
    )
    normalized_errors = (estimates - query_vectors @ vectors.T) / encoded["error"]
    assert {len(code) for code in encoded["code"]} == {8}
    assert (
        abs(normalized_errors.mean()) < 0.05
        and 0.7 < normalized_errors.std() < 1.05
        and (normalized_errors < -2.5).mean() < 0.01
    )


def test_search_on_sample_data_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = np.array(
        [row[1] for row in sorted(read_input_rows(sample_dir, "embeddings"))]
    )
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_nearest_neighbours(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.98 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], 1e-12)
        for row in actual
    )


def test_recall_stays_high_across_tiles_with_varying_vector_norms(spark):
    rng = np.random.default_rng(4)
    vectors = (
        rng.standard_normal((4000, 40)) * rng.lognormal(0, 0.5, (4000, 1)) + 1
    ).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    neighbours_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id < 1200"),
        10,
        tile_rows=1000,
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in reference_nearest_neighbours(
            vectors.astype(float), range(1200), 10
        )
    }
    assert len(
        expected & set(neighbours_df.select("query_id", "vec_id").collect())
    ) >= 0.98 * len(expected)


def test_search_breaks_ties_between_duplicates_by_lowest_id(spark):
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, -0.3] * 11) for vec_id in range(600)]
    )
    neighbours_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 2"), 4, tile_rows=200
    )
    assert to_multiset(neighbours_df.select("rank", "vec_id")) == to_multiset(
        [(1, 0), (2, 1), (3, 3), (4, 4)]
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 2.0]),
        *[(11, [-3.0, 0.5])] * 2,
        (None, [1.0, 1.0]),
        (12, [1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "score", "code"
    )
    assert to_multiset(
        search(build_index(embeddings_df), embeddings_df, 20)
    ) == to_multiset([(10, 1, 11, -2), (10, 2, 11, -2), (11, 1, 10, -2)])


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert (
        embedding_groups(empty_df).collect()
        == search(build_index(empty_df), empty_df, 5).collect()
        == []
    )
