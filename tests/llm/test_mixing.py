import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from payloom.llm import queries
from payloom.llm.mixing import mix_sources
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import to_multiset


def weights(spark, weight_by_source):
    return create_local_dataframe(
        spark, weight_by_source.items(), "source string, weight double"
    )


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus with a dominant source, a small source of longer texts, a null source and a spam source."""
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 17000 THEN 'books' WHEN id >= 19000 THEN 'spam' END"
    text_expr = "repeat('x', if(id BETWEEN 16000 AND 16999, 40, 10))"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source_expr} AS source"
    )


def test_character_shares_match_source_weights(spark, corpus, either_plan):
    mixed_df = mix_sources(
        corpus,
        weights(spark, {"web": 2.0, "books": 5.0, None: 3.0, "absent": 9.0}),
        epochs=2,
    )
    chars_by_source = dict(
        mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect()
    )
    assert chars_by_source == pytest.approx(
        {"web": 92_000, "books": 230_000, None: 138_000}, rel=0.04
    )
    assert not uses_python_worker(mixed_df)


def test_copy_counts_follow_poisson_distribution(spark, corpus):
    mixed_df = mix_sources(corpus.filter("source = 'web'"), epochs=2.5)
    copies = (
        mixed_df.groupBy("doc_id").agg(F.sort_array(F.collect_list("copy"))).collect()
    )
    assert all(indices == list(range(len(indices))) for _, indices in copies)
    observed = Counter(len(indices) for _, indices in copies) + Counter(
        {0: 16_000 - len(copies)}
    )
    for count in range(9):
        expected = 16_000 * math.exp(-2.5) * 2.5**count / math.factorial(count)
        assert abs(observed[count] - expected) < 4 * math.sqrt(expected)


def test_large_sampling_rate_is_not_capped_and_does_not_underflow(spark, corpus):
    counts_df = (
        mix_sources(corpus.filter("doc_id < 40"), epochs=2500).groupBy("doc_id").count()
    )
    mean, stddev = counts_df.agg(F.avg("count"), F.stddev("count")).first()
    assert mean == pytest.approx(2500, abs=30) and 30 < stddev < 70


def test_row_order_is_randomized_and_depends_only_on_seed(spark, corpus):
    baseline_ids, repartitioned_ids, reseeded_ids = (
        [row.doc_id for row in mix_sources(df, seed=seed).select("doc_id").collect()]
        for df, seed in ((corpus, 1), (corpus.repartition(13), 1), (corpus, 2))
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids
    halves = (
        baseline_ids[: len(baseline_ids) // 2],
        baseline_ids[len(baseline_ids) // 2 :],
    )
    assert sum(halves[0]) == pytest.approx(sum(halves[1]), rel=0.03)


def test_temperature_downweights_dominant_source(spark, corpus):
    shares = dict(
        mix_sources(corpus, temperature=2)
        .select("source", "target_share")
        .distinct()
        .collect()
    )
    assert (
        shares["web"]
        == pytest.approx(2 * shares["books"])
        == pytest.approx(4 * shares["spam"])
    )


def test_mixes_edge_case_rows_and_preserves_input_columns(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "long " * 50_000)]
    df = with_conflicting_columns(
        documents(spark, rows).withColumn("source", F.lit(None)),
        "size",
        "copies",
        "copy",
    )
    mixed_df = mix_sources(
        df.withColumn("source", F.col("source").cast("string")), epochs=30
    )
    assert set(to_multiset(mixed_df.select("doc_id", "text", "size", "copies"))) == {
        (*row, "mine", "mine") for row in rows
    }
    assert set(
        to_multiset(mixed_df.filter("doc_id = 904").select("copy")).values()
    ) == {2}


def test_sample_row_count_is_approximately_preserved(spark, sample_dir):
    assert queries.mixed_sources(spark, sample_dir).count() == pytest.approx(
        1000, rel=0.12
    )


def test_empty_input_or_weights_return_no_rows(spark, corpus):
    assert (
        mix_sources(corpus.limit(0)).collect()
        == mix_sources(corpus, weights(spark, {})).collect()
        == []
    )
