import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payloom.llm import queries, toxicity
from payloom.llm.toxicity import (
    drop_toxic,
    ngram_buckets,
    max_window_counts,
    score_toxicity,
    train_toxicity_model,
)
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_input_rows

# Synthetic placeholders for abusive terms.
INSULTS = ["grubwit", "zoxfiend", "pogdolt"]


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, toxic int")


def generate_toxic_text(rng):
    return " ".join(f"{generate_text(rng, 20)} {rng.choice(INSULTS)}" for _ in range(4))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 80) if doc_id % 5 else generate_toxic_text(rng))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (901, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_DOCUMENTS),
        create_labels_df(spark, labels),
        max_examples=300,
    )


def test_classifies_held_out_sample_documents(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_input_rows(sample_dir, "labels")
    }
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model, flipped_model = (
        queries.toxicity_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.allclose(baseline_model.weights, flipped_model.weights, atol=1e-6)


def test_detects_unseen_spellings_and_toxicity_at_end_of_long_text(model):
    rng = random.Random(1)
    long_text = generate_text(rng, 200_000)
    assert (
        model.probability(
            f"{generate_text(rng, 30)} GRUBWITS and zoxfiendish pogdoltery"
        )
        > 0.5
    )
    assert (
        model.probability(long_text) < 0.1
        and model.probability(f"{long_text} {' '.join(INSULTS)} ") > 0.3
    )


def test_ngram_buckets_are_independent_of_block_size(monkeypatch):
    text = generate_text(random.Random(2), 40)
    ((_, expected),) = ngram_buckets(text)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 7)
    assert np.array_equal(
        np.hstack([buckets for _, buckets in ngram_buckets(text)]), expected
    )


@pytest.mark.parametrize("words", [0, 3, 900])
def test_ngram_count_is_maximum_across_windows(monkeypatch, words):
    text = generate_text(random.Random(4), words)
    expected = Counter()
    ((_, buckets),) = ngram_buckets(text)
    for start in range(0, buckets.shape[1], 2048):
        expected |= Counter(buckets[:, start : start + 2048].ravel().tolist())
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", 1500)
    assert list(zip(*max_window_counts(text), strict=True)) == sorted(expected.items())


def test_learns_stem_repeated_in_three_toxic_documents_without_overfitting_to_outlier(
    spark,
):
    rng = random.Random(5)

    def generate_text_with_stem(stem, repetitions):
        return " ".join(
            f"{generate_text(rng, 6)} {stem}{generate_text(rng, 1)}"
            for _ in range(repetitions)
        )

    common_terms = " ".join("".join(rng.choices("cdfghjpqvw", k=9)) for _ in range(8))
    toxic_texts = [f"{generate_text(rng, 60)} {common_terms}" for _ in range(30)]
    toxic_texts += [
        *(generate_text_with_stem("xyzzy", 8) for _ in range(3)),
        "quirk " * 300,
    ]
    rows = list(enumerate(toxic_texts + [generate_text(rng, 80) for _ in range(260)]))
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows]
    )
    trained_model = train_toxicity_model(documents(spark, rows), labels_df)
    assert trained_model.probability(generate_text_with_stem("xyzzy", 8)) > 0.3
    assert trained_model.probability(generate_text_with_stem("quirk ", 8)) < 0.1


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_DOCUMENTS, (1, generate_toxic_text(random.Random(3)))]
        ),
        "score",
        "label",
    )
    scores = dict(score_toxicity(df, model).select("doc_id", "score").collect())
    assert scores[901] == scores[902] < 0.3 < scores[1]
    assert to_multiset(drop_toxic(df, model, 0.3)) == to_multiset(
        (*row, "mine", "mine", "mine") for row in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.1), ([(904, 0)], 0.05), ([(904, 1)], 0.55)]
)
def test_score_is_constant_when_training_lacks_a_class(spark, marks, score):
    constant_model = train_toxicity_model(
        documents(spark, EDGE_CASE_DOCUMENTS), create_labels_df(spark, marks)
    )
    assert (
        constant_model.probability("")
        == constant_model.probability("grubwit")
        == pytest.approx(score)
    )


def test_empty_input_returns_no_scores(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
