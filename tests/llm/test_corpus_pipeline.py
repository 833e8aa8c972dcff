import random

import pytest

import corpus_pipeline
from payloom.llm.queries import read_table
from payloom.runtime.scratch import materialize
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import reference_chunks, validate_and_count_sequences
from tests.llm.test_toxicity import create_labels_df, generate_toxic_text
from tests.support import to_multiset

FOOTER = "Follow us for more"
TOXIC_DOC_IDS = set(range(5, 300, 10))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus with a shared footer, toxic texts, duplicates, edge cases and conflicting columns."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: f"{generate_toxic_text(rng) if doc_id in TOXIC_DOC_IDS else generate_text(rng, 80)}\n{FOOTER}"
        for doc_id in range(300)
    }
    texts |= {300: texts[1], 301: generate_text(rng, 9000)}
    rows = [*texts.items(), (302, f"{texts[301]} again"), *EDGE_CASE_DOCUMENTS]
    full_rows = [
        (
            doc_id,
            text,
            "en",
            [None, "web", "web"][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    df = create_local_dataframe(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_conflicting_columns(
        df, "score", "lines_dropped", "copy", "length"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(
        spark, [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(240)]
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def run_stages(spark, docs_df, data_dir):
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    return [output_df.collect() for output_df in outputs]


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    raw, non_toxic, cleaned, deduplicated, mixed, packed = run_stages(
        spark, docs_df, corpus_dir
    )
    assert to_multiset(non_toxic) == to_multiset(
        row for row in raw if row.doc_id not in TOXIC_DOC_IDS
    )

    assert len(cleaned) == len(non_toxic)
    assert [row.doc_id for row in cleaned if FOOTER in (row.text or "")] == [0]
    assert all(
        row.n_chars == len(row.text) and row.lines_dropped == "mine"
        for row in cleaned
        if row.text
    )

    assert sorted(
        row[0] for row in (to_multiset(cleaned) - to_multiset(deduplicated)).elements()
    ) == [300, 302, 902, 903, 904]

    assert set(mixed) < set(deduplicated) and len(mixed) > len(set(mixed))

    assert to_multiset((*row[:4], row.ids) for row in packed) == to_multiset(
        reference_chunks(mixed, 4096)
    )
    assert (
        validate_and_count_sequences(packed, 4096)
        <= 1.02 * sum(row.length for row in packed) / 4096 + 1
    )


def test_handles_empty_input_and_skips_completed_stages_on_rerun(
    spark, corpus_dir, tmp_path, monkeypatch
):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == []


def test_resumes_in_new_directory_and_preserves_partial_output(
    spark, corpus_dir, tmp_path, monkeypatch
):
    partial_file = tmp_path / "few" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("made-up remains of a stopped write")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("few", lambda spark, docs_df, data_dir: docs_df.filter("doc_id < 3"))],
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == 3
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("few", None)])
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == 3
    assert partial_file.exists() and sorted(
        stage_dir.name for stage_dir in tmp_path.iterdir()
    ) == ["few", "few-2"]
