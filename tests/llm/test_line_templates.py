import math
import random
import re
from collections import Counter, defaultdict

from payloom.llm import line_templates, queries
from payloom.llm.line_templates import (
    TemplateTree,
    drop_template_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    WORDS,
    documents,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_input_rows


def reference_cleaning(texts):
    """Map each text to its cleaned form, applying the default ``TemplateTree`` rules line by line in Python."""

    def parse_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return (len(tokens), *masked[:2]), tuple(
            masked if any(map(str.isalpha, "".join(masked))) else tokens
        )

    parsed_by_text = {
        text: {parse_line(line) for line in text.split("\n") if line.strip()}
        for text in set(texts)
    }
    token_keys = (
        (leaf, *indexed_token)
        for parsed_lines in parsed_by_text.values()
        for leaf, tokens in parsed_lines
        for indexed_token in enumerate(tokens)
    )
    support = Counter(token_keys)

    def build_template(leaf, tokens):
        counts = [support[leaf, *indexed_token] for indexed_token in enumerate(tokens)]
        min_fixed_tokens = min(len(tokens), 2) + math.ceil(
            round(0.6 * max(len(tokens) - 2, 0), 6)
        )
        min_support = sorted(counts)[-min_fixed_tokens] if tokens else 0
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(tokens, counts, strict=True)
        )

    texts_by_template = defaultdict(set)
    for text, parsed_lines in parsed_by_text.items():
        for parsed_line in parsed_lines:
            texts_by_template[build_template(*parsed_line)].add(text)
    return {
        text: "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_template[build_template(*parse_line(line))]) < 5
        )
        for text in parsed_by_text
    }


def generate_pages():
    """Return synthetic article rows with a shared notice and a templated byline, and their bodies by document ID."""
    rng = random.Random(0)
    bodies = {
        doc_id: f"{generate_text(rng, 12)}\n\n{doc_id} {doc_id + 1}\n  the the {generate_text(rng, 6)}"
        for doc_id in range(40)
    }
    byline = "Posted  by {} on 2021-03-{} in the {} section\r"
    rows = [
        (
            doc_id,
            f"{byline.format(WORDS[doc_id], doc_id, WORDS[-doc_id % 7])}\n{body}\nWe use cookies.",
        )
        for doc_id, body in bodies.items()
    ]
    return rows, bodies


def test_sample_cleaning_matches_reference(spark, sample_dir):
    texts = {row[0]: row[1] for row in read_input_rows(sample_dir, "documents")}
    expected = reference_cleaning(texts.values())
    cleaned_rows = queries.texts_without_boilerplate(spark, sample_dir).collect()
    assert {row.doc_id: row.text for row in cleaned_rows} == {
        doc_id: expected[text] for doc_id, text in texts.items()
    }
    assert sum(row.lines_dropped for row in cleaned_rows) > 100
    assert sum(len(row.text) for row in cleaned_rows) > 0.95 * sum(
        map(len, texts.values())
    )


def test_drops_template_lines_with_variable_fields_and_preserves_body(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(
        line_templates, "_BROADCAST_LEAVES", 1000 if either_plan == "whole" else 0
    )
    rows, bodies = generate_pages()
    cleaned_df = drop_template_lines(documents(spark, rows))
    assert to_multiset(cleaned_df) == to_multiset(
        (doc_id, body, 2) for doc_id, body in bodies.items()
    )
    assert not uses_python_worker(cleaned_df)


def test_lists_templates_with_document_counts(spark):
    templates_df = (
        find_recurring_lines(documents(spark, generate_pages()[0]))
        .select("template", "documents")
        .distinct()
    )
    assert to_multiset(templates_df) == to_multiset(
        [("Posted by <*> on <*> in the <*> section", 40), ("We use cookies.", 40)]
    )


def test_keep_first_preserves_template_lines_in_first_document(spark):
    rows, bodies = generate_pages()
    cleaned_df = drop_template_lines(documents(spark, rows), keep_first=True)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == bodies | dict(
        rows[:1]
    )


def test_handles_edge_case_rows_duplicates_and_lines_repeated_within_document(spark):
    unchanged_rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, "A copied\narticle") for doc_id in range(9)),
        (10, "chorus\n" * 50_000),
    ]
    boilerplate_rows = [
        (20, "Menu"),
        (20, "Menu\nfirst"),
        (None, "Menu\n" * 20_000 + "second"),
    ]
    df = with_conflicting_columns(
        documents(spark, unchanged_rows + boilerplate_rows),
        "lines",
        "dropped",
        "leaf",
        "lines_dropped",
    )
    cleaned_df = drop_template_lines(df, TemplateTree(min_documents=3))
    expected = [(*row, 0) for row in unchanged_rows] + [
        (20, "", 1),
        (20, "first", 1),
        (None, "second", 20_000),
    ]
    assert cleaned_df.columns == df.columns
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "lines_dropped", "dropped")
    ) == to_multiset((*row, "mine") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
