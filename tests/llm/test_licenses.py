import random

import pytest

from payloom.llm import queries
from payloom.llm.licenses.scan import scan_licenses
from payloom.llm.licenses.training import train_license_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import read_input_rows

# Synthetic notices whose wording is not in the classifier's training data.
LICENSE_NOTICES = {
    "Our tiny parser is hereby released under the MIT licence, so enjoy!": "MIT",
    "# Permission is hereby granted, free of\n# charge, to any person obtaining a\n# copy of this software": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file': "Apache",
    "These scripts are distributed under the GNU General Public License v2 or later.": "GPL",
    "The library may be used under the terms of the GNU Lesser General Public License.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
    "Everything here is available under the 3-Clause BSD license.": "BSD",
    "Photo by Ann, licensed under CC BY 2.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; terms may apply.": "CC-BY-SA",
    "Maps licensed under CC BY-NC-SA 3.0.": "CC-BY-NC",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The author has these poems dedicated to the public domain.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "She studied at MIT and lost her driving license there.",
    "The Apache helicopter was released from service.",
    "Er kommt mit dem Zug und mit der Bahn.",
    "This work is licensed under the Frobnitz Community License.",
    "Human rights are not reserved for the few.",
    "Is the GPL better than BSD? The general public hardly cares.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 30)}\nAll rights reserved.\nDer Hund spielt mit dem Ball."
        for _ in range(50)
    ]
    return train_license_model(
        documents(spark, [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    )


def test_detects_sample_licenses_without_false_positives(spark, sample_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "the MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        row[0]: [family for family, phrase in phrases.items() if phrase in row[1]]
        for row in read_input_rows(sample_dir, "documents")
    }
    scanned_df = queries.document_licenses(spark, sample_dir)
    assert sum(map(len, expected.values())) > 15
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == expected
    assert not uses_python_worker(scanned_df)


def test_classifies_unseen_notices_and_ignores_incidental_mentions(spark, model):
    scanned_df = scan_licenses(
        documents(spark, enumerate([*LICENSE_NOTICES, *NON_LICENSE_TEXTS])), model
    )
    expected = {
        text: [family] for text, family in LICENSE_NOTICES.items()
    } | dict.fromkeys(NON_LICENSE_TEXTS, [])
    assert dict(scanned_df.select("text", "licenses").collect()) == expected


def test_reports_prediction_without_template_match_as_unconfirmed(spark, model):
    partial_notice = "Permission is hereby granted to any person to copy this."
    (row,) = scan_licenses(documents(spark, [(1, partial_notice)]), model).collect()
    assert row.licenses == []
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ]


def test_handles_edge_case_rows_and_notices_at_end_of_long_text(spark, model):
    rng = random.Random(1)
    lines = [
        generate_text(rng, 100_000),
        *(generate_text(rng, 9) for _ in range(999)),
        "All rights reserved.",
        "License: ISC",
    ]
    df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "\n".join(lines))]),
        "findings",
        "features",
    )
    scanned_df = scan_licenses(df, model).selectExpr(
        "doc_id", "licenses", "findings.paragraph", "features"
    )
    expected = [(doc_id, [], [], "mine") for doc_id, _ in EDGE_CASE_DOCUMENTS] + [
        (1, ["ISC", "proprietary"], [1000, 1001], "mine")
    ]
    assert sorted(map(tuple, scanned_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_trains_usable_model_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = train_license_model(empty_df)
    assert scan_licenses(empty_df, model).collect() == []
    assert scan_licenses(
        documents(spark, [(1, "Released under the MIT License.")]), model
    ).first().licenses == ["MIT"]
