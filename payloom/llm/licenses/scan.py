"""Paragraph-level licence classification in a single pass, using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.common.rows import coalesce_empty, unwrap_columns, wrap_columns
from payloom.llm.licenses.model import LicenseModel, bind, nested_literal, softmax
from payloom.operators.sizes import repartition_small_input

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A line break ends a paragraph after a full sentence or before a blank line. Otherwise it is line wrapping.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r#*/]*+\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each full ``text`` and add its sorted, confirmed ``licenses`` and the underlying ``findings``.

    A paragraph produces a finding if its total probability across known families is at least
    ``min_probability``. Each finding has the zero-based ``paragraph`` index, the predicted ``family`` and its
    ``probability``, the ``similarity`` to that family's closest notice, and ``confirmed``, which is true if
    the similarity is at least ``min_similarity``. Unconfirmed findings are candidates for manual review. If a
    paragraph cites several licences, only the most likely is reported.

    All input rows and columns are preserved, except that existing columns with the output names are
    overwritten. Null or empty text yields empty arrays, and empty input yields an empty result.
    """
    families = nested_literal(model.classes, "array<string>")

    def build_finding(
        paragraph_index: Column, features: Column, logits: Column
    ) -> Column:
        family_logits = F.slice(logits, 2, len(model.classes))
        predicted_class = F.array_position(
            family_logits, F.array_max(family_logits)
        ).cast("int")
        similarity = model.similarity(features, predicted_class)
        finding = F.struct(
            paragraph_index.alias("paragraph"),
            families[predicted_class].alias("family"),
            bind(
                predicted_class, lambda class_index: softmax(logits, class_index)
            ).alias("probability"),
            similarity.alias("similarity"),
            (similarity >= min_similarity).alias("confirmed"),
        )
        return F.when(1 - softmax(logits, F.lit(0)) >= min_probability, finding)

    def classify_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        return bind(
            model.features(paragraph),
            lambda features: bind(
                model.logits(features),
                lambda logits: build_finding(paragraph_index, features, logits),
            ),
        )

    findings = F.array_compact(
        F.transform(split_paragraphs(coalesce_empty("text")), classify_paragraph)
    )
    scanned = wrap_columns(
        repartition_small_input(documents), evaluate_once(findings).alias("findings")
    )
    confirmed_families = F.filter("findings", lambda finding: finding["confirmed"])[
        "family"
    ]
    return unwrap_columns(
        scanned,
        licenses=F.array_sort(F.array_distinct(confirmed_families)),
        findings=F.col("findings"),
    )


def split_paragraphs(text: Column | str) -> Column:
    return F.split(text, _PARAGRAPH_BREAK)
