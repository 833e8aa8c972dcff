"""Boilerplate line removal with a log-template parse tree, using only built-in Spark functions.

This is a set-based variant of Drain (He et al., 2017), so the templates do not depend on line order:

1. Mask tokens containing a digit, ``@`` or ``://`` as variable fields.
2. Assign each line to a leaf of a fixed-depth tree, by token count and then by each leading token.
3. Count each token by position within its leaf. Keep enough of a line's most frequent tokens to meet the
   similarity threshold, including ties. Treat the remaining tokens as variable and replace them with ``<*>``.
4. Drop lines whose template meets the minimum document frequency.

Leaves, tokens and templates are counted across all documents with partial aggregation. Lines in leaves that
are too small to contain a recurring template are filtered out map-side when the frequent leaves are broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.common.rows import (
    DOCUMENT_KEYS,
    passthrough_column,
    document_keys,
    unwrap_columns,
    wrap_columns,
)
from payloom.llm.common.summaries import ROW_COUNT_COLUMN, Summary, summarize
from payloom.operators.sizes import repartition_small_input
from payloom.runtime.scratch import materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
# Maximum number of leaves (eight bytes each) to broadcast. Above this, fall back to a shuffle join.
_BROADCAST_LEAVES = 4_000_000


@dataclass(frozen=True)
class TemplateTree:
    """Settings for detecting recurring templates.

    Attributes:
        leading_tokens: Number of tree levels below the token count, one per leading token.
        similarity: Minimum fraction of the remaining tokens that lines with the same template must share.
        min_documents: Minimum number of documents containing a template. Exact duplicate texts count once,
            so duplicated articles are left intact for document deduplication.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5


def drop_template_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines from each ``text`` whose template recurs across documents.

    With ``keep_first``, a template's lines are kept in the text with the lowest ``doc_id``. Text is split on
    line feeds. Blank lines are kept, and retained lines are unchanged. All rows, including those with null or
    duplicate ids, are returned with their other columns, and ``lines_dropped`` is added or overwritten. Null
    text stays null, and text with every line removed becomes empty. Empty input yields an empty result.
    """
    recurring_lines = find_recurring_lines(documents, tree)
    lines_to_drop = (
        recurring_lines.filter(~F.col("in_first_text"))
        if keep_first
        else recurring_lines
    )
    dropped_by_document = materialize(
        lines_to_drop.groupBy(DOCUMENT_KEYS).agg(
            F.collect_set("line_no").alias("dropped")
        )
    )
    text = passthrough_column("text")
    lines = F.col("lines")
    joined = wrap_columns(documents, *document_keys()).join(
        dropped_by_document, DOCUMENT_KEYS, "left"
    )
    with_lines = joined.withColumn(
        "lines",
        evaluate_once(F.when(F.col("dropped").isNotNull(), F.split(text, "\n"))),
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "dropped"
    )
    return unwrap_columns(
        with_lines,
        text=F.coalesce(
            F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            ),
            text,
        ),
        lines_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)),
    )


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return one row per line that matches a recurring template.

    Each row has ``doc_id``, the document keys, the zero-based ``line_no``, the ``template``, the number of
    ``documents`` containing it, and ``in_first_text``, which is true if the line is in the first of them.
    """
    lines = materialize(_find_frequent_leaf_lines(documents, tree))
    shape_counts = _count_distinct_texts(lines, "shape_id")
    distinct_shapes = (
        lines.select("shape_id", "leaf", "shape")
        .distinct()
        .join(shape_counts.table, "shape_id")
    )
    templates = materialize(_extract_templates(materialize(distinct_shapes), tree))
    parsed_lines = materialize(
        shape_counts.with_table(templates).join(lines.drop("leaf", "shape"))
    )
    recurring_templates = _count_distinct_texts(
        parsed_lines, "template_id", having=F.col("documents") >= tree.min_documents
    )
    in_first_text = (F.col("text_hash") == F.col("first_text")).alias("in_first_text")
    columns = (
        "doc_id",
        *DOCUMENT_KEYS,
        "line_no",
        "template",
        "documents",
        in_first_text,
    )
    return recurring_templates.join(parsed_lines).select(*columns)


def _count_distinct_texts(
    lines: DataFrame, key: str, having: Column | None = None
) -> Summary:
    """Compute the distinct text count (``documents``) and the first text's hash (``first_text``) per key."""
    texts = lines.groupBy(key, "text_hash").agg(
        F.count("*").alias("lines"), F.min("doc_id").alias("doc_id")
    )
    first_text = F.min(F.struct("doc_id", "text_hash"))["text_hash"]
    return summarize(
        texts,
        [key],
        having,
        weight="lines",
        documents=F.count("*"),
        first_text=first_text,
    )


def _mask_variable_tokens(line: Column) -> Column:
    return F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)


def _token_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def _find_frequent_leaf_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return lines whose ``leaf`` has at least ``min_documents`` lines, with the masked line as ``shape``."""
    line = F.col("line")
    keyed_documents = repartition_small_input(
        documents.select("doc_id", "text")
    ).select("doc_id", "text", *document_keys())
    raw_lines = keyed_documents.select(
        "doc_id",
        *DOCUMENT_KEYS,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    normalized_lines = raw_lines.withColumn(
        "line",
        evaluate_once(F.trim(F.regexp_replace(line, _IRREGULAR_WHITESPACE, " "))),
    ).filter(line != "")
    tree_path = _token_count(line), _mask_variable_tokens(
        F.substring_index(line, " ", tree.leading_tokens)
    )
    lines = normalized_lines.withColumn("leaf", F.xxhash64(*tree_path))

    frequent_leaves = summarize(
        lines, ["leaf"], having=F.col(ROW_COUNT_COLUMN) >= tree.min_documents
    )
    if frequent_leaves.groups <= _BROADCAST_LEAVES:
        candidate_lines = lines.join(
            F.broadcast(frequent_leaves.table.select("leaf")), "leaf"
        )
    else:
        candidate_lines = frequent_leaves.join(lines)
    # Lines containing only variable fields, such as a row of numbers, are compared unmasked.
    shape = F.when(
        _mask_variable_tokens(line).rlike(r"\p{L}"), _mask_variable_tokens(line)
    ).otherwise(line)
    return (
        candidate_lines.withColumn("shape", evaluate_once(shape))
        .withColumn("shape_id", F.xxhash64("leaf", "shape"))
        .drop("line")
    )


def _extract_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Extract a ``template`` for each distinct shape that shares enough tokens with others in its leaf."""
    tokens = shapes.select(
        "*", F.posexplode(F.split("shape", " ")).alias("position", "token")
    )
    token_key = F.xxhash64("leaf", "position", "token").alias("cell")
    keyed_tokens = tokens.select("shape_id", "position", "documents", token_key)
    is_frequent = F.col("support") >= tree.min_documents
    frequent_tokens = summarize(
        keyed_tokens, ["cell"], having=is_frequent, support=F.sum("documents")
    )
    position_supports = F.sort_array(
        F.collect_list(F.struct("position", "support"))
    ).alias("votes")
    shapes_with_support = shapes.join(
        frequent_tokens.join(keyed_tokens).groupBy("shape_id").agg(position_supports),
        "shape_id",
    )

    num_tokens = _token_count(F.col("shape"))
    num_trailing = F.greatest(num_tokens - tree.leading_tokens, F.lit(0))
    num_required = (
        num_tokens
        - num_trailing
        + F.ceil(F.round(num_trailing * tree.similarity, 6)).cast("int")
    )
    min_support = F.get(F.sort_array("votes.support", asc=False), num_required - 1)
    constant_positions = F.filter(
        "votes", lambda entry: entry["support"] >= F.col("least_support")
    )["position"]
    return (
        shapes_with_support.filter(F.size("votes") >= num_required)
        .withColumn("least_support", evaluate_once(min_support))
        .withColumn("constants", evaluate_once(constant_positions))
        .withColumn("tokens", evaluate_once(F.split("shape", " ")))
        .select(
            "shape_id",
            evaluate_once(_build_template(F.col("tokens"), F.col("constants"))).alias(
                "template"
            ),
        )
        .withColumn("template_id", F.xxhash64("template"))
    )


def _build_template(tokens: Column, constant_positions: Column) -> Column:
    """Join the tokens, using wildcards except at ``constant_positions``, which must be in ascending order."""

    def build_segment(position: Column, index: Column) -> Column:
        num_wildcards = (
            position - F.coalesce(F.get(constant_positions, index - 1), F.lit(-1)) - 1
        )
        return F.concat(
            F.repeat(F.lit(f"{WILDCARD} "), num_wildcards), tokens[position]
        )

    trailing_wildcards = F.repeat(
        F.lit(f" {WILDCARD}"), F.size(tokens) - 1 - F.array_max(constant_positions)
    )
    return F.concat(
        F.array_join(F.transform(constant_positions, build_segment), " "),
        trailing_wildcards,
    )
