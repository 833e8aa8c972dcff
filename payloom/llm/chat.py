"""Format conversations with round-trip validation, using only Spark built-in functions.

The output follows the ChatML grammar::

    conversation = { "<|im_start|>" role "\\n" content "<|im_end|>\\n" }

Anything of the form ``<|word|>`` is a control token and ends a turn. The parser decodes the entities ``&lt;``,
``&#10;`` and ``&amp;`` in roles and content. Each turn is first rendered unescaped, then parsed and compared
with its source. If they differ, progressively stricter escaping is applied until they match.
Ordinary text, code and HTML therefore reach the model unchanged, and no content can inject a turn.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.common.rows import coalesce_empty
from payloom.operators.groups import concat_ordered_values

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"
_TURN_BODY_PATTERN = rf"(?s){re.escape(TURN_START)}(.*?)(?={_CONTROL_TOKEN_PATTERN}|\z)"
_ENTITIES = {"&lt;": "<", "&#10;": "\n", "&amp;": "&"}

# Each escape level is a list of (pattern, replacement) rules. The last level always round-trips.
_CONTROL_ESCAPE = f"(?={_CONTROL_TOKEN_PATTERN})<", "&lt;"
_ESCAPE_LEVELS = (
    [],
    [_CONTROL_ESCAPE],
    [("&(?=lt;|#10;|amp;)", "&amp;"), _CONTROL_ESCAPE],
)


def format_conversations(
    turns_df: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one formatted conversation per ``conv_id``.

    Returns ``conv_id``, ``n_turns``, the formatted ``text`` and its loss mask as ``segments``: consecutive
    spans of the text, each with a ``loss`` flag that is true only for the content of ``loss_roles`` turns.

    Turns are ordered by ``turn``, nulls first, with ties broken by rendered text. Duplicate rows become
    repeated turns. A null role or text is treated as empty, and rows with a null id form one conversation.
    Extra columns are ignored, and empty input gives empty output. Very long conversations are sorted and
    concatenated in chunks. One that is too long for a single value raises ``ListTooLong``, but its turns
    are still available from ``render_turns``.
    """
    conversations_df = concat_ordered_values(
        render_turns(turns_df), ["conv_id"], "turn", "text", ""
    )
    parsed_df = conversations_df.withColumn(
        "parsed", evaluate_once(_parse_escaped(F.col("text")))
    )
    all_turns_parsed = F.size("parsed") == F.col("count")
    n_turns = F.when(all_turns_parsed, F.col("count")).otherwise(
        F.raise_error("a conversation lost turns")
    )

    def build_segments(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))
        is_loss_role = unescape_text(turn["role"]).isin(*loss_roles)
        segments = (
            (header, F.lit(False)),
            (turn["text"], is_loss_role),
            (F.lit(TURN_END), F.lit(False)),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        )

    loss_mask = F.flatten(F.transform("parsed", build_segments))
    return parsed_df.select(
        "conv_id", n_turns.alias("n_turns"), "text", loss_mask.alias("segments")
    )


def render_turns(turns_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn`` and the rendered ``text``, using the lowest escape level that round-trips."""
    role, text = (F.make_valid_utf8(coalesce_empty(name)) for name in ("role", "text"))
    expected = F.array(_turn_struct(role, text))
    candidates = (_render_turn(role, text, escapes) for escapes in _ESCAPE_LEVELS)
    valid_candidates = (
        F.when(parse_turns(candidate) == expected, candidate)
        for candidate in candidates
    )
    rendered_text = F.coalesce(
        *valid_candidates, F.raise_error("a turn does not survive the round trip")
    )
    return turns_df.select("conv_id", "turn", rendered_text.alias("text"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped (``role``, ``text``) structs."""
    return F.transform(
        _parse_escaped(formatted),
        lambda turn: _turn_struct(unescape_text(turn.role), unescape_text(turn.text)),
    )


def extract_loss_text(segments: Column) -> Column:
    """Unescape the segments that contribute to the training loss and concatenate them without a separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape_text(segment["text"])), ""
    )


def unescape_text(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _render_turn(role: Column, text: Column, escapes: list[tuple[str, str]]) -> Column:
    role, text = (
        reduce(lambda acc, rule: F.regexp_replace(acc, *rule), escapes, part)
        for part in (role, text)
    )
    escaped_role = F.replace(role, F.lit("\n"), F.lit("&#10;")) if escapes else role
    return F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"), text, F.lit(TURN_END))


def _parse_escaped(formatted: Column) -> Column:
    bodies = F.regexp_extract_all(formatted, F.lit(_TURN_BODY_PATTERN), 1)
    role_text_pairs = F.transform(bodies, lambda body: F.split(body, "\n", 2))
    return F.transform(
        role_text_pairs, lambda pair: _turn_struct(F.get(pair, 0), F.get(pair, 1))
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
