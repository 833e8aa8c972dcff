"""Column expressions for cleaning, parsing and matching strings."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PADDING = ' "'
_WILDCARDS = {"%": ".*", "_": "."}


def byte_at(text: Column, position: int) -> Column:
    """Return the byte at a 1-based position (-1 is the last). Avoids the UTF-8 decoding of a string ``substr``."""
    return text.cast("binary").substr(position, 1)


def ends_with_digit(text: Column) -> Column:
    return byte_at(text, -1).between(b"0", b"9")


@cache
def trimmed(column: str) -> Column:
    """Trim leading and trailing spaces and double quotes. Tabs and interior characters are preserved."""
    text = F.col(column)
    # Trimming a set of characters takes three times as long as trimming spaces, and few values need it.
    return F.when(text.contains('"'), F.btrim(text, F.lit(_PADDING))).otherwise(
        F.trim(text)
    )


@cache
def strict_integer(column: str) -> Column:
    """Parse the trimmed string as a 64-bit integer (an optional sign and ASCII digits), or return null.

    Spark's cast follows the same rule, except that it ignores leading and trailing tabs and other control
    characters. Values whose first and last characters are clean can therefore skip the regex.
    """
    text = F.col(column)
    is_unpadded = (text >= "+") & (text < ":") & ends_with_digit(text)
    is_padded_integer = text.rlike(rf"\A[{_PADDING}]*[+-]?[0-9]+[{_PADDING}]*\z")
    return (
        F.when(is_unpadded, text)
        .when(is_padded_integer, trimmed(column))
        .try_cast("long")
    )


def remove_prefix(text: Column, prefix: str) -> Column:
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )


def text_length(df: DataFrame) -> Column:
    """Return the total length of each row's string columns, in code points."""
    string_columns = (
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if dtype == "string"
    )
    return F.length(F.concat_ws("", *string_columns))


def full_name() -> Column:
    """Concatenate the first and last name, exactly as stored, with a single space."""
    return F.concat("first_name", F.lit(" "), "last_name")


def matches_wildcard(text: Column | str, pattern: str) -> Column:
    """Match the whole string against a LIKE pattern, where ``%`` matches any sequence and ``_`` one code point.

    Unlike Spark's ``ilike``, only ASCII letters are case-insensitive and there is no escape character.
    """
    regex = "".join(_WILDCARDS.get(char, rf"\x{{{ord(char):x}}}") for char in pattern)
    return F.rlike(text, F.lit(rf"(?is)\A{regex}\z"))
