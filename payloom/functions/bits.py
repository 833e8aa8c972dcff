"""Bitmap helpers for integer sets, with 64 consecutive integers per word."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word that contains the value's bit."""
    return F.shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
