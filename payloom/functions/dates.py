"""Parse stored date strings. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.text import byte_at, ends_with_digit

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def matches_date_format(column: str) -> Column:
    """Check that the string matches ``DATE_FORMAT`` exactly, in ASCII digits. The date itself may be invalid."""
    return F.col(column).rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")


@cache
def valid_time(column: str) -> Column:
    """Parse a ``DATE_FORMAT`` string, returning null unless it is a valid timestamp in year 1 or later.

    Spark's cast validates the digits and the calendar date, but also accepts short, padded and zoned forms.
    Checking the length, the separators and both ends rejects these at a fraction of the cost of a regex.
    """
    text = F.col(column)
    matches_format = (
        (F.octet_length(text) == len(DATE_FORMAT))
        & (text >= "0001")
        & ends_with_digit(text)
    )
    for position, char in enumerate(DATE_FORMAT, start=1):
        if not char.isalpha():
            matches_format &= byte_at(text, position) == char.encode()
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))
