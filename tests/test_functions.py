import csv
import re
from contextlib import suppress
from datetime import date, datetime
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F
from payloom.functions.dates import valid_time, week_start
from payloom.functions.money import rounded_mean, rounded_ratio
from payloom.functions.text import matches_wildcard, strict_integer, trimmed
from payloom.runtime.session import create_local_dataframe
from tests.awkward_data import BAD_INTEGERS, INVALID_DATES, VALID_DATES


def evaluate(spark, function, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


def generate_mutations(text, alphabet):
    """Yield every variant of `text` with one or two characters replaced by entries from `alphabet`."""
    for indices in combinations_with_replacement(range(len(text)), 2):
        for replacements in product(alphabet, repeat=2):
            replacement_by_index = dict(zip(indices, replacements, strict=True))
            yield "".join(
                replacement_by_index.get(index, char) for index, char in enumerate(text)
            )


def test_trimming_removes_only_outer_spaces_and_quotes(spark):
    expected = {
        ' "a b" ': "a b",
        '\t"a"': '\t"a',
        '""': "",
        'é"😀 ': 'é"😀',
        None: None,
    }
    assert evaluate(spark, trimmed, expected) == expected


def test_strict_integer_accepts_only_signed_ascii_digits_within_64_bits(spark):
    valid_cases = {
        "+12": 12,
        ' "007" ': 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    expected = valid_cases | dict.fromkeys([*BAD_INTEGERS, "", None])
    assert evaluate(spark, strict_integer, expected) == expected


def test_strict_integer_matches_reference_regex_on_short_strings(spark, either_plan):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product('07+-. "\t\x7feL', repeat=length)
    ]
    matches = {text: re.fullmatch(r'[ "]*([+-]?[0-9]+)[ "]*', text) for text in texts}
    expected = {text: match and int(match[1]) for text, match in matches.items()}
    assert evaluate(spark, strict_integer, texts) == expected


def test_valid_time_matches_reference_parser_on_mutated_timestamps(spark):
    def parse_timestamp(text):
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
            with suppress(ValueError):
                return datetime(*map(int, re.findall(r"\d+", text)))

    texts = set(generate_mutations("2024-02-29 10:20:30", [*"03-+:. \t\x7fTZé", ""]))
    assert evaluate(spark, valid_time, texts) == {
        text: parse_timestamp(text) for text in texts
    }


def test_valid_time_requires_exact_format_and_valid_calendar_date(spark, either_plan):
    expected = {
        text: datetime.fromisoformat(text) for text in VALID_DATES
    } | dict.fromkeys(INVALID_DATES)
    assert evaluate(spark, valid_time, expected) == expected


def test_weeks_start_on_monday(spark):
    expected = {
        "2025-01-05 23:59:59": date(2024, 12, 30),
        "2025-01-06 00:00:00": date(2025, 1, 6),
    }
    assert (
        evaluate(spark, lambda column: week_start(valid_time(column)), expected)
        == expected
    )


def test_ratios_round_once_with_ties_away_from_zero(spark):
    below_midpoint_case = (5 * 10**12 - 1, 10**15, 0.0)
    cases = [
        (29, 200, 0.15),
        (-29, 200, -0.15),
        (2, 3, 0.67),
        (0, 5, 0.0),
        (1, 0, None),
        below_midpoint_case,
    ]
    df = create_local_dataframe(spark, cases, "total long, count long, expected double")
    ratios = df.select(rounded_ratio(F.col("total"), F.col("count"))).collect()
    assert [ratio for (ratio,) in ratios] == [expected for *_, expected in cases]


def test_rounded_mean_avoids_64_bit_sum_overflow(spark):
    assert (
        create_local_dataframe(spark, [(2**62,)] * 4, "pay long")
        .agg(rounded_mean("pay"))
        .first()[0]
        == 2.0**62
    )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("__A%", {"xya": True, "😀\nA\n": True, "xyá": False, "xa": False}),
        ("é.\\%", {"é.\\z": True, "É.\\z": False, "éx\\z": False}),
        ("k😀", {"K😀": True, "\N{KELVIN SIGN}😀": False, "k😀\n": False}),
    ],
)
def test_wildcards_ignore_only_ascii_case(spark, pattern, expected):
    assert (
        evaluate(spark, lambda column: matches_wildcard(column, pattern), expected)
        == expected
    )
