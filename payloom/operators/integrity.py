"""Set-based uniqueness, not-null and foreign key checks. Each check returns the violating rows or keys."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.bits import bit_mask, word_index
from payloom.operators.sizes import prefilter_lookup
from payloom.operators.unions import union_by_name

# Maps (table name, rule name) to the rows or keys that violate the rule.
Checks = dict[tuple[str, str], DataFrame]


def any_null(columns: list[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns), F.lit(False))


def find_incomplete_rows(df: DataFrame, required_cols: list[str]) -> DataFrame:
    """Return the rows with a null in any required column. Empty strings do not count as null."""
    return df.filter(any_null(required_cols))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``count``."""
    return df.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > 1))


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether a 64-bit integer key has duplicates. Up to 64 adjacent keys are shuffled as one bitmap row."""
    key_col = F.col(key)
    bitmap = df.groupBy(word_index(key_col)).agg(
        F.count(key_col).alias("keys"), F.bit_or(bit_mask(key_col)).alias("bits")
    )
    return bitmap.filter(F.col("keys") > F.bit_count("bits")).count() > 0


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> DataFrame:
    """Return the foreign keys with no parent row, with their ``count``. Pre-aggregating avoids a skewed join."""
    key_counts = (
        child.filter(F.col(foreign_key).isNotNull()).groupBy(foreign_key).count()
    )
    parent_keys = prefilter_lookup(
        parent.select(F.col(primary_key).alias(foreign_key)), child, [foreign_key]
    )
    return key_counts.join(parent_keys, foreign_key, "left_anti")


@dataclass(frozen=True)
class Violation:
    """A violated rule, with the number of violating rows or keys and one example as JSON."""

    table: str
    rule: str
    cases: int
    example: str

    def __str__(self) -> str:
        return f"{self.table}: {self.rule} ({self.cases} found, such as {self.example})"


class IntegrityError(Exception):
    """Raised when a load or change would violate the integrity constraints of the pay tables."""

    def __init__(self, violations: list[Violation]):
        super().__init__("; ".join(map(str, violations)))
        self.faults = violations


def summarize_checks(checks: Checks) -> DataFrame:
    """Return one row per check: ``table_name``, ``rule``, ``cases`` (violation count) and a JSON ``example``."""
    return union_by_name(
        invalid_rows.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("case")
        ).agg(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("cases"),
            F.min("case").alias("example"),
        )
        for (table, rule), invalid_rows in checks.items()
    )


def find_violations(checks: Checks) -> list[Violation]:
    """Run the checks as one query and return a ``Violation`` for each failed check."""
    return (
        [Violation(*row) for row in summarize_checks(checks).collect() if row.cases]
        if checks
        else []
    )


def enforce_checks(checks: Checks) -> None:
    """Raise an ``IntegrityError`` listing all failed checks, if there are any."""
    if violations := find_violations(checks):
        raise IntegrityError(violations)
