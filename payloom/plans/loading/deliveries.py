"""Append numbered deliveries to the store in order, each one atomically.

Whether a delivery is accepted depends on which earlier ones were. Validating them one at a time would scan
the Worker table once per delivery. Instead, a batch of deliveries is validated in a single pass: each is
assigned a bit, Spark aggregates all worker ids into a few bitmask patterns recording which deliveries insert
and reference them, and the outcomes are derived from these patterns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from payloom.operators.integrity import any_null
from payloom.operators.sizes import prefilter_lookup, materialize_for_stats
from payloom.operators.unions import union_by_name
from payloom.plans.loading.cleaning import extract_worker_ids, clean_records, has_key
from payloom.runtime.session import create_local_dataframe
from payloom.schema import BONUS, CHILD_TABLES, PAY_TABLES, TITLE, WORKER, Table
from payloom.sources.store import Draft, Snapshot, Store

JOURNAL_TABLE = "_Deliveries"

# A pass collects at most 2 ** (DELIVERIES_PER_PASS + 1) patterns, regardless of the record count.
DELIVERIES_PER_PASS = 16

_ADDED_COLUMNS = {
    WORKER: "workers_added",
    BONUS: "bonuses_added",
    TITLE: "titles_added",
}
_JOURNAL_SCHEMA = "delivery_no long, outcome string, workers_added long, bonuses_added long, titles_added long"


@dataclass(frozen=True)
class _IdPattern:
    """A group of worker ids with the same ``is_stored`` and ``hired_by``. Integer fields are delivery bitmasks."""

    is_stored: bool
    hired_by: int
    repeated_by: int
    referenced_by: int


def append_deliveries(store: Store, records: dict[Table, DataFrame]) -> DataFrame:
    """Append unprocessed deliveries to the store and return its full journal of outcomes.

    A delivery is ``malformed``, ``duplicate`` or ``orphan`` if any of its records is, otherwise ``loaded``.
    Rows and outcomes are committed together, so an interrupted run is safe to retry. Outcomes are final:
    resubmit a corrected delivery under a new number.
    """
    summaries = materialize_for_stats(
        _summarize_deliveries(_skip_processed_deliveries(store.snapshot(), records))
    )
    while True:
        with store.edit() as draft:
            draft.ensure_pay_tables()
            draft.ensure(JOURNAL_TABLE, _JOURNAL_SCHEMA)
            pending = summaries.join(
                draft.read(JOURNAL_TABLE), "delivery_no", "left_anti"
            )
            batch = pending.orderBy("delivery_no").take(DELIVERIES_PER_PASS)
            if batch:
                _append_valid_deliveries(
                    draft,
                    records,
                    batch,
                    _validate_deliveries(draft.worker, records, batch),
                )
        if len(batch) < DELIVERIES_PER_PASS:
            return draft.read(JOURNAL_TABLE)


def _skip_processed_deliveries(
    snapshot: Snapshot, records: dict[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Filter out deliveries numbered below the first unprocessed one, to avoid parsing them again."""
    if JOURNAL_TABLE not in snapshot:
        return records
    numbers = union_by_name(
        df.select("delivery_no") for df in records.values()
    ).distinct()
    (first,) = (
        numbers.join(snapshot.read(JOURNAL_TABLE), "delivery_no", "left_anti")
        .agg(F.min("delivery_no"))
        .first()
    )
    return {
        table: df.filter(F.col("delivery_no") >= F.lit(first))
        for table, df in records.items()
    }


def _summarize_deliveries(records: dict[Table, DataFrame]) -> DataFrame:
    """Count each delivery's keyed records per table and flag whether any of them is malformed."""
    flags = union_by_name(
        clean_records(
            records[table], table, "delivery_no", has_key(table).alias("has_key")
        ).select(
            "delivery_no",
            F.col("has_key").alias(count_col),
            (F.col("has_key") & any_null(table.columns)).alias("is_malformed"),
        )
        for table, count_col in _ADDED_COLUMNS.items()
    )
    return flags.groupBy("delivery_no").agg(
        F.bool_or("is_malformed").alias("is_malformed"),
        *(
            F.count_if(count_col).alias(count_col)
            for count_col in _ADDED_COLUMNS.values()
        ),
    )


def _validate_deliveries(
    worker: DataFrame, records: dict[Table, DataFrame], deliveries: list[Row]
) -> dict[int, str]:
    outcomes = {
        delivery.delivery_no: "malformed"
        for delivery in deliveries
        if delivery.is_malformed
    }
    numbers = [
        delivery.delivery_no for delivery in deliveries if not delivery.is_malformed
    ]
    patterns = _collect_id_patterns(worker, records, numbers) if numbers else []
    loaded_mask = 0
    for index, number in enumerate(numbers):
        outcomes[number] = _classify_delivery(1 << index, loaded_mask, patterns)
        if outcomes[number] == "loaded":
            loaded_mask |= 1 << index
    return outcomes


def _classify_delivery(
    delivery_bit: int, loaded_mask: int, patterns: list[_IdPattern]
) -> str:
    def is_known(pattern: _IdPattern) -> bool:
        return pattern.is_stored or bool(pattern.hired_by & loaded_mask)

    if any(
        p.repeated_by & delivery_bit or (p.hired_by & delivery_bit and is_known(p))
        for p in patterns
    ):
        return "duplicate"
    if any(
        p.referenced_by & ~p.hired_by & delivery_bit and not is_known(p)
        for p in patterns
    ):
        return "orphan"
    return "loaded"


def _collect_id_patterns(
    worker: DataFrame, records: dict[Table, DataFrame], numbers: list[int]
) -> list[_IdPattern]:
    delivery_bits = F.map_from_arrays(
        F.lit(numbers), F.lit([1 << index for index in range(len(numbers))])
    )

    def extract_tagged_ids(table: Table, mask_col: str) -> DataFrame:
        batch_rows = records[table].filter(F.col("delivery_no").isin(numbers))
        return extract_worker_ids(
            batch_rows,
            table,
            F.element_at(delivery_bits, F.col("delivery_no")).alias(mask_col),
        )

    repeated_by = F.when(F.count("*") > 1, F.col("hired_by")).alias("repeated_by")
    inserts = (
        extract_tagged_ids(WORKER, "hired_by")
        .groupBy("worker_id", "hired_by")
        .agg(repeated_by)
    )
    incoming = union_by_name(
        [
            inserts,
            *(extract_tagged_ids(table, "referenced_by") for table in CHILD_TABLES),
        ]
    )
    existing = prefilter_lookup(worker, incoming, ["worker_id"]).select(
        "worker_id", F.lit(True).alias("is_stored")
    )
    hired, repeated, referenced = (
        F.coalesce(F.bit_or(mask_col), F.lit(0)).alias(mask_col)
        for mask_col in ("hired_by", "repeated_by", "referenced_by")
    )
    is_stored = (F.count("is_stored") > 0).alias("is_stored")
    per_id = (
        union_by_name([existing, incoming])
        .groupBy("worker_id")
        .agg(is_stored, hired, repeated, referenced)
    )
    patterns = per_id.groupBy("is_stored", "hired_by").agg(repeated, referenced)
    return [_IdPattern(*row) for row in patterns.collect()]


def _append_valid_deliveries(
    draft: Draft,
    records: dict[Table, DataFrame],
    deliveries: list[Row],
    outcomes: dict[int, str],
) -> None:
    accepted = [number for number, outcome in outcomes.items() if outcome == "loaded"]
    journal_rows = []
    for delivery in deliveries:
        outcome = outcomes[delivery.delivery_no]
        added_counts = [
            delivery[name] if outcome == "loaded" else 0
            for name in _ADDED_COLUMNS.values()
        ]
        journal_rows.append((delivery.delivery_no, outcome, *added_counts))
    appends = {
        JOURNAL_TABLE: create_local_dataframe(
            draft.spark, journal_rows, _JOURNAL_SCHEMA
        ).coalesce(1)
    }
    if accepted:
        for table in PAY_TABLES:
            accepted_records = records[table].filter(
                F.col("delivery_no").isin(accepted) & has_key(table)
            )
            appends[table.name] = clean_records(accepted_records, table)
    for name, files in draft.stage_all(appends).items():
        draft.add(name, files)
