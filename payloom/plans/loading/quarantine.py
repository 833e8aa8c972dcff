"""Loads with record-level validation: valid records go to their table, invalid ones to a quarantine table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from payloom.functions.text import strict_integer
from payloom.operators.integrity import any_null
from payloom.operators.sizes import prefilter_lookup, materialize_for_stats
from payloom.operators.skew import lookup_join
from payloom.operators.unions import union_by_name
from payloom.plans.changes.mutations import delete_by_keys
from payloom.plans.loading.cleaning import (
    clean_records,
    has_key,
    get_well_formed_records,
)
from payloom.runtime.session import run_concurrently
from payloom.schema import ARRIVAL_COLUMNS, CHILD_TABLES, WORKER, Table
from payloom.sources.store import Draft

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's records, split by outcome. Each DataFrame has ``record_id``, ``delivery_no`` and ``status``."""

    table: Table
    loaded: DataFrame
    refused: DataFrame
    skipped: DataFrame
    loaded_rows: int

    def report(self) -> DataFrame:
        """Return each keyed record's ``record_id``, ``status`` and cleaned values (all null if malformed)."""
        return self.loaded.unionByName(self.refused).select(
            "record_id", "status", *self.table.columns
        )


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}Quarantine"


def load_records(draft: Draft, table: Table, records: DataFrame) -> LoadResult:
    """Append valid records to a pay table, and those that violate its constraints to ``<table>Quarantine``.

    Records without a key are skipped. A rejected record is ``malformed``, a ``duplicate`` of an existing worker
    or earlier record, or an ``orphan`` whose worker does not exist. The quarantine table preserves the original
    field values as ``raw_<column>``. Both tables are populated by a single write.
    """
    draft.ensure_pay_tables()
    status = F.col("status")
    observation = Observation()
    is_loaded = status == "loaded"
    is_skipped = status == "skipped"
    validated = _with_status(records, table, draft.worker).select(
        *ARRIVAL_COLUMNS,
        *(F.when(~is_loaded, F.col(name)).alias(name) for name in _raw_columns(table)),
        "status",
        *(
            F.when(status != "malformed", F.col(name)).alias(name)
            for name in table.columns
        ),
    )
    observed = validated.observe(observation, F.count_if(is_loaded).alias("rows"))
    splits = draft.stage_split(
        observed, loaded=is_loaded, skipped=is_skipped, refused=F.lit(True)
    )

    draft.add(table.name, splits["loaded"])
    quarantined = splits["refused"].select(
        *ARRIVAL_COLUMNS, *_raw_columns(table), "status"
    )
    draft.add(quarantine_table_name(table), quarantined)
    draft.add(
        _journal_table_name(table),
        (splits["loaded"] + splits["refused"]).select("record_id"),
    )
    split_dfs = {name: files.read() for name, files in splits.items()}
    result = LoadResult(table, **split_dfs, loaded_rows=observation.get["rows"])
    logger.info("Loaded %d rows into %s", result.loaded_rows, table.name)
    return result


def load_all_records(draft: Draft, records: dict[Table, DataFrame]) -> DataFrame:
    """Load the new records of all three tables, and count them by ``table_name`` and ``status``.

    Workers are loaded first, so bonuses and titles can reference workers from the same run. Orphans from
    earlier runs whose worker now exists are loaded too, and counted as ``released``.
    """

    def load_table(table: Table) -> DataFrame:
        may_have_orphans = (
            table in CHILD_TABLES and quarantine_table_name(table) in draft
        )
        released = [release_orphans(draft, table)] if may_have_orphans else []
        result = load_records(
            draft, table, filter_unprocessed_records(draft, table, records[table])
        )
        outcomes = union_by_name(
            [*released, result.loaded, result.refused, result.skipped]
        )
        return outcomes.select(F.lit(table.name).alias("table_name"), "status")

    outcomes = union_by_name(
        [load_table(WORKER), *run_concurrently(draft.spark, load_table, CHILD_TABLES)]
    )
    return outcomes.groupBy("table_name", "status").agg(F.count("*").alias("records"))


def release_orphans(draft: Draft, table: Table) -> DataFrame:
    """Move quarantined orphans whose worker now exists into their target table, and return them."""
    orphans = draft.read(quarantine_table_name(table)).filter(
        F.col("status") == "orphan"
    )
    cleaned = clean_records(
        orphans.withColumnsRenamed(_raw_columns(table)), table, "record_id"
    )
    existing_ids = draft.worker.select(F.col(WORKER.key).alias(table.key))
    released = draft.stage(lookup_join(cleaned, existing_ids, [table.key], "left_semi"))
    if delete_by_keys(
        draft, quarantine_table_name(table), released.select("record_id").read()
    ):
        draft.add(table.name, released)
    return released.read().withColumn("status", F.lit("released"))


def filter_unprocessed_records(
    draft: Draft, table: Table, records: DataFrame
) -> DataFrame:
    """Return the records that have not already been loaded or quarantined in this store."""
    if _journal_table_name(table) not in draft:
        return records
    return records.join(
        draft.read(_journal_table_name(table)), "record_id", "left_anti"
    )


def _journal_table_name(table: Table) -> str:
    """Return the name of the processed-id journal, which reuses the loads' files and so needs no extra write."""
    return f"_{table.name}Records"


def _raw_columns(table: Table) -> dict[str, str]:
    return {f"raw_{name}": name for name in table.columns}


def _with_status(records: DataFrame, table: Table, worker: DataFrame) -> DataFrame:
    raw_fields = (
        F.col(name).alias(raw_name) for raw_name, name in _raw_columns(table).items()
    )
    cleaned = clean_records(
        records, table, *ARRIVAL_COLUMNS, *raw_fields, has_key(table).alias("has_key")
    )
    status = F.when(~F.col("has_key"), "skipped").when(
        any_null(table.columns), "malformed"
    )
    if table is WORKER:
        id_lookup = _find_duplicate_ids(
            get_well_formed_records(records, table, "record_id"), worker
        )
        status = status.when(
            F.col("is_stored") | (F.col("record_id") > F.col("first_record")),
            "duplicate",
        )
    else:
        id_lookup = worker.select(
            F.col("worker_id").alias(table.key), F.lit(True).alias("is_stored")
        )
        status = status.when(F.col("is_stored").isNull(), "orphan")
    join_keys = records.select(strict_integer(table.key).alias(table.key))
    flagged = lookup_join(cleaned, id_lookup, [table.key], "left", like=join_keys)
    return flagged.withColumn("status", status.otherwise("loaded"))


def _find_duplicate_ids(incoming: DataFrame, worker: DataFrame) -> DataFrame:
    """Return ids that occur more than once. There are usually few, so joining them avoids shuffling the records."""
    existing = prefilter_lookup(worker, incoming, ["worker_id"])
    occurrences = union_by_name(
        [existing.select("worker_id"), incoming.select("worker_id", "record_id")]
    )
    per_id = occurrences.groupBy("worker_id").agg(
        F.count("*").alias("claims"),
        F.bool_or(F.col("record_id").isNull()).alias("is_stored"),
        F.min("record_id").alias("first_record"),
    )
    return materialize_for_stats(per_id.filter("claims > 1").drop("claims"))
