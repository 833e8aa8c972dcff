"""Entry points for loading a data folder's deliveries and verifying a backup.

Loads write to a new store unless ``store_dir`` is given. Reruns against the same store are incremental:
they add only records delivered since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from payloom.plans.loading.deliveries import append_deliveries
from payloom.plans.loading.quarantine import (
    load_all_records,
    load_records,
    filter_unprocessed_records,
)
from payloom.runtime.scratch import new_scratch_path
from payloom.schema import BONUS, TITLE, WORKER, Table
from payloom.sources.data_folder import (
    open_store,
    open_tables,
    read_deliveries,
    read_input,
    writable_copy,
)
from payloom.sources.store import Store


def append_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append deliveries in order, each one atomically, and return their outcomes.

    This is the strict load mode: one invalid record rejects its whole delivery. The ``outcome`` is the
    first match among malformed (a missing field or invalid integer), duplicate (a worker id that repeats or
    already exists), orphan (a bonus or title for an unknown worker) and loaded. Only loaded deliveries count
    as existing data when later ones are validated.

    Columns: delivery_no, outcome, workers_added, bonuses_added, titles_added.
    """
    return append_deliveries(
        writable_copy(spark, data_dir, store_dir), read_deliveries(spark, data_dir)
    )


def load_workers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a Worker table from incoming records, quarantining malformed records and duplicates.

    The table starts empty in a new store. The earliest valid record for each id is loaded and the others
    are marked duplicate. Rejected records go to WorkerQuarantine with their raw values. Records without an
    id are skipped and omitted from the result.

    Columns: record_id, status, worker_id, first_name, last_name, salary, joining_date, department.
    """
    return _load_table(open_store(spark, store_dir), data_dir, WORKER)


def load_bonuses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load delivered bonuses, setting malformed ones and those of unknown workers aside.

    The ``status`` is loaded, malformed or orphan, and refused records go to BonusQuarantine as they came.
    Equal payments are all kept, since Bonus has no key. Records without an id are skipped, and not listed.

    Columns: record_id, status, worker_ref_id, bonus_amount, bonus_date.
    """
    return _load_table(
        writable_copy(spark, data_dir, store_dir, tables=(WORKER,)), data_dir, BONUS
    )


def load_titles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load delivered titles, setting malformed ones and those of unknown workers aside.

    The ``status`` is loaded, malformed or orphan, and refused records go to TitleQuarantine as they came. A
    worker may get any number of titles, even empty ones. Records without an id are skipped, and not listed.

    Columns: record_id, status, worker_ref_id, worker_title, affected_from.
    """
    return _load_table(
        writable_copy(spark, data_dir, store_dir, tables=(WORKER,)), data_dir, TITLE
    )


def lenient_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all valid worker, bonus and title records in one step, and quarantine the rest.

    Unlike ``append_load``, this rejects only the invalid record rather than its whole delivery. Bonuses and
    titles may reference workers loaded in the same run, and orphans quarantined by an earlier run are
    released once their worker exists.

    Columns: table_name, status, records.
    """
    with writable_copy(spark, data_dir, store_dir).edit() as draft:
        return load_all_records(draft, read_deliveries(spark, data_dir))


def _load_table(store: Store, data_dir: str, table: Table) -> DataFrame:
    with store.edit() as draft:
        records = filter_unprocessed_records(
            draft, table, read_input(store.spark, data_dir, table.raw_name)
        )
        return load_records(draft, table, records).report()
