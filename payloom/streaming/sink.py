"""Write a stream to a store, committing one version per micro-batch."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payloom.operators.sizes import get_shuffle_partitions
from payloom.runtime.filesystem import FileSystem
from payloom.runtime.scratch import scratch_scope
from payloom.sources.patches import merge_patches
from payloom.sources.store import Draft, FileSet, Store, StoreError

# Each batch adds a folder to every table it appends to. Small folders are compacted at this interval.
BATCHES_PER_MERGE = 32
SMALL_FOLDER_BYTES = 128 << 20
# Patches are compacted into the base table once they reach this fraction of its size.
FOLD_FROM_SHARE = 0.25

SMALL_STATE_PARTITIONS = 8


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start applying micro-batches to the store every ``interval`` or, if unset, until available input is consumed.

    Each batch id is committed together with its changes, which makes writes idempotent. Spark replays a batch
    if it stopped before checkpointing it, and the id shows whether that batch has already been applied.
    """
    checkpoint = f"{store.location}/streams/{name}"
    if name in store.snapshot().progress and not FileSystem(
        store.spark, checkpoint
    ).exists(checkpoint):
        raise StoreError(
            f"{checkpoint} is gone, so it is unknown which input the store has seen"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.edit() as draft:
            if batch_id > draft.progress.get(name, -1):
                draft.progress[name] = batch_id
                apply_batch(draft, batch_df)
                if (batch_id + 1) % BATCHES_PER_MERGE == 0:
                    _compact_small_folders(draft)
            else:
                # Spark only updates its aggregation state if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


def small_state_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that cap the partitions of a small state, since Spark checkpoints each one every batch."""
    return {
        "spark.sql.shuffle.partitions": str(
            min(SMALL_STATE_PARTITIONS, get_shuffle_partitions(df))
        )
    }


def _compact_small_folders(draft: Draft) -> None:
    """Compact each table's recent small folders into one, so folder count grows with data volume, not time.

    Rows are sorted by the first column (the id) to enable data skipping for selective lookups.
    """
    filesystem = FileSystem(draft.spark, draft.location)
    for name, files in list(draft.tables.items()):
        recent_paths = [
            path
            for path in files.paths[-2 * BATCHES_PER_MERGE :]
            if path.startswith(draft.location)
        ]
        small_paths = [
            path for path in recent_paths if filesystem.size(path) < SMALL_FOLDER_BYTES
        ]
        if files.patches:
            draft.put(name, _compact_patches(draft, files))
        elif len(small_paths) > 1:
            retained_paths = [path for path in files.paths if path not in small_paths]
            df = files.with_paths(small_paths).read()
            draft.put(
                name, files.with_paths(retained_paths) + draft.stage(df.orderBy(df[0]))
            )


def _compact_patches(draft: Draft, files: FileSet) -> FileSet:
    """Merge the patches into one, or into the base table if they are large enough to justify rewriting it."""
    table_bytes, patch_bytes = (
        sum(FileSystem(draft.spark, path).size(path) for path in paths)
        for paths in (files.paths, files.patches)
    )
    if patch_bytes >= FOLD_FROM_SHARE * table_bytes:
        return draft.stage(files.read()).with_schema(files.schema)
    return replace(
        files, patches=draft.stage(merge_patches(files.read(), files.patches)).paths
    )
