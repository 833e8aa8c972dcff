"""Sequence packing with an island-model genetic algorithm, using parallel tasks and elite migration.

Pieces are hash-partitioned into shards of bounded size, so each shard has a representative sample of lengths
and no source or document can cause skew. The search uses only row ids and lengths. Each shard has a ring of
islands that evolve independently within an epoch. Between epochs, each sends its best packing to the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.rows import unwrap_columns, wrap_columns
from payloom.llm.packing.genetic import Island
from payloom.operators.sizes import get_shuffle_partitions
from payloom.runtime.scratch import materialize_with_metrics
from payloom.runtime.tasks import Batches, Columns, map_batches

_ISLAND_KEYS = ["shard", "island"]
_ISLAND_STATE_SCHEMA = """
    shard long, island int, numbers array<long>, lengths array<int>, population array<array<int>>,
    sequences int, optimal boolean, sequence_ids array<long>, offsets array<long>
"""


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget settings. Any configuration gives a valid packing, no worse than best fit on each shard.

    Attributes:
        shard_pieces: Average number of pieces per shard. Each shard ends with one partially filled sequence.
        islands: Number of islands per shard.
        population: Number of packings retained per island.
        children: Number of offspring generated per island per epoch.
        epochs: Maximum number of epochs. The search stops early once every shard's packing is provably optimal.
    """

    shard_pieces: int = 8192
    islands: int = 4
    population: int = 6
    children: int = 40
    epochs: int = 3
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by ``length`` into as few sequences as the search finds, adding ``sequence_id`` and ``offset``.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. Every row, including
    duplicates, is placed and keeps its other columns. Existing columns with the output names are overwritten.
    Empty input yields an empty result. Raises ``ValueError`` if a length is null, below 1 or above capacity.
    """
    length = F.col("length")
    indexed_pieces, metrics = materialize_with_metrics(
        wrap_columns(pieces, "length", F.monotonically_increasing_id().alias("number")),
        short=F.count_if(length < capacity),
        unfit=F.count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics.unfit:
        raise ValueError(
            f"{metrics.unfit} pieces do not have a length from 1 to {capacity}"
        )
    num_shards = max(1, math.ceil(metrics.short / evolution.shard_pieces))
    islands = _evolve_islands(
        indexed_pieces.filter(length < capacity), num_shards, capacity, evolution
    )
    # The sequence id is the row id of its first piece, so a full-length piece uses its own row id.
    return unwrap_columns(
        indexed_pieces.join(_select_best_placements(islands), "number", "left"),
        sequence_id=F.coalesce("sequence_id", "number"),
        offset=F.coalesce("offset", F.lit(0)),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids``, ``length`` and ``documents``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        F.transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
    )


def _evolve_islands(
    pieces: DataFrame, num_shards: int, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    items = F.sort_array(
        F.collect_list(F.struct("number", F.col("length").cast("int").alias("length")))
    )
    pieces_by_shard = pieces.groupBy(
        F.pmod(F.xxhash64("number"), F.lit(num_shards)).alias("shard")
    )
    islands = pieces_by_shard.agg(items.alias("items")).select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
        F.col("items.number").alias("numbers"),
        F.col("items.length").alias("lengths"),
        F.array().cast("array<array<int>>").alias("population"),
    )
    # Islands are small but CPU-intensive, so Spark must not coalesce their partitions by size.
    num_partitions = min(num_shards * evolution.islands, get_shuffle_partitions(pieces))
    for epoch in range(evolution.epochs):
        repartitioned = (
            _migrate_elites(islands, evolution) if epoch else islands
        ).repartition(num_partitions, *_ISLAND_KEYS)
        evolved = map_batches(
            repartitioned,
            partial(_run_epoch, capacity, evolution, epoch),
            _ISLAND_STATE_SCHEMA,
        )
        islands, metrics = materialize_with_metrics(
            evolved, searching=F.count_if(~F.col("optimal"))
        )
        if not metrics.searching:
            break
    return islands


def _migrate_elites(islands: DataFrame, evolution: EvolutionConfig) -> DataFrame:
    next_island = ((F.col("island") + 1) % evolution.islands).alias("island")
    elites = islands.select(
        "shard", next_island, F.slice("population", 1, 1).alias("migrants")
    )
    population = F.concat("population", "migrants").alias("population")
    return islands.join(elites, _ISLAND_KEYS).select(
        *_ISLAND_KEYS, "numbers", "lengths", population
    )


def _run_epoch(
    capacity: int, evolution: EvolutionConfig, epoch: int, batches: Batches
) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        island_key = {key: row[key].as_py() for key in _ISLAND_KEYS}
        row_ids = row["numbers"].values.to_numpy()
        lengths = row["lengths"].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([evolution.seed, epoch, *island_key.values()]),
        )
        previous_population = [
            packing.values.to_numpy() for packing in row["population"].values
        ]
        initial_population = previous_population or island.found(evolution.population)
        population = island.evolve(
            initial_population, evolution.population, evolution.children
        )
        first_items, offsets = island.layout(population[0])
        state = island_key | {
            "numbers": row_ids,
            "lengths": lengths,
            "population": [packing.astype(np.int32) for packing in population],
            "sequences": island.cost(population[0])[0],
            "optimal": island.is_optimal(population[0]),
            "sequence_ids": row_ids[first_items],
            "offsets": offsets,
        }
        yield {name: [value] for name, value in state.items()}


def _select_best_placements(islands: DataFrame) -> DataFrame:
    best_packing = F.min_by(
        F.arrays_zip("numbers", "sequence_ids", "offsets"),
        F.struct("sequences", "island"),
    )
    placements = islands.groupBy("shard").agg(best_packing.alias("places"))
    return placements.select(F.inline("places")).toDF("number", "sequence_id", "offset")
