"""Group near-duplicate documents by the Hamming distance between their fingerprints.

Fingerprints are deduplicated first, so exact duplicates need only one search. Each distinct fingerprint is
indexed by its signature in every part and probes nearby signatures. Probes are joined to index entries in
tiles. Each task verifies its candidate pairs and contracts the edges to star graphs before emitting them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.common.components import (
    EDGE_SCHEMA,
    Edges,
    contract_edges,
    with_components,
)
from payloom.llm.common.ragged import concat_ranges, split_by_weight, start_offsets
from payloom.llm.common.rows import (
    DOCUMENT_KEYS,
    document_keys,
    unwrap_columns,
    wrap_columns,
)
from payloom.llm.common.summaries import summarize
from payloom.llm.common.tiles import build_cross_join_tiles
from payloom.llm.simhash.fingerprints import BITS, bit_matrix, fingerprint_documents
from payloom.llm.simhash.pigeonhole import (
    FingerprintPart,
    allocate_thresholds,
    hamming_ball_size,
    learn_parts,
)
from payloom.operators.skew import lookup_join
from payloom.runtime.scratch import materialize, materialize_with_metrics
from payloom.runtime.tasks import Batches, Columns, map_batches

_ROWS_PER_BATCH = 1 << 20


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the ``fingerprint`` of the full ``text``, and ``component_id`` for every row.

    Fingerprints match if at most ``max_distance`` bits differ; the search is exact. ``component_id`` is the
    minimum id in the row's connected component, and is null only if all its ids are null. Null and blank
    texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per ``simhash_groups`` component, choosing one with the minimum id.

    Texts are filtered with a semi join on their keys, and aggregated only if rows tie for a minimum id.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    min_id_groups = components.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).groupBy("component")
    canonical = min_id_groups.agg(
        F.min(F.struct(*DOCUMENT_KEYS)).alias("keeper"),
        (F.count("*") > 1).alias("is_tied"),
    )
    keys, metrics = materialize_with_metrics(
        canonical.select("keeper.*", "is_tied"), ties=F.count_if("is_tied")
    )
    keyed_documents = wrap_columns(documents, *document_keys())
    matched = lookup_join(
        keyed_documents,
        keys.select(DOCUMENT_KEYS),
        DOCUMENT_KEYS,
        "left_semi",
        like=components,
    )
    return unwrap_columns(
        matched.dropDuplicates(DOCUMENT_KEYS) if metrics.ties else matched
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    parts: list[FingerprintPart],
    max_distance: int,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges ``(a, b)`` between the given distinct fingerprints.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    schema = "part int, signature long, fingerprint long, is_probe boolean"
    signatures = map_batches(
        fingerprints.select("fingerprint"),
        partial(_generate_signature_batches, parts),
        schema,
    )
    bucketed = signatures.select(
        F.xxhash64("part", "signature").alias("bucket"),
        F.when(F.col("is_probe"), F.col("fingerprint")).alias("left"),
        F.when(~F.col("is_probe"), F.col("fingerprint")).alias("right"),
    )
    # Each fingerprint finds all its neighbours, so only the larger one in a pair needs to emit the edge.
    tiles = build_cross_join_tiles(materialize(bucketed), "bucket", tile_rows)
    candidate_tiles = tiles.filter(F.array_max("left") > F.array_min("right")).select(
        "left", "right"
    )
    return map_batches(
        candidate_tiles,
        lambda batches: contract_edges(_verify_candidates(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprints = materialize(fingerprint_documents(documents, shingle_words))
    summary = summarize(fingerprints, ["fingerprint"], first_id=F.min("doc_id"))
    parts = learn_parts(summary.table, summary.groups, max_distance)
    nodes = summary.table.select(F.col("fingerprint").alias("node"), "first_id")
    components = with_components(
        nodes, find_hamming_edges(summary.table, parts, max_distance)
    )
    return summary.with_table(components.withColumnRenamed("node", "fingerprint")).join(
        fingerprints
    )


def _generate_signature_batches(
    parts: list[FingerprintPart], batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        bits = bit_matrix(fingerprints)
        allocation = allocate_thresholds([part.costs(bits) for part in parts])
        for part_id, (part, thresholds) in enumerate(
            zip(parts, allocation.T, strict=True)
        ):
            yield from _generate_signatures(
                part_id, part, fingerprints, 0, is_probe=False
            )
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from _generate_signatures(
                    part_id,
                    part,
                    fingerprints[thresholds == threshold],
                    threshold,
                    is_probe=True,
                )


def _generate_signatures(
    part_id: int,
    part: FingerprintPart,
    fingerprints: np.ndarray,
    threshold: int,
    is_probe: bool,
) -> Iterator[Columns]:
    ball_size = hamming_ball_size(len(part.bits), threshold)
    for chunk in split_by_weight(
        np.full(len(fingerprints), ball_size), _ROWS_PER_BATCH
    ):
        signatures = part.signatures(fingerprints[chunk], threshold).ravel()
        yield {
            "part": np.full(len(signatures), part_id),
            "signature": signatures,
            "fingerprint": np.repeat(fingerprints[chunk], ball_size),
            "is_probe": np.full(len(signatures), is_probe),
        }


def _verify_candidates(tiles: Batches, max_distance: int) -> Iterator[Edges]:
    """Check the Hamming distance from each probe to the index entries in its tile, vectorised across tiles."""
    for batch in tiles:
        probes, entries = (
            batch[side].flatten().to_numpy() for side in ("left", "right")
        )
        probe_counts, entry_counts = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        offsets = np.repeat(start_offsets(entry_counts), probe_counts)
        counts = np.repeat(entry_counts, probe_counts)
        for chunk in split_by_weight(counts, _ROWS_PER_BATCH):
            a = np.repeat(probes[chunk], counts[chunk])
            b = entries[concat_ranges(offsets[chunk], counts[chunk])]
            is_match = (a > b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            yield a[is_match], b[is_match]
