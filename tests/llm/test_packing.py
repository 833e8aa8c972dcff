import json
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from payloom.llm import queries
from payloom.llm.packing import pieces
from payloom.llm.packing.genetic import Island, bin_count_lower_bound
from payloom.llm.packing.islands import EvolutionConfig, assemble_sequences, pack_pieces
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_input_rows


def get_tokenizer_path(name=queries.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows, chunk_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    for row, encoding in zip(rows, encodings, strict=True):
        ids = np.array([*encoding.ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield row[0], chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(num_bins):
    """Generate lengths that exactly fill ``num_bins`` bins of size 1000, three per bin. Best fit packs these poorly."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 255, num_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_sample_tokens_match_reference_and_packing_is_near_optimal(spark, sample_dir):
    packed_rows = queries.packed_documents(spark, sample_dir).collect()
    expected = reference_chunks(read_input_rows(sample_dir, "documents"), 4096)
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    assert (
        validate_and_count_sequences(packed_rows, 4096)
        <= math.ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_packing_round_trips_edge_case_and_long_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a " * 63),
        (2, "a " * 64),
        (3, generate_text(random.Random(0), 30_000)),
    ]
    pieces_df = pieces.tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "length"),
        get_tokenizer_path(),
        1,
        64,
    )
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            chunk.piece * 64,
            chunk.length,
            row.ids[4 * chunk.offset :][: 4 * chunk.length],
        )
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for chunk in row.documents
    ]
    assert to_multiset(unpacked) == to_multiset(reference_chunks(rows, 64))


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_word_cache_does_not_change_token_ids(name, memory, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", memory)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(2)
    encoder = pieces.Encoder(json.dumps(json.loads(tokenizer.to_str())))
    symbols = [*"abΣİe1.'s \n\t\v\x1c\x85\xa0́ 😀\x00", "<|endoftext|>"]
    for _ in range(3):
        texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(300)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]
        ] == expected


def test_crossover_preserves_injected_bins_and_assigns_each_item_once():
    lengths = generate_triplet_lengths(30)
    island = Island(lengths, 1000, np.random.default_rng(0))
    (recipient,), optimal_donor = island.found(1), np.tile(np.arange(30), 3)
    bin_loads = np.bincount(island.cross(recipient, optimal_donor), lengths)
    assert (
        bin_loads.sum() == lengths.sum()
        and bin_loads.min() > 0
        and bin_loads.max() == 1000
    )
    assert (bin_loads == 1000).sum() > (np.bincount(recipient, lengths) == 1000).sum()


def test_lower_bound_never_exceeds_optimal_bin_count():
    def find_min_bin_count(lengths, bins=()):
        if not lengths:
            return len(bins)
        first, *rest = lengths
        placements = [
            (*bins[:i], load + first, *bins[i + 1 :])
            for i, load in enumerate(bins)
            if load + first <= 11
        ]
        return min(
            find_min_bin_count(rest, placement)
            for placement in [*placements, (*bins, first)]
        )

    cases = np.random.default_rng(3).integers(1, 12, (200, 7))
    gaps = [
        find_min_bin_count(lengths.tolist()) - bin_count_lower_bound(lengths, 11)
        for lengths in cases
    ]
    assert min(gaps) == 0 and sum(gaps) < 10


def test_genetic_packing_outperforms_best_fit_on_triplet_lengths(spark):
    df = create_local_dataframe(
        spark, zip(generate_triplet_lengths(40).tolist()), "length long"
    )
    best_fit_count, genetic_count = (
        validate_and_count_sequences(pack_pieces(df, 1000, config).collect(), 1000)
        for config in (
            EvolutionConfig(islands=1, population=1, children=0, epochs=1),
            EvolutionConfig(),
        )
    )
    assert 40 <= genetic_count <= best_fit_count - 3


def test_preserves_duplicate_rows_and_input_columns_across_shards(spark):
    df = with_conflicting_columns(
        spark.range(400).selectExpr("5 AS length"), "number", "shard", "offset"
    )
    packed_rows = pack_pieces(df, 20, EvolutionConfig(shard_pieces=50)).collect()
    assert (
        len(packed_rows) == 400
        and 100 <= validate_and_count_sequences(packed_rows, 20) <= 108
    )
    assert {(row.number, row.shard, row["a.b c"]) for row in packed_rows} == {
        ("mine",) * 3
    }


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_local_dataframe(spark, [(5,), (length,)], "length long"), 20)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(queries.document_pieces(documents(spark, [])), 4096).collect() == []
    )
