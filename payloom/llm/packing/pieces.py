"""Document tokenization and chunking into pieces that fit the maximum sequence length."""

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payloom.llm.common.ragged import concat_ranges, split_by_weight, start_offsets
from payloom.llm.common.rows import coalesce_empty
from payloom.operators.sizes import repartition_small_input
from payloom.runtime.tasks import Batches, Columns, map_batches

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_DTYPE = np.dtype("<u4")

_TEXT_BYTES_PER_BATCH = 8 << 20
_ENCODED_BYTES_PER_BATCH = 64 << 10
_REMEMBERED_BYTES = 96 << 20

# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
_WHITESPACE_PROBE = " It's  one\ttext,\r\n\n with 12 34 kinds\vof\fspace . "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing only ``end_id``.
    Each row is treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = repartition_small_input(
        documents.select(F.col("doc_id").cast("long"), coalesce_empty("text"))
    )
    return map_batches(
        texts, partial(_tokenize_batches, definition, end_id, max_length), PIECE_SCHEMA
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array(_WHITESPACE_PROBE.split())
        self._ids = self._encode_each(self._words)
        self._by_word = (
            self._ids.flatten()
            == self._encode_each(pa.array([_WHITESPACE_PROBE])).flatten()
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), np.diff(ids.offsets)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.take(words.offsets))

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        # Build the hash table from the batch's words and probe it with the much larger cache.
        batch_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self._encode_each(words.take(cache_misses))])
        if ids.nbytes + self._words.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in split_by_weight(
            pc.binary_length(texts).to_numpy(), _ENCODED_BYTES_PER_BATCH
        ):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


def _tokenize_batches(
    definition: str, end_id: int, max_length: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for batch_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            ids, token_counts = _get_worker_encoder(definition).encode(
                batch["text"][batch_slice]
            )
            terminated_ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                TOKEN_DTYPE, copy=False
            )
            yield _split_into_pieces(
                batch["doc_id"][batch_slice],
                terminated_ids,
                token_counts + 1,
                max_length,
            )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> Columns:
    piece_counts = -(-token_counts // max_length)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (
        np.append(start_offsets(lengths), len(ids)) * TOKEN_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * max_length,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
