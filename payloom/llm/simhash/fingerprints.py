"""64-bit SimHash fingerprints of texts (Charikar, 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payloom.llm.common.rows import DOCUMENT_KEYS, document_keys, coalesce_empty
from payloom.operators.sizes import repartition_small_input
from payloom.runtime.tasks import Batches, Columns, map_batches

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``doc_id``, keys and text ``fingerprint`` (a signed 64-bit integer)."""
    texts = documents.select(
        F.col("doc_id").cast("long"), *document_keys(), coalesce_empty("text")
    )
    schema = "doc_id long, id_hash long, text_hash long, fingerprint long"
    return map_batches(
        repartition_small_input(texts),
        partial(_fingerprint_batches, shingle_words),
        schema,
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text from the XXH64 hashes of its shingles.

    A bit is set if it is set in more than half of the hashes, counting duplicates. Lower-casing and
    whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = [
            compute_fingerprint(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.binary())
        ]
        yield {name: batch[name] for name in ("doc_id", *DOCUMENT_KEYS)} | {
            "fingerprint": fingerprints
        }
