"""Semi and anti joins of a large table against a key set too large to broadcast, without a full shuffle.

The keys are broadcast as a bit array of at most ``MAX_WORDS`` words. Sufficiently dense integer keys use an
exact bitmap, which filters every row without a shuffle. Other keys use a Bloom filter, and only the rows that
pass it are shuffled for an exact join. Both strategies give the same result.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.bits import bit_mask, word_index
from payloom.operators.sizes import (
    hint_hash_join_if_fits,
    fits_in_one_task,
    will_be_broadcast,
)
from payloom.operators.skew import HotKeyStats, find_hot_keys, lookup_join, salted_join
from payloom.runtime.scratch import materialize

# Caps the broadcast size. An overfull Bloom filter only sends more false positives to the exact join.
MAX_WORDS = 1 << 20
# Three bits per key and eight keys per word give a Bloom filter false positive rate of about 5%.
BITS_PER_KEY = 3
KEYS_PER_WORD = 8

_WORD, _BITS = "_filter_word", "_filter_bits"


@dataclass(frozen=True)
class KeySet:
    """A set of distinct keys. Column names and types must match those of the table being filtered."""

    keys: DataFrame

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return lookup_join(df, self.keys, self.keys.columns, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including those with a null in any key column."""
        return lookup_join(df, self.keys, self.keys.columns, "left_anti")


def build_key_set(keys: DataFrame, table: DataFrame) -> KeySet:
    """Build a key set to filter ``table`` or a subset, as a bitmap or Bloom filter if that avoids a large shuffle."""
    if (
        fits_in_one_task(table)
        or will_be_broadcast(keys)
        or table.select(keys.columns).dtypes != keys.dtypes
    ):
        return KeySet(keys)
    if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
        key_col = F.col(*keys.columns)
        bitmap = _Sieve.of(keys, word_index(key_col), bit_mask(key_col))
        if bitmap.words.count() <= MAX_WORDS:
            return _Bitmap(keys, bitmap)
    num_words = min(MAX_WORDS, keys.count() // KEYS_PER_WORD + 1)
    key_hash = F.xxhash64(*keys.columns)
    word_idx = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    masks = (bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY))
    bloom_filter = _Sieve.of(
        keys, word_idx, reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    )
    return _BloomFilter(keys, bloom_filter, find_hot_keys(table, keys.columns))


@dataclass(frozen=True)
class _Sieve:
    """A bit array (``words``) with the expressions mapping a key to its word index (``word``) and mask (``bits``)."""

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def of(cls, keys: DataFrame, word_idx: Column, mask: Column) -> "_Sieve":
        return cls(
            materialize(
                keys.groupBy(word_idx.alias(_WORD)).agg(F.bit_or(mask).alias(_BITS))
            ),
            word_idx,
            mask,
        )

    def sift(self, df: DataFrame, passing: bool) -> DataFrame:
        """Return the rows whose key bits are all set, or the remaining rows if ``passing`` is false."""
        joined = df.join(F.broadcast(self.words), self.word == F.col(_WORD), "left")
        all_bits_set = F.coalesce(
            F.col(_BITS).bitwiseAND(self.bits) == self.bits, F.lit(False)
        )
        return joined.filter(all_bits_set if passing else ~all_bits_set).drop(
            _WORD, _BITS
        )


@dataclass(frozen=True)
class _Bitmap(KeySet):
    sieve: _Sieve

    def listed(self, df: DataFrame) -> DataFrame:
        return self.sieve.sift(df, passing=True)

    def unlisted(self, df: DataFrame) -> DataFrame:
        return self.sieve.sift(df, passing=False)


@dataclass(frozen=True)
class _BloomFilter(KeySet):
    sieve: _Sieve
    hot: HotKeyStats

    def listed(self, df: DataFrame) -> DataFrame:
        return self._join_passing(df, "left_semi")

    def unlisted(self, df: DataFrame) -> DataFrame:
        return self.sieve.sift(df, passing=False).unionByName(
            self._join_passing(df, "left_anti")
        )

    def _join_passing(self, df: DataFrame, how: str) -> DataFrame:
        return salted_join(
            self.sieve.sift(df, passing=True),
            hint_hash_join_if_fits(self.keys),
            self.hot,
            how,
        )
