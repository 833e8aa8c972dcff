"""Bounded samples for fitting a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_SPACE_SIZE = 1 << 62


def hash_sample(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest key hashes, regardless of partitioning.

    A sort and limit alone would make every task send ``sample_size`` rows to a single task. Hashes far too high
    to be selected are filtered out first, so the scan emits only about twice the sample size in total.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_HASH_SPACE_SIZE))
    fraction = min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_SPACE_SIZE))
        .distinct()
        .orderBy(key_hash)
        .limit(sample_size)
    )
