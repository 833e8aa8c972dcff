"""Source mixing to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling *rate* is the expected number of copies per document needed to reach its target weight.
Each document's copy count is drawn from a Poisson distribution with that mean, by inverse transform sampling
on a hash of the document. The result is therefore independent of partitioning and task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payloom.llm.common.rows import coalesce_empty, unwrap_columns, wrap_columns
from payloom.llm.common.summaries import summarize
from payloom.operators.sizes import get_shuffle_partitions
from payloom.runtime.scratch import materialize_with_metrics

_HASH_BITS = 53
# Counts beyond this many standard deviations from the mean have a probability below the hash resolution.
_POISSON_TAIL_STDDEVS = 10
# Maximum copies of a document per block, the unit of work distributed across tasks.
_COPIES_PER_BLOCK = 256


def mix_sources(
    documents: DataFrame,
    weights: DataFrame | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` has its target share of the characters.

    Args:
        weights: Target weights as rows of ``source`` and ``weight``, on any scale. Sources that are missing
            or have no positive weight are excluded. Weights for sources without documents are ignored.
        temperature: If ``weights`` is omitted, each source is weighted by ``size ** (1 / temperature)``, which
            upweights small sources and downweights large ones.
        epochs: Expected output size as a multiple of the corpus size.

    Returns the input columns plus ``target_share``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``,
    overwriting any columns with those names. Rows are globally shuffled by sorting on that key in ascending
    order. Null is treated as its own source. Null or empty text counts as one character. Rows with the same
    ``doc_id`` and ``text`` get the same copy count and are replicated separately. Empty input yields no rows.
    """
    if temperature <= 0 or epochs <= 0:
        raise ValueError("temperature and epochs must be positive")
    wrapped = wrap_columns(
        documents,
        _source_key(),
        F.greatest(F.length(coalesce_empty("text")), F.lit(1)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    source_sizes = summarize(wrapped, ["source"], size=F.sum("size"))
    cdfs, metrics = materialize_with_metrics(
        _compute_poisson_cdfs(
            _compute_sampling_rates(source_sizes.table, weights, temperature, epochs)
        ),
        top_rate=F.max("rate"),
    )
    with_cdfs = source_sizes.with_table(cdfs).join(wrapped.drop("size"))
    cdf_index = F.size(
        F.filter(
            "cumulative",
            lambda probability: probability <= _hash_to_uniform(F.col("draw")),
        )
    )
    with_copy_counts = with_cdfs.withColumn("copies", F.col("fewest") + cdf_index)
    copies = _replicate_documents(
        with_copy_counts, spread=(metrics.top_rate or 0) > _COPIES_PER_BLOCK
    )
    shuffled = _sort_by_key(
        copies.withColumn("shuffle_key", _hash_to_uniform(F.xxhash64("draw", "copy")))
    )
    output_columns = ("target_share", "rate", "copy", "shuffle_key")
    return unwrap_columns(shuffled, **{name: F.col(name) for name in output_columns})


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source")


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - _HASH_BITS) / float(2**_HASH_BITS)


def _compute_sampling_rates(
    source_sizes: DataFrame,
    weights: DataFrame | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    if weights is None:
        weighted_sources = source_sizes.withColumn(
            "weight", F.pow("size", F.lit(1 / temperature))
        )
    else:
        target_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted_sources = source_sizes.join(
            target_weights.filter((F.col("weight") > 0) & ~F.isnan("weight")),
            "source",
            "left",
        )
    corpus_size, total_weight = weighted_sources.agg(
        F.sum("size"), F.sum("weight")
    ).first()
    share = F.col("weight") / F.lit(total_weight)
    rate = share * epochs * F.lit(corpus_size) / F.col("size")
    return weighted_sources.select(
        "source", share.alias("target_share"), rate.alias("rate")
    ).filter("rate > 0")


def _compute_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's Poisson CDF (``cumulative``) over counts starting at ``fewest``.

    Each probability is the previous one times ``rate / count``. Working in log space avoids underflow at
    large rates. The CDF length is proportional to the square root of the rate, regardless of source size.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 1)
    count_range = F.sequence(
        F.greatest(F.floor(rate - half_width), F.lit(0)), F.ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    return (
        rates.withColumn("count", F.explode(count_range))
        .withColumn(
            "log_mass",
            F.sum(F.log(rate / F.greatest(count, F.lit(1)))).over(cumulative_window),
        )
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "target_share", "rate")
        .agg(
            F.min(count).alias("fewest"),
            F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
        )
    )


def _replicate_documents(documents: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per ``copy``. With ``spread``, repartition blocks of copies to avoid skew."""
    last_copy = F.col("copies") - 1
    first_copy = F.col("first_copy")
    block_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_BLOCK))
    )
    blocks = documents.withColumn("first_copy", F.explode(block_starts))
    if spread:
        blocks = blocks.repartition(
            get_shuffle_partitions(blocks), "draw", "first_copy"
        )
    return blocks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                first_copy, F.least(first_copy + _COPIES_PER_BLOCK - 1, last_copy)
            )
        ),
    )


def _sort_by_key(copies: DataFrame) -> DataFrame:
    """Sort by ``shuffle_key``. It is uniform, so equal-width range partitions balance without a sampling pass."""
    num_partitions = get_shuffle_partitions(copies)
    partition_id = F.floor(F.col("shuffle_key") * num_partitions).cast("int")
    return copies.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
