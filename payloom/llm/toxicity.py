"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). The ratios reduce the effective regularisation of
class-specific n-grams, and the regression corrects for correlation between overlapping n-grams.

The ratios use sublinear term frequency: an n-gram that occurs k times in a window counts as 1 + ln k. This
lets the model learn a stem repeated in only a few toxic texts, without letting any single text dominate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payloom.llm.common.rows import coalesce_empty
from payloom.llm.common.samples import hash_sample
from payloom.operators.sizes import repartition_small_input
from payloom.runtime.scratch import materialize_with_metrics
from payloom.runtime.tasks import Batches, Columns, map_batches, distribute_package

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
BUCKET_BITS = 22

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 20
_EXAMPLES_PER_TASK = 1000

# Feature selection thresholds for an n-gram's G statistic and absolute log-count ratio.
_MIN_G_STATISTIC = 20.0
_MIN_RATIO = 1.0
_MIN_FEATURES = 128
# Minimum document frequency. Rarer n-grams do not generalise, however often they repeat within a text.
_MIN_EXAMPLES = 3
# Counts are summed as fixed-point integers so that the totals do not depend on partitioning.
_STEPS_PER_COUNT = 16

# A feature is the square root of the n-gram's count per 1000 characters in the window where it is most frequent,
# so that a long clean text cannot dilute a toxic passage. Padding smooths the density of very short texts.
_WINDOW_CHARACTERS = 1 << 11
_PADDING_CHARACTERS = 200


@dataclass(frozen=True)
class NgramFeatures:
    """The hash ``buckets`` of the selected n-grams and the log-count ``ratios`` that scale them."""

    buckets: np.ndarray
    ratios: np.ndarray

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector of the full text as sorted indices and their values."""
        indices, counts = max_window_counts(text, self._feature_by_bucket)
        padded_length = min(len(text), _WINDOW_CHARACTERS) + _PADDING_CHARACTERS
        return indices, np.sqrt(1000 * counts / padded_length) * self.ratios[indices]

    @cached_property
    def _feature_by_bucket(self) -> np.ndarray:
        lookup = np.full(1 << BUCKET_BITS, -1, np.int32)
        lookup[self.buckets] = np.arange(len(self.buckets))
        return lookup


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with at most one feature per hash bucket, regardless of corpus size."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probability(self, text: str) -> float:
        indices, values = self.features.of(text)
        return math.exp(
            -np.logaddexp(0, -(self.intercept + self.weights[indices] @ values))
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    l2_penalty: float = 20.0,
) -> ToxicityModel:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labels are sampled by id hash. Null labels are ignored and null text is treated
    as empty. Examples are deduplicated by text and labelled toxic if any duplicate is. If either class is
    missing, the model always predicts the smoothed fraction of toxic examples, or 0.1 if there are no examples.
    ``l2_penalty`` is the L2 regularisation strength relative to the summed loss.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sampled_labels = hash_sample(valid_labels.dropna(), max_examples, "doc_id")
    labelled = documents.select("doc_id", coalesce_empty("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples, (num_examples, num_toxic) = materialize_with_metrics(
        labelled.groupBy("text").agg(F.max("label").alias("label")),
        total=F.count("*"),
        toxic=F.count_if(F.col("label") == 1),
    )
    examples = examples.coalesce(1 + num_examples // _EXAMPLES_PER_TASK)
    features = _select_ngram_features(examples, num_toxic, num_examples - num_toxic)
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.zeros(0),
            math.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9)),
        )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    estimator = LogisticRegression(
        regParam=l2_penalty / num_examples, standardization=False, maxIter=50, tol=1e-4
    )
    lr_model = estimator.fit(
        map_batches(examples, partial(_vectorize, features), schema)
    )
    return ToxicityModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

    The score depends only on the text. Every row is scored, and null text is treated as empty.
    """
    return repartition_small_input(documents).withColumn(
        "score", _score_column(documents.sparkSession, model)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the unmodified rows whose ``score_toxicity`` score is below the threshold."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def ngram_buckets(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Lower-case the text, normalise its whitespace and hash its n-grams in chunks.

    Yields each chunk's start offset and bucket matrix, with one row per n-gram length and one column per position.
    """
    normalized = f" {' '.join(text.lower().split())} "
    overlap = LONGEST_NGRAM - 1
    padded = normalized + "\0" * overlap
    for start in range(0, len(normalized), _CHARACTERS_AT_ONCE):
        chunk = padded[start : start + _CHARACTERS_AT_ONCE + overlap]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        num_positions = len(chunk) - overlap
        hashes = np.zeros((LONGEST_NGRAM + 1, num_positions), np.uint32)
        for length in range(LONGEST_NGRAM):
            mixed = (
                hashes[length] ^ code_points[length : length + num_positions]
            ) * _HASH_MULTIPLIER
            np.bitwise_xor(mixed, mixed >> 15, out=hashes[length + 1])
        yield start, hashes[SHORTEST_NGRAM:] >> (32 - BUCKET_BITS)


def max_window_counts(
    text: str, numbers: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's sorted n-gram buckets and each bucket's maximum count in any window.

    If given, ``numbers`` maps buckets to feature indices. Buckets mapped to a negative index are dropped.
    """
    occurrences = []
    for start, buckets in ngram_buckets(text):
        indices = buckets.ravel() if numbers is None else numbers.take(buckets.ravel())
        selection = slice(None) if numbers is None else np.flatnonzero(indices >= 0)
        windows = (
            np.arange(start, start + buckets.shape[1], dtype=np.uint32)
            // _WINDOW_CHARACTERS
        )
        occurrences.append(
            (indices[selection], np.concatenate([windows] * len(buckets))[selection])
        )
    indices, windows = map(np.concatenate, zip(*occurrences, strict=True))
    window_bits = int(windows.max(initial=0)).bit_length()
    # 32-bit keys sort several times faster and are wide enough for all but the longest texts.
    keys = (
        indices.astype(np.uint32 if BUCKET_BITS + window_bits <= 32 else np.uint64)
        << window_bits
        | windows
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    indices = (unique_keys >> window_bits).astype(np.intp)
    if not window_bits:
        return indices, counts
    group_starts = np.flatnonzero(np.append(True, indices[1:] != indices[:-1]))
    return indices[group_starts], np.maximum.reduceat(counts, group_starts)


def _select_ngram_features(
    examples: DataFrame, toxic: int, clean: int
) -> NgramFeatures:
    """Select n-grams by log-count ratio and G-test, falling back to the top G statistics if too few pass."""
    if not toxic or not clean:
        return NgramFeatures(np.zeros(0, int), np.zeros(0))
    partial_counts = map_batches(
        examples, _count_ngrams, "bucket int, examples int, clean int, toxic int"
    )
    class_totals = (
        (F.sum(name) / _STEPS_PER_COUNT).alias(name) for name in ("clean", "toxic")
    )
    bucket_counts = partial_counts.groupBy("bucket").agg(
        F.sum("examples").alias("examples"), *class_totals
    )
    frequent_buckets = bucket_counts.filter(
        F.col("examples") >= min(_MIN_EXAMPLES, toxic, clean)
    )
    # Apply the same smoothing to both class rates so that an unseen n-gram has a log-count ratio of 0.
    smoothing = 2 / (toxic + clean)
    ratio = F.log(
        (F.col("toxic") / toxic + smoothing) / (F.col("clean") / clean + smoothing)
    )
    pooled = _log_likelihood(F.col("toxic") + F.col("clean"), toxic + clean)
    g_stat = 2 * (
        _log_likelihood(F.col("toxic"), toxic)
        + _log_likelihood(F.col("clean"), clean)
        - pooled
    )
    candidates = frequent_buckets.filter(F.abs(ratio) >= _MIN_RATIO)
    selected = (
        candidates.filter(g_stat >= _MIN_G_STATISTIC).select("bucket", ratio).toArrow()
    )
    if len(selected) < _MIN_FEATURES:
        selected = (
            candidates.orderBy(g_stat.desc(), "bucket")
            .limit(_MIN_FEATURES)
            .select("bucket", ratio)
            .toArrow()
        )
    return NgramFeatures(
        *(column.to_numpy() for column in selected.sort_by("bucket").columns)
    )


def _log_likelihood(count: Column, examples: int) -> Column:
    """Return the Poisson log-likelihood at the observed rate per example, omitting terms that cancel in the G-test."""
    return count * F.log(F.greatest(count, F.lit(1)) / examples)


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Compute each bucket's document frequency and per-class sublinear term frequency within one partition."""
    doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    class_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            buckets, counts = max_window_counts(text.as_py())
            sublinear_tf = np.rint(
                _STEPS_PER_COUNT * (1 + np.log(counts, dtype=np.float32))
            )
            np.add.at(doc_freq, buckets, np.int32(1))
            np.add.at(class_counts[label], buckets, sublinear_tf.astype(np.int32))
    seen = np.flatnonzero(doc_freq)
    yield {
        "bucket": seen,
        "examples": doc_freq[seen],
        "clean": class_counts[0, seen],
        "toxic": class_counts[1, seen],
    }


def _vectorize(features: NgramFeatures, batches: Batches) -> Iterator[Columns]:
    sparse_fields = {"type": 0, "size": len(features.buckets)}
    for batch in batches:
        text_features = (features.of(text.as_py()) for text in batch["text"])
        vectors = [
            sparse_fields | {"indices": indices, "values": values}
            for indices, values in text_features
        ]
        yield {"label": batch["label"], "features": vectors}


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    distribute_package(spark)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.probability(text.as_py()) for text in texts], pa.float64()
        )

    return probability(coalesce_empty("text"))
