"""License classifier implemented as column expressions, so inference needs no shuffle or Python UDF."""

import json
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_ARTICLES = "a", "an", "the"


@dataclass(frozen=True)
class LicenseModel:
    """Multinomial logistic regression over binary unigram and bigram features.

    The model size depends only on the known license notices, not on the corpus.

    Attributes:
        classes: The unknown class, followed by the license families.
        vocabulary: The n-grams, ordered by feature index.
        weights: The coefficients, indexed by feature and then by class.
        intercepts: One intercept per class.
        templates: For each class, the feature indices of each of its notices.
    """

    classes: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    def features(self, paragraph: Column) -> Column:
        """Return the distinct feature indices of the paragraph's in-vocabulary n-grams."""
        # Spark map lookups are linear scans, so hash the vocabulary into many small buckets.
        buckets = [{} for _ in self.vocabulary]
        for index, ngram in enumerate(self.vocabulary):
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
        hash_table = nested_literal(buckets, "array<map<string,int>>")
        indices = F.transform(
            ngrams(paragraph),
            lambda ngram: hash_table[F.crc32(ngram) % len(buckets)][ngram],
        )
        return F.array_compact(F.array_distinct(indices))

    def logits(self, features: Column) -> Column:
        weights = nested_literal(self.weights, "array<array<double>>")

        def add_feature_weights(acc: Column, feature: Column) -> Column:
            return F.zip_with(
                acc, weights[feature], lambda logit, weight: logit + weight
            )

        return F.aggregate(
            features,
            nested_literal(self.intercepts, "array<double>"),
            add_feature_weights,
        )

    def similarity(self, features: Column, class_index: Column) -> Column:
        """Return the maximum, over the class's notices, of the fraction of a notice's n-grams in ``features``."""
        notices = nested_literal(self.templates, "array<array<array<int>>>")[
            class_index
        ]
        return max_containment(notices, features)


def ngrams(text: Column) -> Column:
    """Return the lowercase unigrams and bigrams of the text, after removing articles."""
    words = F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(_WORD_PATTERN),
        0,
    )
    for article in _ARTICLES:
        words = F.array_remove(words, article)

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(
                next_words, lambda word, index: F.concat(words[index], F.lit(" "), word)
            ),
        )

    return bind(words, append_bigrams)


def max_containment(notices: Column, features: Column) -> Column:
    """Return the highest fraction of any notice's distinct n-grams found in ``features``."""
    return F.array_max(
        F.transform(
            notices,
            lambda notice: F.size(F.array_intersect(features, notice)) / F.size(notice),
        )
    )


def softmax(logits: Column, class_index: Column) -> Column:
    """Return the softmax probability of the given class."""
    return 1 / F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - logits[class_index])
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def nested_literal(value: object, ddl: str) -> Column:
    """Build a nested literal, sent to Spark as a single JSON string rather than element by element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
