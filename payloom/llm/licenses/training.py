"""Training and calibration of the licence classifier.

Corpora have no licence labels, so examples for each family are generated by augmenting its known notices and
combining them with corpus paragraphs. Those paragraphs, together with hard negatives, form the unknown
class. One fifth of the examples is held out for probability calibration.
"""

from collections import Counter
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.common.samples import hash_sample
from payloom.llm.licenses import notices
from payloom.llm.licenses.model import (
    LicenseModel,
    max_containment,
    nested_literal,
    ngrams,
    softmax,
)
from payloom.llm.licenses.scan import MIN_SIMILARITY, split_paragraphs
from payloom.runtime.scratch import materialize

_EXAMPLES_PER_FAMILY = 300
_MIN_EXAMPLES_PER_PASSAGE = 60
_EXAMPLES_PER_NEGATIVE = 8
_EXAMPLES_PER_UNKNOWN_CITATION = 100
_REG_PARAM = 1e-4
_HOLDOUT_INTERVAL = 5
_LOGIT_SCALES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_LOGIT_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
# Passages above this word count get up to 50% dropout on lower-case words. Short citations need every word.
_ROBUST_WORDS = 12
_NUM_CONTEXTS = 200
_CONTEXT_CHARACTERS = 600


def train_license_model(
    documents: DataFrame, sample_documents: int = 200
) -> LicenseModel:
    """Train the classifier, using paragraphs from at most ``sample_documents`` documents as background text.

    Documents are sampled by hash. If the sample is empty, the model is trained on the built-in examples only.
    """
    spark = documents.sparkSession
    families = sorted({family for family, _ in notices.templates()})
    classes = [notices.UNKNOWN, *families]
    ngrams_by_text = _compute_notice_ngrams(spark)
    vocabulary = sorted(
        {ngram for text_ngrams in ngrams_by_text.values() for ngram in text_ngrams}
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    templates = [[] for _ in classes]
    for family, text in notices.templates():
        templates[classes.index(family)].append(
            [ngram_to_index[ngram] for ngram in ngrams_by_text[text]]
        )
    untrained_model = LicenseModel(classes, vocabulary, [], [], templates)

    background = materialize(
        _sample_background_paragraphs(documents, untrained_model, sample_documents)
    )
    examples = _generate_augmented_examples(spark, classes, background).unionByName(
        background.withColumn("label", F.lit(0))
    )
    is_holdout = F.xxhash64("text") % _HOLDOUT_INTERVAL == 0
    return _calibrate_model(
        _fit_model(untrained_model, examples.filter(~is_holdout)),
        examples.filter(is_holdout),
    )


def _compute_notice_ngrams(spark: SparkSession) -> dict[str, list[str]]:
    texts = [*(text for _, text in notices.templates()), *notices.HARD_NEGATIVES]
    text_ngrams = F.transform(
        nested_literal(texts, "array<string>"),
        lambda text: F.array_distinct(ngrams(text)),
    )
    return dict(zip(texts, spark.range(1).select(text_ngrams).first()[0], strict=True))


def _sample_background_paragraphs(
    documents: DataFrame, model: LicenseModel, sample_documents: int
) -> DataFrame:
    """Sample corpus paragraphs, excluding those that contain a licence notice."""
    texts = hash_sample(
        documents.select("doc_id", "text"), sample_documents, "doc_id", "text"
    )
    paragraphs = texts.select(F.explode(split_paragraphs("text")).alias("text"))
    all_notices = nested_literal(
        [notice for family_notices in model.templates for notice in family_notices],
        "array<array<int>>",
    )
    featurized = paragraphs.withColumn(
        "features", evaluate_once(model.features(F.col("text")))
    )
    return featurized.filter(
        max_containment(all_notices, F.col("features")) < MIN_SIMILARITY
    ).select("text")


def _generate_augmented_examples(
    spark: SparkSession, classes: list[str], background: DataFrame
) -> DataFrame:
    """Augment each notice and negative example with prefixes, suffixes, word dropout and optional context."""
    template_counts = Counter(family for family, _ in notices.templates())
    base_examples = []
    for family, text in notices.templates():
        min_examples = (
            _MIN_EXAMPLES_PER_PASSAGE if text in notices.PASSAGES.get(family, ()) else 1
        )
        base_examples.append(
            (
                classes.index(family),
                text,
                max(min_examples, _EXAMPLES_PER_FAMILY // template_counts[family]),
            )
        )
    for text in notices.get_negative_examples():
        base_examples.append(
            (
                0,
                text,
                (
                    _EXAMPLES_PER_UNKNOWN_CITATION
                    if "{}" in text
                    else _EXAMPLES_PER_NEGATIVE
                ),
            )
        )
    rows = [
        dict(zip(("label", "wording", "count"), example, strict=True))
        for example in base_examples
    ]
    inlined_rows = F.inline(
        nested_literal(rows, "array<struct<label int, wording string, count int>>")
    )
    variants = spark.range(1, numPartitions=1).select(inlined_rows)
    variants = variants.withColumn("variant", F.explode(F.sequence(F.lit(1), "count")))

    def hash_to_bucket(salt: Column | str, num_buckets: int) -> Column:
        return F.pmod(F.hash(F.lit(salt), "wording", "variant"), F.lit(num_buckets))

    def choose_text(salt: str, texts: list[str]) -> Column:
        return nested_literal(texts, "array<string>")[hash_to_bucket(salt, len(texts))]

    short_paragraphs = (
        background.filter(F.length("text") <= _CONTEXT_CHARACTERS)
        .orderBy(F.xxhash64("text"))
        .limit(_NUM_CONTEXTS)
    )
    contexts = [row.text for row in short_paragraphs.collect()] + [""] * _NUM_CONTEXTS
    words = F.split(F.replace("wording", F.lit("{}"), F.lit("Unlisted")), " ")
    dropout_percent = F.when(
        F.size(words) > _ROBUST_WORDS, hash_to_bucket("thinning", 50)
    ).otherwise(0)
    retained_words = F.filter(
        words,
        lambda word: (word != F.lower(word))
        | (hash_to_bucket(word, 100) >= dropout_percent),
    )
    prefix = choose_text("opening", notices.NOTICE_PREFIXES)
    suffix = choose_text("closing", notices.NOTICE_SUFFIXES)
    parts = choose_text("context", contexts), prefix, retained_words, suffix
    return variants.select(F.concat_ws(" ", *parts).alias("text"), "label")


def _fit_model(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        model.vocabulary, "grams", "features", binary=True
    )
    vectors = vectorizer.transform(
        examples.select("label", ngrams(F.col("text")).alias("grams"))
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=_REG_PARAM, standardization=False, maxIter=40
    )
    fitted_model = estimator.fit(vectors)
    weights = fitted_model.coefficientMatrix.toArray().T.tolist()
    return replace(
        model,
        weights=weights,
        intercepts=fitted_model.interceptVector.toArray().tolist(),
    )


def _calibrate_model(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    """Grid-search and apply the logit scale and unknown-class shift that minimize holdout log loss."""
    grid = [
        {"scale": scale, "shift": shift}
        for scale in _LOGIT_SCALES
        for shift in _UNKNOWN_LOGIT_SHIFTS
    ]
    scored = holdout.select(
        "label",
        evaluate_once(model.logits(model.features(F.col("text")))).alias("logits"),
    )
    trials = scored.select(
        "*", F.inline(nested_literal(grid, "array<struct<scale double, shift double>>"))
    )
    adjusted_logits = F.transform(
        "logits",
        lambda logit, index: logit * trials.scale
        + (index == 0).cast("int") * trials.shift,
    )
    log_loss = F.avg(-F.log(softmax(F.col("adjusted"), F.col("label"))))
    losses = (
        trials.withColumn("adjusted", evaluate_once(adjusted_logits))
        .groupBy("scale", "shift")
        .agg(log_loss)
    )
    scale, shift, _ = min(losses.collect(), key=lambda row: row[-1])
    unknown_intercept, *family_intercepts = (
        intercept * scale for intercept in model.intercepts
    )
    weights = [
        [round(weight * scale, 4) for weight in feature_weights]
        for feature_weights in model.weights
    ]
    return replace(
        model,
        weights=weights,
        intercepts=[unknown_intercept + shift, *family_intercepts],
    )
