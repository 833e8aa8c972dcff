"""Impute missing titles by plurality vote among similar workers.

Similar workers are those in the same department with about the same salary. If there are none, the model
falls back to the same department and joining year, then the department, then the whole company. Votes are
aggregated per group, which avoids pairwise comparisons between workers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.sizes import materialize_for_stats
from payloom.operators.skew import lookup_join
from payloom.plans.models.profiles import ModelRun, build_worker_profiles
from payloom.runtime.scratch import materialize
from payloom.schema import DEFAULT_TITLE

# Salary bin width on the natural log scale, about 7%.
SALARY_BIN_WIDTH = 0.07


def missing_title_model(worker: DataFrame, title: DataFrame) -> ModelRun:
    """Return a ``predicted_title`` for each worker who has no dated title or is held out.

    The metric is exact-match accuracy. The baseline is the department's most frequent training title.
    """
    profiles = build_worker_profiles(worker, title).withColumns(
        {
            "known_title": F.when(F.col("title_since").isNotNull(), F.col("title")),
            "salary_step": F.floor(F.log("salary") / SALARY_BIN_WIDTH),
        }
    )
    is_training = F.col("known_title").isNotNull() & ~F.col("held_out")
    grouped = profiles.filter(is_training).groupBy(
        "department", "salary_step", "joining_year", "known_title"
    )
    votes = materialize(grouped.agg(F.count("*").alias("votes")))
    fallback_levels = {
        "by_salary": (_smooth_votes_across_bins(votes), ["department", "salary_step"]),
        "by_year": (votes, ["department", "joining_year"]),
        "by_department": (votes, ["department"]),
    }

    with_candidates = to_predict = profiles.filter(~is_training)
    for name, (level_votes, keys) in fallback_levels.items():
        top_titles = materialize_for_stats(
            _select_top_voted_title(level_votes, keys, name)
        )
        with_candidates = lookup_join(
            with_candidates, top_titles, keys, "left", like=to_predict
        )
    predicted = F.coalesce(
        *fallback_levels,
        _select_top_voted_title(votes, [], "overall").scalar(),
        F.lit(DEFAULT_TITLE)
    )
    predictions = materialize(
        with_candidates.select(
            "worker_id",
            "known_title",
            predicted.alias("predicted_title"),
            "by_department",
        )
    )

    accuracies = (
        F.avg(F.col(prediction_col).eqNullSafe(F.col("known_title")).cast("int")).alias(
            name
        )
        for prediction_col, name in (
            ("predicted_title", "model_accuracy"),
            ("by_department", "baseline_accuracy"),
        )
    )
    scores = predictions.dropna(subset="known_title").agg(
        F.count("*").alias("held_out_workers"), *accuracies
    )
    return ModelRun(predictions.drop("by_department"), scores)


def _smooth_votes_across_bins(votes: DataFrame) -> DataFrame:
    """Give each vote a weight of 2 in its own salary bin and 1 in each adjacent bin."""
    offset = F.col("offset")
    return votes.withColumn("offset", F.explode(F.lit([-1, 0, 1]))).withColumns(
        {
            "salary_step": F.col("salary_step") + offset,
            "votes": F.col("votes") * (2 - F.abs(offset)),
        }
    )


def _select_top_voted_title(
    votes: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return the title with the most votes per group, breaking ties by ascending title."""
    totals = votes.groupBy(*keys, "known_title").agg(F.sum("votes").alias("votes"))
    sort_key = F.struct(-F.col("votes"), "known_title")
    return totals.groupBy(keys).agg(F.min_by("known_title", sort_key).alias(output_col))
