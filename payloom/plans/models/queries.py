"""Entry points for running the models on a store or data folder. Scores go to a new shared folder by default."""

import logging

from pyspark.sql import DataFrame, SparkSession

from payloom.plans.models import bands, bonus_forecast, expected_salary, missing_title
from payloom.plans.models.profiles import ModelRun
from payloom.runtime.scratch import new_scratch_path
from payloom.sources.data_folder import open_tables
from payloom.sources.json_lines import export_json

logger = logging.getLogger(__name__)


def expected_salary_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gap between each worker's actual and expected salary, and write the holdout error as JSON.

    Intended for pay reviews: a large negative gap indicates a worker who earns less than others with the same
    department, title and seniority. One worker in five is held out of training to evaluate the model against
    a department-median baseline.

    Columns: worker_id, held_out, salary, expected_salary, gap.
    """
    tables = open_tables(spark, data_dir)
    run = expected_salary.expected_salary_model(tables.worker, tables.title)
    return _report_scores(run, output_dir or new_scratch_path(spark, "salary-scores"))


def missing_title_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a title for workers who have none, and write the holdout accuracy as JSON.

    The reports give all untitled workers the same default; this suggests the title of colleagues with similar
    pay instead. The held-out workers (one in five) are also included, with their actual title.

    Columns: worker_id, known_title, predicted_title.
    """
    tables = open_tables(spark, data_dir)
    run = missing_title.missing_title_model(tables.worker, tables.title)
    return _report_scores(run, output_dir or new_scratch_path(spark, "title-scores"))


def salary_bands(
    spark: SparkSession, data_dir: str, band_count: int = bands.DEFAULT_BAND_COUNT
) -> DataFrame:
    """Cluster workers with a positive salary into pay bands.

    The boundaries minimize the within-band variance of log salary. Band 1 is the lowest, and ``band_centre``
    is the band's geometric mean salary.

    Columns: worker_id, salary, band, band_centre.
    """
    return bands.salary_bands(open_tables(spark, data_dir).worker, band_count)


def bonus_budget_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return each department's forecast and actual bonus spending for a year.

    The forecast uses only payments dated before ``year``. For a future year it serves as a budget; for a past
    year it is a backtest against the naive baseline of repeating the previous year's total.

    Columns: department, last_year_total, forecast_total, actual_total.
    """
    tables = open_tables(spark, data_dir)
    return bonus_forecast.bonus_budget_forecast(tables.worker, tables.bonus, year)


def _report_scores(run: ModelRun, output_dir: str) -> DataFrame:
    scores = export_json(run.scores, output_dir).first()
    logger.info("Held-out scores, also in %s: %s", output_dir, scores.asDict())
    return run.predictions
