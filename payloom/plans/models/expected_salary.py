"""Predict salary from department, title and joining year.

Pay effects are multiplicative, so the model is a ridge regression on log salary: a company-wide linear trend
in seniority, an intercept per department, and an intercept and slope per title. It is fitted by backfitting:
department and title effects are alternately fitted to each other's residuals. Effects are stored as DataFrame
rows, so their cardinality is not limited. Workers with the same three feature values are aggregated into one
weighted cell, so the cost of fitting does not grow with the number of workers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.operators.sizes import materialize_for_stats
from payloom.operators.skew import lookup_join, with_group_aggregates
from payloom.plans.models.profiles import ModelRun, build_worker_profiles
from payloom.runtime.scratch import materialize

BACKFITTING_PASSES = 5
# Ridge penalties, in units of workers and workers * years^2. They shrink small groups toward the company-wide fit.
LEVEL_PENALTY = 0.5
SLOPE_PENALTY = 25.0

_CELL_COLUMNS = ["department", "title_label", "joining_year"]
_UNKNOWN_YEAR = 0


def expected_salary_model(worker: DataFrame, title: DataFrame) -> ModelRun:
    """Fit on the training split and return every worker's ``expected_salary`` and ``gap`` (actual minus expected).

    The metric is median absolute error. The baseline is the department's median training salary.
    """
    # The cell columns are join keys, so fill their nulls. The prefix keeps real titles distinct from the placeholder.
    labelled = build_worker_profiles(worker, title).withColumn(
        "title_label", F.concat(F.lit("="), "title")
    )
    profiles = labelled.fillna(
        {"title_label": "untitled", "joining_year": _UNKNOWN_YEAR}
    )
    label = F.when(~F.col("held_out") & (F.col("salary") > 0), F.log("salary"))
    cells = profiles.groupBy(_CELL_COLUMNS).agg(
        F.avg(label).alias("label"), F.count(label).alias("weight")
    )
    cell_predictions = materialize(_predict(materialize_for_stats(cells)))
    gap = F.col("salary") - F.col("expected_salary")
    predictions = lookup_join(profiles, cell_predictions, _CELL_COLUMNS).withColumn(
        "gap", gap
    )
    columns = ["worker_id", "held_out", "salary", "expected_salary", "gap"]
    return ModelRun(
        predictions.select(columns),
        _score(profiles.filter("NOT held_out"), predictions),
    )


def _predict(cells: DataFrame) -> DataFrame:
    """Predict ``expected_salary`` per cell. Cells without training data have zero weight but still get a prediction."""
    year = F.nullif("joining_year", F.lit(_UNKNOWN_YEAR))
    min_label, max_label, mean, year_percentiles = cells.agg(
        F.min("label"),
        F.max("label"),
        F.try_divide(_weighted_sum(F.col("label")), F.sum("weight")),
        F.percentile(year, [0.01, 0.5, 0.99], F.col("weight")),
    ).first()
    if min_label is None:
        return cells.select(*_CELL_COLUMNS, F.lit(0.0).alias("expected_salary"))

    # Clip outlier dates such as year 1 so they neither skew the fit nor cause extrapolation.
    p01_year, median_year, p99_year = year_percentiles or (0.0, 0.0, 0.0)
    seniority = median_year - _clip(
        F.coalesce(year, F.lit(median_year)), p01_year, p99_year
    )
    centred = cells.withColumns(
        {"seniority": seniority, "residual": F.coalesce("label", F.lit(mean)) - mean}
    )
    global_moments = centred.agg(
        *(value.alias(name) for name, value in _weighted_moments().items())
    )
    intercept, slope = global_moments.select(*_solve_ridge_coefficients()).first()
    global_trend = intercept + slope * F.col("seniority")

    fitted = centred.withColumns(
        {"target": F.col("residual") - global_trend, "by_title": F.lit(0.0)}
    )
    for _ in range(BACKFITTING_PASSES):
        fitted = materialize_for_stats(_backfit(fitted))
    log_salary = mean + global_trend + F.col("by_department") + F.col("by_title")
    return fitted.select(
        *_CELL_COLUMNS,
        F.exp(_clip(log_salary, min_label, max_label)).alias("expected_salary")
    )


def _backfit(cells: DataFrame) -> DataFrame:
    """Fit department intercepts, then title intercepts and slopes, each to the partial residuals of ``target``."""
    department_stats = with_group_aggregates(
        cells,
        ["department"],
        unexplained=_weighted_sum(F.col("target") - F.col("by_title")),
        staff=F.sum("weight"),
    )
    dept_effect = F.col("unexplained") / (F.col("staff") + LEVEL_PENALTY)
    residuals = department_stats.withColumns(
        {"by_department": dept_effect, "residual": F.col("target") - dept_effect}
    )
    intercept, slope = _solve_ridge_coefficients()
    title_effect = (intercept + slope * F.col("seniority")).alias("by_title")
    title_stats = with_group_aggregates(
        residuals, ["title_label"], **_weighted_moments()
    )
    return title_stats.select(
        *_CELL_COLUMNS, "weight", "seniority", "target", "by_department", title_effect
    )


def _weighted_moments() -> dict[str, Column]:
    """Return the weighted sums needed to regress ``residual`` (y) on ``seniority`` (x)."""
    x, y = F.col("seniority"), F.col("residual")
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    return {name: _weighted_sum(term) for name, term in terms.items()}


def _solve_ridge_coefficients() -> tuple[Column, Column]:
    """Solve the ridge normal equations for the intercept and slope, using the ``_weighted_moments`` columns."""
    n = F.col("n") + LEVEL_PENALTY
    xx = F.col("xx") + SLOPE_PENALTY
    x, y, xy = F.col("x"), F.col("y"), F.col("xy")
    determinant = n * xx - x * x
    return (y * xx - xy * x) / determinant, (xy * n - y * x) / determinant


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("weight") * value)


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _score(training: DataFrame, predictions: DataFrame) -> DataFrame:
    median = F.percentile_approx("salary", 0.5).alias("department_median")
    medians = materialize_for_stats(training.groupBy("department").agg(median))
    held_out = lookup_join(
        predictions.filter("held_out"), medians, ["department"], "left"
    )
    baseline = F.coalesce(
        "department_median", training.agg(median).scalar(), F.lit(0)
    ).cast("double")
    return held_out.withColumn("baseline_gap", F.col("salary") - baseline).agg(
        F.count("*").alias("held_out_workers"),
        F.percentile_approx(F.abs("gap"), 0.5).alias("model_error"),
        F.percentile_approx(F.abs("baseline_gap"), 0.5).alias("baseline_error"),
    )
