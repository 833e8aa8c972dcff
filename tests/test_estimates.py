"""Compare sketch estimates with exact counts, and models with baselines on held-out data."""

import json
from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payloom.catalogue import get_equivalent_sql
from payloom.plans.analysis import queries as analysis
from payloom.plans.analysis.sketches import recipients_by_period
from payloom.plans.models import queries as models
from payloom.plans.models.bands import salary_bands
from payloom.plans.models.bonus_forecast import bonus_budget_forecast
from payloom.plans.models.expected_salary import expected_salary_model
from payloom.plans.models.missing_title import missing_title_model
from payloom.runtime.session import create_local_dataframe
from payloom.sources.data_folder import open_tables
from payloom.sources.store import Store
from tests.support import (
    add_parquet_file,
    to_multiset,
    read_input_rows,
    read_json_lines,
    run_sql,
)

VALID_BONUSES_SQL = (
    "bonus WHERE strftime(try_cast(bonus_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = bonus_date "
    "AND bonus_date >= '0001'"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def predict_salaries(worker_df, title_df):
    predictions_df = expected_salary_model(worker_df, title_df).predictions
    return dict(predictions_df.select("worker_id", "expected_salary").collect())


def sum_squared_log_deviations(groups):
    return sum(np.log(group).var() * len(group) for group in map(np.asarray, groups))


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    join_sql = "bonus JOIN worker ON worker_id = worker_ref_id"
    amounts_sql = f"SELECT department, list(bonus_amount) FROM {join_sql} GROUP BY 1"
    amounts_by_department = dict(run_sql(data_dir, amounts_sql)[1])
    for department, payment_count, *estimates in analysis.approx_bonus_percentiles(
        spark, data_dir
    ).collect():
        amounts = sorted(amounts_by_department.pop(department))
        assert payment_count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * payment_count) for rank in ranks)
                <= 0.002 * payment_count + 1
            )
    assert not amounts_by_department


def test_stored_sketches_estimate_distinct_recipients_per_period(
    spark, data_dir, tmp_path
):
    periods_sql = f"SELECT unnest([bonus_date[:7], bonus_date[:4], 'all']) AS period, * FROM {VALID_BONUSES_SQL}"
    counts_sql = f"SELECT period, count(*), count(DISTINCT worker_ref_id) FROM ({periods_sql}) GROUP BY 1"
    _, exact_rows = run_sql(data_dir, counts_sql)
    result_df = analysis.approx_bonus_recipients(spark, data_dir, str(tmp_path))
    sketches_df = (
        Store(spark, str(tmp_path)).snapshot().read(analysis.RECIPIENT_SKETCHES_TABLE)
    )
    for estimates_df in (result_df, recipients_by_period(sketches_df)):
        for estimated_row, exact_row in zip(
            sorted(estimates_df.collect()), sorted(exact_rows), strict=True
        ):
            assert estimated_row[:2] == exact_row[:2]
            assert estimated_row[2] == pytest.approx(exact_row[2], rel=0.05, abs=2)


def test_salary_model_outperforms_department_median_baseline(
    spark, sample_dir, tmp_path
):
    predictions_pdf = models.expected_salary_model(
        spark, sample_dir, str(tmp_path / "scores")
    ).toPandas()
    worker_pdf = pd.read_parquet(f"{sample_dir}/worker.parquet").merge(
        predictions_pdf, validate="1:1", how="left"
    )
    assert np.isfinite(worker_pdf.expected_salary).all()
    assert (worker_pdf.held_out == (worker_pdf.worker_id % 5 == 0)).all()

    train_pdf = worker_pdf[~worker_pdf.held_out]
    held_out_pdf = worker_pdf[worker_pdf.held_out]
    baseline = held_out_pdf.department.map(
        train_pdf.groupby("department").salary.median()
    )
    baseline_error = (
        (held_out_pdf.salary - baseline.fillna(train_pdf.salary.median()))
        .abs()
        .median()
    )
    model_error = held_out_pdf.gap.abs().median()
    assert model_error < 0.4 * baseline_error
    expected = {
        "HELD_OUT_WORKERS": len(held_out_pdf),
        "MODEL_ERROR": model_error,
        "BASELINE_ERROR": baseline_error,
    }
    assert json.loads(*read_json_lines(tmp_path / "scores")) == pytest.approx(
        expected, rel=0.03
    )


def test_salary_model_does_not_leak_held_out_salaries(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    masked_worker_df = tables.worker.withColumn(
        "salary", F.expr("if(worker_id % 5 = 0, 123, salary)")
    )
    expected, actual = (
        predict_salaries(worker_df, tables.title)
        for worker_df in (tables.worker, masked_worker_df)
    )
    assert np.isfinite(list(expected.values())).all()
    assert expected == pytest.approx(actual)


def test_title_model_outperforms_department_mode_baseline(spark, sample_dir, tmp_path):
    predictions_pdf = models.missing_title_model(
        spark, sample_dir, str(tmp_path / "scores")
    ).toPandas()
    held_out_pdf = predictions_pdf.dropna(subset="known_title")
    scores = json.loads(*read_json_lines(tmp_path / "scores"))
    assert (
        predictions_pdf.worker_id.is_unique
        and predictions_pdf.predicted_title.notna().all()
    )
    assert (held_out_pdf.worker_id % 5 == 0).all()
    accuracy = (held_out_pdf.known_title == held_out_pdf.predicted_title).mean()
    assert scores["MODEL_ACCURACY"] == pytest.approx(accuracy)
    columns, rows = run_sql(sample_dir, get_equivalent_sql()["current_title_directory"])
    worker_pdf = pd.DataFrame(rows, columns=columns)
    labelled_pdf = worker_pdf[
        worker_pdf.worker_id.isin(
            [row[0] for row in read_input_rows(sample_dir, "title")]
        )
    ]
    train_pdf = labelled_pdf[labelled_pdf.worker_id % 5 != 0]
    test_pdf = labelled_pdf[labelled_pdf.worker_id % 5 == 0]
    mode_by_department = train_pdf.groupby("department").title.agg(
        lambda titles: titles.mode().min()
    )
    baseline_accuracy = (
        test_pdf.title == test_pdf.department.map(mode_by_department)
    ).mean()
    assert scores["BASELINE_ACCURACY"] == pytest.approx(baseline_accuracy, abs=0.01)
    assert accuracy > 2 * baseline_accuracy > 0.4


def test_salary_model_error_is_stable_at_high_department_cardinality(spark, empty_dir):
    def get_relative_error(num_departments):
        department_expr = f"id div 5 % {num_departments}"
        worker_df = spark.range(20 * num_departments).selectExpr(
            "id AS worker_id",
            f"string({department_expr}) AS department",
            f"bigint((30000 + pmod(hash({department_expr}), 90000)) * (1 + pmod(hash(id), 100) / 5000)) AS salary",
            "'' AS joining_date",
        )
        held_out_df = expected_salary_model(
            worker_df, open_tables(spark, empty_dir).title
        ).predictions.where("held_out")
        return held_out_df.agg(F.median(F.abs("gap") / F.col("salary"))).first()[0]

    assert get_relative_error(1000) < 1.2 * get_relative_error(250) < 0.02


def test_title_model_does_not_leak_held_out_titles(spark, awkward_dir, either_plan):
    tables = open_tables(spark, awkward_dir)
    expected, actual = (
        to_multiset(
            missing_title_model(tables.worker, title_df).predictions.drop("known_title")
        )
        for title_df in (tables.title, tables.title.where("worker_ref_id % 5 <> 0"))
    )
    assert expected == actual


def test_models_return_defaults_without_training_data(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    held_out_df = tables.worker.where("worker_id % 5 = 0")
    assert set(predict_salaries(held_out_df, tables.title).values()) == {0}
    predictions_df = missing_title_model(held_out_df, tables.title).predictions
    assert {row.predicted_title for row in predictions_df.collect()} == {"Executive"}


def test_salary_model_fits_single_worker_without_title_or_joining_date(
    spark, company_dir
):
    tables = open_tables(spark, company_dir)
    single_worker_df = tables.worker.where("worker_id = 3").withColumn(
        "joining_date", F.lit("")
    )
    assert predict_salaries(single_worker_df, tables.title) == pytest.approx({3: 200})


def test_salary_bands_have_lower_variance_than_equal_frequency_bins(spark, sample_dir):
    worker_pdf = models.salary_bands(spark, sample_dir).toPandas().sort_values("salary")
    bands = [members for _, members in worker_pdf.groupby("band")]
    assert worker_pdf.band.is_monotonic_increasing and list(
        worker_pdf.band.unique()
    ) == [1, 2, 3, 4, 5]
    assert sum_squared_log_deviations(
        band.salary for band in bands
    ) < 0.95 * sum_squared_log_deviations(np.array_split(worker_pdf.salary.values, 5))
    for band in bands:
        assert np.allclose(band.band_centre, np.exp(np.log(band.salary).mean()))


@pytest.mark.parametrize(
    "salaries",
    [
        [],
        [0, -4],
        [7, 7, 9],
        [10**18 + offset for offset in range(9)],
        [1, 2, 3, 9, 10, 11, 50, 90, 90, 400, 900],
    ],
)
def test_salary_bands_are_optimal_and_non_empty(spark, salaries):
    rows = salary_bands(
        create_local_dataframe(
            spark, enumerate(salaries), "worker_id long, salary long"
        )
    ).collect()
    positive_salaries = [salary for salary in salaries if salary > 0]
    band_ids = range(1, min(5, len(set(positive_salaries))) + 1)
    assert {row.band for row in rows} == set(band_ids)
    if positive_salaries:
        candidate_splits = combinations(
            range(1, len(positive_salaries)), len(band_ids) - 1
        )
        min_cost = min(
            sum_squared_log_deviations(np.split(positive_salaries, splits))
            for splits in candidate_splits
        )
        cost = sum_squared_log_deviations(
            [row.salary for row in rows if row.band == band_id] for band_id in band_ids
        )
        assert cost == pytest.approx(min_cost)


def test_forecast_outperforms_prior_year_baseline(spark, sample_dir):
    forecast_pdf = models.bonus_budget_forecast(spark, sample_dir).toPandas()
    errors = (
        forecast_pdf[["forecast_total", "last_year_total"]]
        .sub(forecast_pdf.actual_total, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_total < 0.8 * errors.last_year_total


def test_forecast_includes_oldest_payment(spark, company_dir):
    forecasts = []
    for _ in range(2):
        add_parquet_file(company_dir, "bonus", [(1, 500, "2015-03-25 00:00:00")])
        forecasts.append(
            models.bonus_budget_forecast(spark, company_dir)
            .where("department = 'Ops'")
            .first()
        )
    assert forecasts[0].forecast_total < forecasts[1].forecast_total


def test_forecast_reports_actual_totals_without_leaking_future_data(spark, data_dir):
    tables = open_tables(spark, data_dir)
    forecast_pdf = (
        models.bonus_budget_forecast(spark, data_dir).toPandas().set_index("department")
    )
    assert np.isfinite(forecast_pdf.forecast_total).all()

    sums_sql = ", ".join(
        f"coalesce(sum(bonus_amount) FILTER (bonus_date[:4] = '{year}'), 0)"
        for year in (2023, 2024)
    )
    join_sql = (
        f"worker LEFT JOIN (FROM {VALID_BONUSES_SQL}) ON worker_id = worker_ref_id"
    )
    _, expected_totals = run_sql(
        data_dir, f"SELECT department, {sums_sql} FROM {join_sql} GROUP BY 1"
    )
    assert to_multiset(
        forecast_pdf[["last_year_total", "actual_total"]].itertuples()
    ) == to_multiset(expected_totals)

    backtest_df = bonus_budget_forecast(
        tables.worker, tables.bonus.where("bonus_date < '2024'"), 2024
    )
    assert to_multiset(
        backtest_df.select("department", "forecast_total")
    ) == to_multiset(forecast_pdf.forecast_total.items())


@pytest.mark.parametrize(
    "query",
    [
        analysis.approx_bonus_percentiles,
        analysis.approx_bonus_recipients,
        models.expected_salary_model,
        models.missing_title_model,
        models.bonus_budget_forecast,
    ],
)
def test_empty_tables_return_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
