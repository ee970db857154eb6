"""Model-based queries have no exact expected output, so these tests check their rows, recursion and accuracy."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from feverline.columns import WEATHER_MEASURES
from feverline.models.settings import POOLED_HISTORY_BOOSTING
from feverline.operators.features import (
    CLIMATE_LAG_CONFIG,
    HISTORY_LAG_CONFIG,
    WEATHER_LAGS,
)
from feverline.operators.series import before, filter_weeks_since
from feverline.plans import comparisons, features, forecasts, scoring, sql, surveillance
from feverline.plans.inputs import InputTables
from feverline.sources.workspace import stage
from tests.made_up import parse_iso_date, collect_sorted_rows, make_sundays
from tests.sql_check import run_sql

WEEK_KEYS = ("health_region", "week_end")
NEW_YEAR = parse_iso_date("2024-01-01")


@pytest.fixture(scope="module")
def history(spark, sample_data):
    return features.history_features(spark, sample_data)


@pytest.fixture(scope="module")
def climate(spark, sample_data):
    return features.climate_features(spark, sample_data)


@pytest.fixture(scope="module")
def climate_forecast(spark, sample_data):
    return forecasts.climate_forecast(spark, sample_data)


def group_by_series(df, key="health_region"):
    rows_by_series = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.week_end):
        rows_by_series[row[key]].append(row)
    return rows_by_series


def assert_beats_mean_baseline(scored_df, train_df, prediction_col="prediction"):
    region_means = {
        region: fmean(row.cases for row in rows)
        for region, rows in group_by_series(train_df).items()
    }
    rows = scored_df.collect()
    assert all(0 <= row[prediction_col] < math.inf for row in rows)
    baseline_mae = fmean(
        abs(row.cases - region_means[row.health_region]) for row in rows
    )
    assert (
        fmean(abs(row.cases - row[prediction_col]) for row in rows)
        < 0.75 * baseline_mae
    )


def assert_mae_per_region(scored_df, prefix):
    for rows in group_by_series(scored_df).values():
        mae = fmean(abs(row.cases - row[f"{prefix}_prediction"]) for row in rows)
        assert [row[f"{prefix}_mae"] for row in rows] == pytest.approx(
            [mae] * len(rows)
        )


def assert_recursive_forecast(forecast_df, train_df, lag_config, key="health_region"):
    train_series = group_by_series(train_df, key)
    forecast_series = group_by_series(forecast_df, key)
    for series_id, rows in forecast_series.items():
        values = [row.cases for row in train_series[series_id]]
        for row in rows:
            expected = [values[-k] for k in lag_config.lags] + [
                fmean(values[-n:]) for n in lag_config.means
            ]
            assert [row[name] for name in lag_config.names] == pytest.approx(
                expected, rel=1e-12
            )
            assert 0 <= row.prediction < math.inf
            values.append(row.prediction)
    mean_prediction = fmean(
        row.prediction for rows in forecast_series.values() for row in rows
    )
    assert (
        1 / 3
        < mean_prediction
        / fmean(row.cases for rows in train_series.values() for row in rows)
        < 3
    )


def test_history_forecast_covers_53_weeks_after_last_training_week_per_region(
    spark, sample_data, history
):
    forecast_df = forecasts.history_forecast(spark, sample_data)
    train_df = before(history, NEW_YEAR)
    expected_weeks = {
        region: make_sundays(str(rows[-1].week_end), 54)[1:]
        for region, rows in group_by_series(train_df).items()
    }
    assert {
        region: [row.week_end for row in rows]
        for region, rows in group_by_series(forecast_df).items()
    } == expected_weeks
    assert_recursive_forecast(forecast_df, train_df, HISTORY_LAG_CONFIG)


def test_climate_forecast_covers_weeks_with_weather_data(climate, climate_forecast):
    assert collect_sorted_rows(climate_forecast, *WEEK_KEYS) == collect_sorted_rows(
        filter_weeks_since(climate, NEW_YEAR), *WEEK_KEYS
    )
    assert_recursive_forecast(
        climate_forecast, before(climate, NEW_YEAR), CLIMATE_LAG_CONFIG
    )


def test_climate_forecast_beats_mean_baseline_on_holdout_year(
    spark, sample_data, climate, climate_forecast
):
    scored_df = climate_forecast.join(
        surveillance.regional_actuals(spark, sample_data), list(WEEK_KEYS)
    )
    assert_beats_mean_baseline(scored_df, before(climate, NEW_YEAR))


def test_future_placeholder_counts_do_not_leak_into_forecast(
    spark, climate, climate_forecast, tmp_path
):
    is_future = F.col("week_end") >= NEW_YEAR
    placeholder_cols = {
        name: F.when(is_future, 999).otherwise(F.col(name))
        for name in ("cases", *CLIMATE_LAG_CONFIG.names)
    }
    result = forecasts.forecast_from_climate(
        spark, climate.withColumns(placeholder_cols), str(tmp_path / "forecast")
    )
    assert collect_sorted_rows(result.table) == collect_sorted_rows(climate_forecast)


def test_preseason_forecast_uses_climate_normals(spark, awkward_data):
    forecast_df = forecasts.preseason_climate_forecast(spark, awkward_data)
    train_df = before(features.climate_features(spark, awkward_data), NEW_YEAR)
    train_series = group_by_series(train_df)
    forecast_series = group_by_series(forecast_df)
    assert set(forecast_series) == {
        region for region, rows in train_series.items() if len(rows) >= 8
    }
    assert_recursive_forecast(forecast_df, train_df, CLIMATE_LAG_CONFIG)

    def get_expected_weather(rows, week_end, measure):
        same_week_rows = [
            row
            for row in rows
            if row.week_end.isocalendar().week == week_end.isocalendar().week
        ]
        return fmean(
            row[measure]
            for row in [row for row in same_week_rows if row.week_end == week_end]
            or same_week_rows
            or rows
        )

    feature_lags = {name: (name, 0) for name in WEATHER_MEASURES} | WEATHER_LAGS
    for region, rows in forecast_series.items():
        assert [row.week_end for row in rows] == make_sundays("2024-01-07", 52)
        for row in rows:
            expected = [
                get_expected_weather(
                    train_series[region], row.week_end - timedelta(weeks=lag), name
                )
                for name, lag in feature_lags.values()
            ]
            assert [row[name] for name in feature_lags] == pytest.approx(expected)


def test_preseason_errors_compare_both_forecasts_on_common_weeks(
    spark, sample_data, climate_forecast
):
    scored_df = stage(forecasts.preseason_forecast_errors(spark, sample_data), "errors")
    expected_df = surveillance.regional_actuals(spark, sample_data)
    preseason_df = forecasts.preseason_climate_forecast(spark, sample_data)
    for name, forecast_df in {
        "observed_prediction": climate_forecast,
        "usual_prediction": preseason_df,
    }.items():
        expected_df = expected_df.join(
            forecast_df.select(*WEEK_KEYS, F.col("prediction").alias(name)),
            list(WEEK_KEYS),
        )
    assert (
        collect_sorted_rows(scored_df, *expected_df.columns)
        == collect_sorted_rows(expected_df)
        != []
    )
    for prefix in ("observed", "usual"):
        assert_mae_per_region(scored_df, prefix)


def test_fresh_forecast_validation_combines_history_predictions_and_actuals(
    spark, sample_data, history
):
    validation_df = comparisons.validate_fresh_forecast(spark, sample_data)
    expected_by_column = {
        "history_cases": collect_sorted_rows(
            before(history, NEW_YEAR), *WEEK_KEYS, "cases"
        ),
        "prediction": collect_sorted_rows(
            forecasts.history_forecast(spark, sample_data), *WEEK_KEYS, "prediction"
        ),
        "actual_cases": collect_sorted_rows(
            surveillance.regional_actuals(spark, sample_data), *WEEK_KEYS, "cases"
        ),
    }
    assert {
        name: collect_sorted_rows(validation_df.dropna(subset=name), *WEEK_KEYS, name)
        for name in expected_by_column
    } == expected_by_column


def test_pooled_model_forecasts_all_eligible_municipalities(spark, sample_data):
    features_df = features.municipality_climate_features(spark, sample_data)
    forecast_df = forecasts.municipality_climate_forecast(spark, sample_data)
    train_df = before(features_df, NEW_YEAR)
    eligible_ids = [
        series_id
        for series_id, rows in group_by_series(train_df, "municipality").items()
        if len(rows) >= 8
    ]
    expected_df = filter_weeks_since(features_df, NEW_YEAR).filter(
        F.col("municipality").isin(eligible_ids)
    )
    assert collect_sorted_rows(
        forecast_df, "municipality", "week_end"
    ) == collect_sorted_rows(expected_df, "municipality", "week_end")
    assert_recursive_forecast(forecast_df, train_df, CLIMATE_LAG_CONFIG, "municipality")


def test_only_observed_scenario_matches_baseline_forecast(
    spark, sample_data, climate_forecast
):
    rows_by_scenario = defaultdict(list)
    compare_cols = (*WEEK_KEYS, "cases_lag_1", "prediction")
    for scenario, *row in collect_sorted_rows(
        forecasts.weather_scenario_forecast(spark, sample_data),
        "scenario",
        *compare_cols,
    ):
        rows_by_scenario[scenario].append(tuple(row))
    baseline_rows = collect_sorted_rows(climate_forecast, *compare_cols)
    assert rows_by_scenario.pop("observed") == baseline_rows and set(
        rows_by_scenario
    ) == {"warmer", "wetter", "drier"}
    assert all(
        rows != baseline_rows and len(rows) == len(baseline_rows)
        for rows in rows_by_scenario.values()
    )


def test_prediction_interval_coverage_is_close_to_nominal(
    spark, sample_data, climate_forecast
):
    intervals_df = forecasts.outbreak_potential_bands(spark, sample_data)
    assert collect_sorted_rows(
        intervals_df, *WEEK_KEYS, "prediction"
    ) == collect_sorted_rows(climate_forecast, *WEEK_KEYS, "prediction")
    rows = intervals_df.join(
        surveillance.regional_actuals(spark, sample_data), list(WEEK_KEYS)
    ).collect()
    assert all(0 <= row.lower <= row.prediction <= row.upper for row in rows)
    assert 0.85 < fmean(row.lower <= row.cases <= row.upper for row in rows) < 0.98


def test_band_coverage_is_computed_per_region_horizon_and_group(
    spark, sample_data, climate_forecast
):
    coverage_rows = forecasts.band_coverage(spark, sample_data).collect()
    actual_cases = {
        row[:2]: row.cases
        for row in surveillance.regional_actuals(spark, sample_data).collect()
    }
    expected = {
        (region, row.week_end): (
            horizon,
            math.ceil(horizon / 13),
            actual_cases[region, row.week_end],
            row.prediction,
        )
        for region, rows in group_by_series(climate_forecast).items()
        for horizon, row in enumerate(rows, 1)
        if (region, row.week_end) in actual_cases
    }
    assert {row[:2]: row[2:6] for row in coverage_rows} == expected
    grouping_keys = {
        "region": ["health_region"],
        "horizon": ["horizon"],
        "group": ["health_region", "horizon_group"],
    }
    for name, keys in grouping_keys.items():
        for row in coverage_rows[::7]:
            group_rows = [
                other
                for other in coverage_rows
                if all(other[key] == row[key] for key in keys)
            ]
            coverage = fmean(
                r.lower_band <= r.cases <= r.upper_band for r in group_rows
            )
            assert (
                row[f"{name}_coverage"]
                == pytest.approx(coverage)
                == fmean(r.inside for r in group_rows)
            )


def test_early_stopping_ends_learning_curve_after_patience_rounds(spark, sample_data):
    config = replace(POOLED_HISTORY_BOOSTING, trees=64, rate=0.5, patience=3)
    curve_df = forecasts.early_stopping_curve(spark, sample_data, settings=config)
    iterations, _, valid_rmse, is_best = zip(
        *collect_sorted_rows(curve_df), strict=True
    )
    best_iteration = valid_rmse.index(min(valid_rmse)) + 1
    assert iterations == tuple(range(1, best_iteration + 4)) and is_best == tuple(
        i == best_iteration for i in iterations
    )


def test_late_arriving_cases_reduce_point_in_time_lags_and_predictions(
    spark, sample_data
):
    scored_df = scoring.late_entry_backtest(spark, sample_data)
    final_rows = collect_sorted_rows(
        scoring.score_current_weeks(spark, sample_data),
        *WEEK_KEYS,
        "cases",
        "prediction",
    )
    assert (
        collect_sorted_rows(scored_df, *WEEK_KEYS, "cases", "final_prediction")
        == final_rows
    )

    entry_dates = defaultdict(list)
    query = "SELECT health_region, week_end, entered_on FROM case_rows WHERE entered_on >= notified_on"
    for case in run_sql(sample_data, sql.with_shared_ctes(query)).to_pylist():
        entry_dates[case["health_region"], case["week_end"]].append(case["entered_on"])
    rows = scored_df.collect()
    for row in rows:
        entry_dates_by_lag = [
            entry_dates[row.health_region, row.week_end - timedelta(weeks=lag)]
            for lag in range(1, 9)
        ]
        known_counts = [
            sum(entered_on <= row.week_end - timedelta(weeks=1) for entered_on in dates)
            for dates in entry_dates_by_lag
        ]
        assert row[3:10] == (
            *known_counts[:4],
            known_counts[7],
            fmean(known_counts[:4]),
            fmean(known_counts),
        )
    assert fmean(row.known_prediction for row in rows) < fmean(
        row.final_prediction for row in rows
    )
    for prefix in ("final", "known"):
        assert_mae_per_region(scored_df, prefix)


def test_nowcast_correction_reduces_error_from_reporting_delays(spark, sample_data):
    scored_df = stage(
        scoring.nowcast_corrected_backtest(spark, sample_data), "corrected"
    )
    common_cols = *WEEK_KEYS, "cases", "final_prediction", "known_prediction"
    assert collect_sorted_rows(scored_df, *common_cols) == collect_sorted_rows(
        scoring.late_entry_backtest(spark, sample_data), *common_cols
    )
    assert_mae_per_region(scored_df, "corrected")
    corrected_mae, known_mae = scored_df.agg(
        F.avg("corrected_mae"), F.avg("known_mae")
    ).first()
    assert corrected_mae < known_mae


def test_saved_model_scores_current_weeks(spark, sample_data):
    scored_df = scoring.score_current_weeks(spark, sample_data)
    observed_df = InputTables(spark, sample_data).series()
    assert collect_sorted_rows(scored_df, *WEEK_KEYS, "cases") == collect_sorted_rows(
        filter_weeks_since(observed_df, NEW_YEAR)
    )
    assert all(
        row.residual == row.cases - row.prediction for row in scored_df.collect()
    )
    assert_beats_mean_baseline(scored_df, before(observed_df, NEW_YEAR))
