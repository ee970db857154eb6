import pytest
from pyspark.sql import functions as F

from feverline.operators import recursion
from feverline.operators.features import (
    CLIMATE_LAG_CONFIG,
    HISTORY_FEATURES,
    HISTORY_LAG_CONFIG,
    build_history_feature_table,
)
from feverline.operators.series import before
from feverline.plans.forecasts import recursive_history_projection
from tests.made_up import (
    parse_iso_date,
    collect_sorted_rows,
    make_sundays,
    make_weekly_df,
)

SERIES_KEYS = ["place"]
ONE_TO_EIGHT = list(range(1, 9))
NEW_YEAR = parse_iso_date("2024-01-01")


def run_forecast(history_df, rule, horizon=3):
    inputs_df = recursion.build_calendar_forecast_inputs(
        history_df, SERIES_KEYS, HISTORY_LAG_CONFIG, horizon
    )
    return recursion.forecast_recursively(inputs_df, rule, HISTORY_LAG_CONFIG)


def collect_predictions(forecast_df):
    return [
        prediction
        for _, prediction in collect_sorted_rows(forecast_df, "step", "prediction")
    ]


@pytest.fixture
def weather_outlooks(spark):
    """Build forecast inputs from eight observed weeks and three future weeks with a gap and placeholder counts."""
    weeks = make_sundays("2023-11-12", 12)
    history_rows = [
        ("a", week, cases, 0.0, 0.0, 0.0)
        for week, cases in zip(weeks, ONE_TO_EIGHT, strict=False)
    ]
    future_rows = [
        ("a", weeks[n], 99, 99.0, rain, 20.0)
        for n, rain in ((8, 2.0), (9, 4.0), (11, 0.0))
    ]
    columns = [
        "place",
        "week_end",
        "cases",
        "cases_lag_1",
        "rain_mm",
        "temp_mean_lag_2",
    ]
    return recursion.build_feature_forecast_inputs(
        spark.createDataFrame(future_rows + history_rows, columns),
        SERIES_KEYS,
        CLIMATE_LAG_CONFIG,
        NEW_YEAR,
    )


def test_predictions_feed_into_subsequent_rolling_means(spark):
    forecast_df = run_forecast(
        make_weekly_df(spark, a=[50, *ONE_TO_EIGHT]),
        lambda features: features["cases_mean_4"],
    )
    assert collect_predictions(forecast_df) == [6.5, 6.875, 7.09375]


def test_lag_features_use_clipped_predictions(spark):
    forecast_df = run_forecast(
        make_weekly_df(spark, a=ONE_TO_EIGHT),
        recursion.make_linear_rule({"cases_lag_1": -1}, intercept=5),
    )
    assert collect_predictions(forecast_df) == [0, 5, 0]


def test_first_step_features_match_training_features(spark):
    observed_df = make_weekly_df(
        spark, "2023-10-29", a=[3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    )
    first_step_df = run_forecast(
        before(observed_df, NEW_YEAR), lambda features: F.lit(0), horizon=1
    )
    training_df = build_history_feature_table(observed_df, SERIES_KEYS).filter(
        F.col("week_end") > NEW_YEAR
    )
    assert (
        collect_sorted_rows(first_step_df, "week_end", *HISTORY_FEATURES)
        == collect_sorted_rows(training_df, "week_end", *HISTORY_FEATURES)
        != []
    )


def test_short_series_is_reported_and_excluded_from_forecast(spark):
    history_df = make_weekly_df(spark, long=ONE_TO_EIGHT, short=[1] * 7)
    assert collect_sorted_rows(
        run_forecast(history_df, lambda features: F.lit(1), horizon=1), "place"
    ) == [("long",)]
    assert collect_sorted_rows(
        recursion.find_short_series(
            history_df, SERIES_KEYS, HISTORY_LAG_CONFIG, NEW_YEAR
        )
    ) == [("short", 7)]


def test_forecast_overwrites_stored_case_lags_and_skips_missing_weeks(weather_outlooks):
    rule = recursion.make_linear_rule({"cases_lag_1": 0.5, "rain_mm": 1})
    assert collect_predictions(
        recursion.forecast_recursively(weather_outlooks, rule, CLIMATE_LAG_CONFIG)
    ) == [6, 7, 3.5]


def test_target_does_not_leak_into_forecast_rule(spark):
    inputs_df = recursion.build_rolling_forecast_inputs(
        make_weekly_df(spark, a=[1] * 9),
        SERIES_KEYS,
        HISTORY_LAG_CONFIG,
        parse_iso_date("2023-01-01"),
        1,
    )
    with pytest.raises(KeyError, match="cases"):
        recursion.forecast_recursively(
            inputs_df, lambda features: features["cases"], HISTORY_LAG_CONFIG
        )


def test_projection_accepts_custom_rule_and_horizon(spark, awkward_data):
    forecast_df = recursive_history_projection(
        spark, awkward_data, lambda features: features["month"], horizon=2
    )
    assert {
        (row.step, row.prediction == row.week_end.month)
        for row in forecast_df.collect()
    } == {(1, True), (2, True)}
