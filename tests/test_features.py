from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feverline.operators import features, weather
from feverline.plans.features import (
    build_climate_features,
    build_history_features,
    update_history_features,
)
from feverline.plans.inputs import InputTables
from feverline.season import Season
from feverline.sources.parquet import MissingInputError
from tests.made_up import (
    NAN,
    parse_iso_date,
    make_df,
    municipality,
    make_notification,
    make_reading,
    collect_sorted_rows,
    make_sundays,
    make_weekly_df,
)


def test_lags_and_rolling_means_exclude_current_week(spark):
    features_df = features.build_history_feature_table(
        make_weekly_df(spark, long=list(range(1, 11)), short=[1] * 8), ["place"]
    )
    assert collect_sorted_rows(
        features_df, "place", "cases", *features.HISTORY_LAG_CONFIG.names
    ) == [
        ("long", 9, 8, 7, 6, 5, 1, 6.5, 4.5),
        ("long", 10, 9, 8, 7, 6, 2, 7.5, 5.5),
    ]


def test_weather_is_averaged_across_municipalities_before_weekly_rollup(spark):
    monday = parse_iso_date("2024-01-01")
    tuesday = parse_iso_date("2024-01-02")
    rows = [
        make_reading("a", monday, temp_max=30, rain_mm=10),
        make_reading("b", monday, temp_max=34, rain_mm=0),
        make_reading("a", tuesday, temp_max=31, rain_mm=4),
        make_reading("b", tuesday, temp_max=NAN, rain_mm=8),
    ]
    weekly_df = weather.aggregate_readings_to_weekly(
        make_df(spark, "weather_daily", rows), []
    )
    assert collect_sorted_rows(weekly_df, "temp_max", "rain_mm", "day_count") == [
        (32, 11, 2)
    ]


def test_missing_weather_drops_week_and_rows_with_dependent_lags(spark):
    calendar = make_sundays("2023-01-01", 20)
    readings_df = make_df(
        spark,
        "weather_daily",
        [make_reading("a", week) for week in calendar if week != calendar[9]],
    )
    weekly_df = weather.join_weather_and_cases(
        weather.aggregate_readings_to_weekly(readings_df, []),
        make_weekly_df(spark, a=[1]).drop("place"),
        [],
    )
    assert collect_sorted_rows(
        weekly_df.filter(F.col("week_end") == calendar[9]),
        "rain_mm",
        "humidity",
        "cases",
    ) == [(0, None, 0)]
    feature_weeks = collect_sorted_rows(
        features.build_climate_feature_table(weekly_df, [], calendar[0], calendar[-1]),
        "week_end",
    )
    assert [calendar.index(week) + 1 for (week,) in feature_weeks] == [
        9,
        11,
        15,
        16,
        17,
        19,
        20,
    ]


def test_feature_job_overwrites_table_and_reports_dropped_rows(
    spark, awkward_data, tmp_path
):
    regional_df = InputTables(spark, awkward_data).regional()
    target = str(tmp_path / "features")
    build_history_features(spark, regional_df, target, season=Season(2021))
    result = build_history_features(spark, regional_df, target)
    assert (
        result.report["notifications"].items()
        >= {"malformed_date": 12, "missing_date": 6}.items()
    )
    output_df = spark.read.parquet(target)
    assert (
        output_df.count()
        == output_df.distinct().count()
        == result.report["weeks"].first().rows
    )


def test_strict_feature_job_fails_on_malformed_date(spark, awkward_data, tmp_path):
    with pytest.raises(PySparkException, match="malformed date"):
        build_history_features(
            spark,
            InputTables(spark, awkward_data).regional(),
            str(tmp_path / "out"),
            strict=True,
        )


def test_rejects_national_extract_as_regional_table(spark, awkward_data, tmp_path):
    with pytest.raises(PySparkException, match="expected the regional case table"):
        build_history_features(
            spark, InputTables(spark, awkward_data).path("notifications"), str(tmp_path)
        )


def test_missing_input_error_includes_path(spark, awkward_data, tmp_path):
    data = InputTables(spark, awkward_data)
    with pytest.raises(MissingInputError, match="no-weather"):
        build_climate_features(
            spark,
            data.regional(),
            str(tmp_path / "no-weather"),
            data.municipalities(),
            "unused",
        )


def test_update_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    municipalities_df = make_df(
        spark,
        "municipalities",
        [municipality("100001", "a"), municipality("200001", "b")],
    )
    weeks = make_sundays("2022-10-02", 24)
    original = [
        make_notification(code, week, week.year)
        for code in ("100001", "200001")
        for week in weeks
    ]
    republished = [
        *[
            make_notification("100001", week)
            for week in (*weeks[13:], weeks[-1], weeks[-1] + timedelta(7))
        ],
        *[make_notification("200001", week) for week in weeks[13:-2]],
    ]

    def run_update(rows):
        return update_history_features(
            spark,
            make_df(spark, "notifications", rows),
            municipalities_df,
            str(tmp_path),
        )

    assert collect_sorted_rows(run_update(original).report["changes"]) == [
        ("added", 32)
    ]
    first_run = run_update(republished)
    assert collect_sorted_rows(first_run.report["changes"]) == [
        ("added", 1),
        ("changed", 1),
        ("removed", 2),
    ]
    files_before = sorted((tmp_path / "features").rglob("*"))
    second_run = run_update(republished)
    assert sorted((tmp_path / "features").rglob("*")) == files_before
    assert collect_sorted_rows(second_run.table.drop("status")) == collect_sorted_rows(
        first_run.table.drop("status")
    )
    assert collect_sorted_rows(second_run.table, "status") == [("same",)] * 31
