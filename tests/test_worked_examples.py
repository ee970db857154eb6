"""Tests for reports on small datasets with hand-calculated expected results."""

from feverline.plans import comparisons, delays, features, surveillance, weather
from feverline.season import Season
from tests.made_up import (
    NAN,
    parse_iso_date,
    days,
    forecast,
    municipality,
    make_notification,
    make_reading,
    collect_sorted_rows,
    write_data_dir,
)

A = "100001"
B = "100002"
C = "100003"
D = "100004"
NORTH_MUNICIPALITIES = [municipality(code, "north") for code in (A, B, C, D)]


def test_nowcast_scales_known_counts_by_historical_completeness(spark, tmp_path):
    # The week ending 2023-03-05 was 25% complete at week end, 50% after one week and 100% after two.
    date_pairs = [
        ("2023-03-01", entry_date)
        for entry_date in ("2023-03-05", "2023-03-12", "2023-03-13", "2023-03-19")
    ]
    date_pairs += [("2024-04-24", "2024-04-28")] * 3 + [
        ("2024-04-24", "2024-04-29"),
        ("2024-04-17", "2024-04-25"),
    ]
    cases = [
        make_notification(A, notification_date, dt_digita=entry_date)
        for notification_date, entry_date in date_pairs
    ]
    nowcast_df = delays.nowcast_recent_weeks(
        spark,
        write_data_dir(
            tmp_path, municipalities=NORTH_MUNICIPALITIES, notifications=cases
        ),
    )
    assert collect_sorted_rows(
        nowcast_df, "age_weeks", "known_cases", "completeness", "estimate"
    ) == [
        (0, 3, 0.25, 12),
        (1, 1, 0.5, 2),
        *[(age, 0, 1, 0) for age in range(2, 8)],
    ]


def test_weather_gaps_merge_missing_and_incomplete_days(spark, tmp_path):
    readings = [
        make_reading(A, obs_date)
        for obs_date in days("2023-01-03", "2023-03-03")
        + days("2023-03-08", "2024-12-30")
    ]
    readings += [
        make_reading(A, parse_iso_date("2023-03-05"), rain_mm=NAN),
        make_reading(A, parse_iso_date("2023-06-01"), None),
    ]
    data_dir = write_data_dir(
        tmp_path, municipalities=NORTH_MUNICIPALITIES[:1], weather_daily=readings
    )
    assert collect_sorted_rows(
        weather.weather_gaps(spark, data_dir, Season(2024, 2023)),
        "first_day",
        "last_day",
        "gap_days",
    ) == [
        (parse_iso_date("2023-01-01"), parse_iso_date("2023-01-02"), 2),
        (parse_iso_date("2023-03-04"), parse_iso_date("2023-03-07"), 4),
        (parse_iso_date("2024-12-31"), parse_iso_date("2024-12-31"), 1),
    ]


def test_weather_anomaly_baseline_uses_same_iso_week(spark, tmp_path):
    week_10_weather = {
        "2022-03-09": (20.0, 2.0),
        "2023-03-08": (24.0, 6.0),
        "2024-03-06": (25.0, 1.0),
    }
    readings = [
        make_reading(A, parse_iso_date(obs_date), temp_mean=temperature, rain_mm=rain)
        for obs_date, (temperature, rain) in week_10_weather.items()
    ]
    readings.append(make_reading(A, parse_iso_date("2023-03-15"), 99.0))
    data_dir = write_data_dir(
        tmp_path, municipalities=NORTH_MUNICIPALITIES, weather_daily=readings
    )
    assert collect_sorted_rows(weather.weather_anomalies(spark, data_dir)) == [
        ("north", parse_iso_date("2024-03-10"), 25, 22, 3, 1, 4, -3)
    ]


def test_alert_requires_forecast_above_upper_quartile_for_same_week(spark, tmp_path):
    # Week 10 had 1 and 5 cases, giving an upper quartile of 4. Week 11 had 0 and 4, giving 3.
    cases = [
        make_notification(A, notification_date)
        for notification_date in ["2022-03-09"]
        + ["2023-03-08"] * 5
        + ["2023-03-15"] * 4
    ]
    forecasts = forecast("north", "v2", "2024-03-10", [4.0, 3.5])
    data_dir = write_data_dir(
        tmp_path,
        municipalities=NORTH_MUNICIPALITIES,
        notifications=cases,
        filed_forecasts=forecasts,
    )
    assert collect_sorted_rows(comparisons.outbreak_risk_alerts(spark, data_dir)) == [
        ("north", parse_iso_date("2024-03-17"), 3.5, 3, 2)
    ]


def test_hotspots_are_top_municipalities_in_earliest_peak_week(spark, tmp_path):
    cases = [
        make_notification(code, "2023-03-01") for code in [D] * 5 + [C, B] * 2 + [A]
    ]
    data_dir = write_data_dir(
        tmp_path,
        municipalities=NORTH_MUNICIPALITIES,
        notifications=cases + [make_notification(A, "2023-04-01")] * 10,
    )
    assert collect_sorted_rows(
        surveillance.peak_week_hotspots(spark, data_dir),
        "place",
        "peak_week",
        "municipality",
        "share",
    ) == [
        (1, parse_iso_date("2023-03-05"), D, 0.5),
        (2, parse_iso_date("2023-03-05"), B, 0.2),
        (3, parse_iso_date("2023-03-05"), C, 0.2),
    ]


def test_forecast_readiness_reports_status_per_region(spark, tmp_path):
    # There are 16 weeks from 2023-09-11 to year end; the first 8 are only used to populate the lag features.
    dates_by_region = {
        "ready": days("2023-09-11", "2024-01-14"),
        "short_history": days("2023-09-18", "2024-01-14"),
        "no_future": days("2023-09-11", "2023-12-31"),
        "not_consecutive": days("2023-09-11", "2023-12-31")
        + days("2024-01-08", "2024-01-14"),
    }
    region_by_code = dict(zip((A, B, C, D), dates_by_region, strict=True))
    data_dir = write_data_dir(
        tmp_path,
        municipalities=[municipality(*pair) for pair in region_by_code.items()],
        weather_daily=[
            make_reading(code, obs_date)
            for code, region in region_by_code.items()
            for obs_date in dates_by_region[region]
        ],
    )
    readiness_df = features.forecast_readiness(spark, data_dir)
    assert collect_sorted_rows(
        readiness_df.filter("health_region = status"),
        "status",
        "training_weeks",
        "future_weeks",
    ) == [
        ("no_future", 8, 0),
        ("not_consecutive", 8, 1),
        ("ready", 8, 2),
        ("short_history", 7, 2),
    ]


def test_weekly_comparison_is_sorted_by_region_and_week(spark, sample_data):
    sort_keys = [
        row[:2]
        for row in comparisons.compare_models_weekly(spark, sample_data).collect()
    ]
    assert (
        sort_keys == sorted(sort_keys) and len({region for region, _ in sort_keys}) > 1
    )
