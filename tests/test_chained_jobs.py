"""Test that downstream jobs can read each job's output table given only its path."""

import re

import pytest
from pyspark.errors import PySparkException

from feverline.models.settings import QUICK_BOOSTING
from feverline.plans import (
    comparisons,
    features,
    forecasts,
    ingest,
    sql,
    surveillance,
    weather,
)
from feverline.plans.inputs import InputTables
from feverline.sources.parquet import MissingInputError
from feverline.streaming.arrivals import FileStreamSource
from feverline.streaming.weather import maintain_daily_weather
from tests import made_up
from tests.made_up import (
    make_arrow_table,
    parse_iso_date,
    make_df,
    municipality,
    make_notification,
    make_response,
    collect_sorted_rows,
    write_file,
)
from tests.sql_check import run_sql

MUNICIPALITY_CODE = "100001"


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return InputTables(spark, awkward_data)


@pytest.fixture(scope="module")
def regional(spark, data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("regional"))
    ingest.ingest_extracts(
        spark, data.notifications(), None, data.municipalities(), path
    )
    return path


def test_features_from_streamed_weather_ignore_stale_fetches(
    spark, data, regional, tmp_path
):
    for response_id, (fetch_day, value) in enumerate([(1, 10.0), (3, 30.0), (2, 20.0)]):
        responses = [
            make_response(
                response_id, MUNICIPALITY_CODE, "2023-01-02", [value] * 140, fetch_day
            )
        ]
        write_file(
            tmp_path / f"landing/{response_id}.parquet",
            make_arrow_table("weather_responses", responses),
        )
    maintain_daily_weather(
        FileStreamSource(str(tmp_path / "landing"), files_per_batch=1),
        data.municipalities(),
        str(tmp_path),
    )
    inputs = regional, str(tmp_path / "daily_weather"), data.municipalities()
    features_df = features.build_climate_features(
        spark, *inputs, str(tmp_path / "features")
    ).table
    assert collect_sorted_rows(features_df, "temp_mean", "rain_mm") == [(30, 210)] * 12


def test_ingest_merge_and_stream_apply_utc_offset_consistently(spark, data, tmp_path):
    source_path = write_file(
        tmp_path / "a.parquet",
        make_arrow_table(
            "weather_responses",
            [make_response(1, MUNICIPALITY_CODE, "2024-01-02", [1.0])],
        ),
    )
    municipalities_df = data.municipalities()
    rejects_path = str(tmp_path / "rejects")
    tz_options = {"utc_offset_seconds": -4 * 3600}
    result_dfs = [
        weather.ingest_responses(
            spark,
            source_path,
            municipalities_df,
            str(tmp_path / "ingested"),
            rejects_path,
            **tz_options,
        ).table,
        weather.merge_responses(
            spark,
            source_path,
            municipalities_df,
            str(tmp_path / "merged"),
            rejects_path,
            **tz_options,
        ).table,
        maintain_daily_weather(
            FileStreamSource(source_path),
            municipalities_df,
            str(tmp_path / "streamed"),
            **tz_options,
        ),
    ]
    assert [collect_sorted_rows(df, "obs_date") for df in result_dfs] == [
        [(parse_iso_date("2024-01-01"),)]
    ] * 3


def test_forecast_reads_refreshed_features_by_path(spark, data, tmp_path):
    for name in ("notifications", "republished_notifications"):
        features.update_history_features(
            spark, data.path(name), data.municipalities(), str(tmp_path)
        )
    expected_features_df = spark.createDataFrame(
        run_sql(data.folder, sql.load_statement("refresh_history_features"))
    )
    actual, expected = (
        collect_sorted_rows(
            forecasts.forecast_from_history(
                spark, source, str(tmp_path / "out"), settings=QUICK_BOOSTING
            ).table
        )
        for source in (str(tmp_path / "features"), expected_features_df)
    )
    assert actual == expected != []


def test_strict_load_fails_on_malformed_date_and_preserves_existing_table(
    spark, regional, tmp_path
):
    target = str(tmp_path / "cases")
    outcomes = dict(
        collect_sorted_rows(
            ingest.load_cases(spark, regional, target, str(tmp_path / "aside")).report[
                "outcomes"
            ]
        )
    )
    assert outcomes["quarantined"] == 12
    with pytest.raises(PySparkException, match="malformed date '.+'"):
        ingest.load_cases(spark, regional, target)
    assert spark.read.parquet(target).count() == outcomes["loaded"]


def test_municipality_dashboard_matches_filtered_full_dashboard(
    spark, data, regional, tmp_path
):
    all_rows = collect_sorted_rows(
        surveillance.publish_dashboard(spark, regional, str(tmp_path)).table
    )
    for code in ("100003", "600001", "999999"):
        filtered_df = surveillance.publish_dashboard(
            spark, regional, str(tmp_path), code
        ).table
        assert collect_sorted_rows(filtered_df) == [
            row for row in all_rows if row[1] == code
        ]
    with pytest.raises(MissingInputError, match="nowhere"):
        surveillance.publish_dashboard(spark, f"{regional}-nowhere", str(tmp_path))
    with pytest.raises(ValueError, match="regional case table"):
        surveillance.publish_dashboard(spark, data.path("notifications"), str(tmp_path))


def test_saved_forecast_review_matches_hand_calculated_totals(spark, data, tmp_path):
    forecast_rows = made_up.forecast("busy", "v1", "2024-01-07", [1.5, 2.0, 4.0])
    forecast_rows += made_up.forecast("short", "v1", "2024-01-07", [3.0])
    forecast_path = write_file(
        tmp_path / "forecast.parquet",
        make_arrow_table("filed_forecasts", forecast_rows),
    )
    history_df = made_up.make_weekly_df(
        spark, "2023-12-31", busy=[7, 9], constant=[1]
    ).withColumnRenamed("place", "health_region")
    extract_df = make_df(
        spark,
        "notifications",
        [
            make_notification(MUNICIPALITY_CODE, f"2024-01-{n}", 2024)
            for n in (10, 11, 12, 25)
        ],
    )
    assert collect_sorted_rows(
        comparisons.review_forecast(
            spark, forecast_path, history_df, extract_df, data.municipalities()
        ).table
    ) == [
        ("busy", parse_iso_date("2023-12-31"), 7, None, None, 7.5, 4, 2, -3.0),
        ("busy", parse_iso_date("2024-01-07"), None, 1.5, None, 7.5, 4, 2, -3.0),
        ("busy", parse_iso_date("2024-01-14"), None, 2.0, 3, 7.5, 4, 2, -3.0),
        ("busy", parse_iso_date("2024-01-21"), None, 4.0, 0, 7.5, 4, 2, -3.0),
        ("busy", parse_iso_date("2024-01-28"), None, None, 1, 7.5, 4, 2, -3.0),
        ("short", parse_iso_date("2024-01-07"), None, 3.0, None, 3.0, None, 0, None),
    ]
    with pytest.raises(MissingInputError, match="nowhere"):
        comparisons.review_forecast(
            spark,
            str(tmp_path / "nowhere"),
            history_df,
            extract_df,
            data.municipalities(),
        )


def test_query_writes_full_list_of_skipped_series(spark, tmp_path, caplog):
    codes = [str(100_000 + i) for i in range(30)]
    data_dir = made_up.write_data_dir(
        tmp_path,
        municipalities=[municipality(code, "north") for code in codes],
        notifications=[make_notification(code, "2023-03-01") for code in codes],
    )
    assert forecasts.recursive_history_projection(spark, data_dir).isEmpty()
    path = re.search(
        r"too few weeks to forecast: 30 in all, listed in (\S+)", caplog.text
    )[1]
    assert collect_sorted_rows(spark.read.parquet(path)) == [
        (code, 1) for code in codes
    ]
