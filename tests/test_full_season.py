import pytest

from feverline.models import per_series
from feverline.plans import full_season, sql
from feverline.season import Season
from feverline.sources.catalog import Catalog
from feverline.sources.parquet import MissingInputError
from tests import made_up
from tests.made_up import make_notification, collect_sorted_rows
from tests.sql_check import assert_same_table, run_sql

PREDICTION_COLUMNS = ("health_region", "week_end", "v1_prediction", "v2_prediction")


def run(spark, data_dir, output_dir):
    input_paths = map(
        Catalog(spark, data_dir).path,
        ("notifications", "municipalities", "weather_daily"),
    )
    return full_season.run_season(spark, *input_paths, str(output_dir))


@pytest.fixture(scope="module")
def unbroken(spark, awkward_data):
    return full_season.season_run(spark, awkward_data)


def test_output_includes_weekly_actuals_and_both_forecasts(unbroken, awkward_data):
    columns = ["health_region", "week_end", "cases"]
    expected = run_sql(
        awkward_data, sql.load_statement("compare_models_weekly")
    ).select(columns)
    assert_same_table(unbroken.select(*columns), expected)
    assert set(
        collect_sorted_rows(
            unbroken.filter("health_region = 'constant'"), *PREDICTION_COLUMNS[2:]
        )
    ) == {(1.0, 1.0)}
    missing_weather_df = unbroken.filter(
        "health_region = 'busy' and v2_prediction is null and v1_prediction >= 0"
    )
    assert missing_weather_df.count() == 5


def test_interrupted_run_resumes_and_new_season_cases_do_not_change_predictions(
    spark, unbroken, tmp_path, monkeypatch
):
    tables = made_up.make_edge_case_tables()
    output_dir = tmp_path / "output"
    data_dir = made_up.write_data_dir(tmp_path / "data", **tables)

    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(full_season, "forecast_from_climate", raise_interrupted)
        run(spark, data_dir, output_dir)
    resumed = run(spark, data_dir, output_dir)
    assert resumed.report["stages_run"] == ["climate_forecast", "comparison"]
    assert collect_sorted_rows(resumed.table) == collect_sorted_rows(unbroken)

    tables["notifications"] += [
        make_notification("100001", raw_date, 2024)
        for raw_date in ("2024-01-10", "20231220")
    ] * 50
    made_up.write_data_dir(tmp_path / "data", **tables)
    updated_df = run(spark, data_dir, output_dir).table
    assert collect_sorted_rows(updated_df, *PREDICTION_COLUMNS) == collect_sorted_rows(
        unbroken, *PREDICTION_COLUMNS
    )
    assert (
        updated_df.groupBy().sum("cases").first()[0]
        == unbroken.groupBy().sum("cases").first()[0] + 50
    )


def test_stage_reports_missing_input_path(spark, awkward_data, tmp_path):
    catalog = Catalog(spark, awkward_data)
    missing_path = str(tmp_path / "no-weather")
    with pytest.raises(MissingInputError, match="no-weather"):
        full_season.run_season(
            spark,
            catalog.path("notifications"),
            catalog.path("municipalities"),
            missing_path,
            str(tmp_path),
        )


def test_empty_inputs_produce_empty_output(spark, empty_data):
    assert full_season.season_run(spark, empty_data).collect() == []


def test_season_requires_history_years():
    assert Season(2021).history_years == (2019, 2020)
    with pytest.raises(ValueError, match="history must start before"):
        Season(2019)


def test_both_season_models_use_compiled_boosting(
    spark, awkward_data, unbroken, monkeypatch
):
    monkeypatch.setattr(per_series, "boost", None)
    assert (
        collect_sorted_rows(full_season.season_run(spark, awkward_data))
        == collect_sorted_rows(unbroken)
        != []
    )
