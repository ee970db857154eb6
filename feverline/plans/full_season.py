"""Resumable end-to-end season pipeline, from raw tables to the final forecast comparison."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feverline.plans.comparisons import compare_forecasts
from feverline.plans.features import build_climate_features, build_history_features
from feverline.plans.forecasts import forecast_from_climate, forecast_from_history
from feverline.plans.ingest import ingest_extracts
from feverline.plans.inputs import InputTables
from feverline.plans.weather import merge_responses
from feverline.reporting import JobResult, finish_job
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources import files
from feverline.sources.parquet import (
    Source,
    compute_fingerprint,
    read_table,
    write_table,
)
from feverline.sources.workspace import new_scratch_path

# Completion marker in a stage's output directory, recording the season and input fingerprint.
INPUT_FINGERPRINT_FILE = "_made_from"


def run_season(
    spark: SparkSession,
    notifications: str,
    municipalities: str,
    weather_daily: str,
    output: str,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Write the regional table, both feature tables, both forecasts and the comparison under ``output``.

    Each stage reads the output of upstream stages. A stage is skipped if it already completed for the same season
    and input files, so an interrupted run resumes where it stopped and changed inputs always trigger a rerun.
    """
    stages_run = []

    def run_stage(name: str, job: Callable[..., object], **inputs: str) -> str:
        target = files.join(output, name)
        fingerprint_path = files.join(target, INPUT_FINGERPRINT_FILE)
        fingerprint = f"{season} {compute_fingerprint(spark, list(inputs.values()))}"
        if files.read_text_file(spark, fingerprint_path) != fingerprint:
            files.write_text_file(spark, fingerprint_path, "")
            job(spark, target=target, **inputs)
            files.write_text_file(spark, fingerprint_path, fingerprint)
            stages_run.append(name)
        return target

    def write_comparison(spark: SparkSession, target: str, **inputs: str) -> None:
        write_table(compare_forecasts(spark, season=season, **inputs).table, target)

    regional_path = run_stage(
        "regional_notifications",
        partial(ingest_extracts, years=season.history_years, keep_other_years=False),
        source=notifications,
        municipalities=municipalities,
    )
    history_features_path = run_stage(
        "history_features",
        partial(build_history_features, season=season),
        regional=regional_path,
    )
    climate_features_path = run_stage(
        "climate_features",
        partial(build_climate_features, season=season),
        regional=regional_path,
        weather_daily=weather_daily,
        municipalities=municipalities,
    )
    history_forecast_path = run_stage(
        "history_forecast",
        partial(forecast_from_history, season=season),
        features=history_features_path,
    )
    climate_forecast_path = run_stage(
        "climate_forecast",
        partial(forecast_from_climate, season=season),
        features=climate_features_path,
    )
    comparison_path = run_stage(
        "comparison",
        write_comparison,
        extract=notifications,
        municipalities=municipalities,
        history_forecast=history_forecast_path,
        climate_forecast=climate_forecast_path,
    )
    return finish_job(
        "season", read_table(spark, comparison_path), stages_run=stages_run
    )


def update_season(
    spark: SparkSession,
    municipalities: Source,
    output: str,
    responses: Sequence[Source] = (),
    extracts: Sequence[Source] = (),
    initial_weather: Source | None = None,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Load batches of weather responses and extracts into the tables under ``output``, in the order given.

    The climate feature table is then rebuilt from only the stored weather and cases. ``initial_weather`` seeds the
    weather table when the first batch is loaded. Loading a batch is idempotent.
    """
    weather_path, rejects_path, regional_path, features_path = (
        files.join(output, name)
        for name in (
            "weather_daily",
            "rejected_responses",
            "regional_notifications",
            "climate_features",
        )
    )
    for batch_number, batch in enumerate(responses, 1):
        batch_rejects_path = files.join(rejects_path, f"delivery={batch_number}")
        merge_responses(
            spark,
            batch,
            municipalities,
            weather_path,
            batch_rejects_path,
            initial_weather,
        )
    for batch in extracts:
        ingest_extracts(spark, batch, None, municipalities, regional_path)
    return build_climate_features(
        spark, regional_path, weather_path, municipalities, features_path, season=season
    )


def season_run(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Run the full pipeline from the raw tables and return each region's weekly actuals with both forecasts."""
    input_paths = map(
        InputTables(spark, data_dir).path,
        ("notifications", "municipalities", "weather_daily"),
    )
    return run_season(
        spark, *input_paths, new_scratch_path(spark, "season"), season
    ).table
