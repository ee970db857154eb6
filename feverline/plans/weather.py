"""Weather ingestion jobs, and daily and weekly aggregates per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import REGION_KEYS, WEATHER_MEASURES
from feverline.functions.numbers import nan_to_null
from feverline.operators import responses, sketches, weather
from feverline.operators.cases import weeks_with_cases
from feverline.operators.layouts import conform_to_schema
from feverline.operators.series import count_rows, filter_weeks_between
from feverline.plans.inputs import InputTables
from feverline.reporting import JobResult, finish_job, log
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources import schemas
from feverline.sources.parquet import Source, read_table, write_table
from feverline.sources.workspace import new_scratch_path
from feverline.streaming.weather import daily_weather_table

EXTREME_MEASURES = ("temp_max", "rain_mm")
EXTREME_QUANTILES = {"p50": 0.5, "p95": 0.95}


def ingest_responses(
    spark: SparkSession,
    source: Source,
    municipalities: Source,
    target: str,
    rejects: str,
    utc_offset_seconds: int = 0,
) -> JobResult:
    """Write one row per valid response and day to ``target``, and invalid responses to ``rejects``.

    If no response is valid, ``target`` is left unchanged, so a failed fetch cannot overwrite existing data.
    """
    validated_df, reject_counts = _set_rejects_aside(
        spark, source, municipalities, rejects
    )
    daily_df = responses.daily_rows(validated_df, utc_offset_seconds).drop("fetched_at")
    if daily_df.isEmpty():
        log.warning("no usable weather response; %s is left as it is", target)
    else:
        daily_df = write_table(daily_df, target)
    return finish_job(
        "weather ingest",
        daily_df,
        daily_rows=count_rows(daily_df),
        rejected=reject_counts,
    )


def merge_responses(
    spark: SparkSession,
    source: Source,
    municipalities: Source,
    target: str,
    rejects: str,
    initial: Source | None = None,
    utc_offset_seconds: int = 0,
) -> JobResult:
    """Upsert responses into the daily weather table at ``target``, seeding it from ``initial`` on the first run.

    The latest fetch replaces all existing rows for its municipality and day. Only the affected years are rewritten.
    """
    table = daily_weather_table(spark, target)
    if initial is not None and not table.exists():
        initial_df = conform_to_schema(
            read_table(spark, initial, schemas.WEATHER_DAILY), table.schema
        )
        table.replace(
            initial_df.withColumns(
                {name: nan_to_null(F.col(name)) for name in WEATHER_MEASURES}
            )
        )
    validated_df, reject_counts = _set_rejects_aside(
        spark, source, municipalities, rejects
    )
    upserted_df = table.upsert(
        responses.deduplicate_by_latest_fetch(
            responses.daily_rows(validated_df, utc_offset_seconds)
        )
    )
    return finish_job(
        "weather merge",
        table.read(),
        fetched_days=count_rows(upserted_df),
        rejected=reject_counts,
    )


def ingest_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed weather responses as daily rows. Overlapping responses are not deduplicated."""
    inputs = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "fetched-weather")
    rejects = new_scratch_path(spark, "rejected-responses")
    return ingest_responses(
        spark, inputs.weather_responses(), inputs.municipalities(), target, rejects
    ).table


def rejected_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid landed responses with their rejection reasons, so they can be refetched."""
    inputs = InputTables(spark, data_dir)
    validated_df = responses.validate_responses(
        inputs.weather_responses(), inputs.municipalities()
    )
    return responses.get_rejected_responses(validated_df).select(
        "response_id", "municipality", "start_epoch", "end_epoch", "reason"
    )


def upsert_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily weather with the landed responses upserted.

    ``response_id`` identifies each row's source response and is null for rows that no response updated.
    """
    inputs = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "daily-weather")
    rejects = new_scratch_path(spark, "rejected-responses")
    responses_df = inputs.weather_responses()
    municipalities_df = inputs.municipalities()
    return merge_responses(
        spark, responses_df, municipalities_df, target, rejects, inputs.weather_daily()
    ).table.drop("fetched_at")


def weather_gaps(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the date ranges that need a weather backfill, with the coordinates to request."""
    inputs = InputTables(spark, data_dir)
    return weather.find_coverage_gaps(
        inputs.weather_daily(),
        inputs.municipalities(),
        season.history_start,
        season.end,
    )


def regional_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily weather, averaged across its municipalities."""
    return weather.compute_daily_means(
        InputTables(spark, data_dir).readings(), REGION_KEYS
    )


def weekly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate regional weather to the weekly calendar of the case series, including weeks without readings."""
    weekly_df = weather.aggregate_readings_to_weekly(
        InputTables(spark, data_dir).readings(), REGION_KEYS
    )
    return weather.build_weather_series(weekly_df, REGION_KEYS)


def weather_case_weeks(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Join weekly regional weather and cases, before adding lags or dropping incomplete weeks.

    Includes every week in the date range of either input. Missing case counts become 0; missing weather stays null.
    """
    inputs = InputTables(spark, data_dir)
    weekly_cases = weeks_with_cases(inputs.tally(season.history_years), REGION_KEYS)
    joined_df = weather.join_weather_and_cases(
        weather.aggregate_readings_to_weekly(inputs.readings(), REGION_KEYS),
        weekly_cases,
        REGION_KEYS,
    )
    return filter_weeks_between(joined_df, season.history_start, season.end)


def weather_anomalies(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compute weekly temperature and rainfall anomalies to show how unusual the forecast year is.

    An anomaly is the observed value minus the region's mean for the same ISO week over the history years.
    """
    readings = weather.filter_readings_for_weeks(
        InputTables(spark, data_dir).readings(), season.history_start, season.end
    )
    return weather.compute_anomalies(
        weather.aggregate_readings_to_weekly(readings, REGION_KEYS), REGION_KEYS, season
    )


def approx_weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 of daily maximum temperature and rainfall per region and month, as alert thresholds."""
    readings = InputTables(spark, data_dir).readings()
    return sketches.estimate_monthly_quantiles(
        readings, REGION_KEYS, EXTREME_MEASURES, EXTREME_QUANTILES
    )


def _set_rejects_aside(
    spark: SparkSession, source: Source, municipalities: Source, rejects: str
) -> tuple[DataFrame, DataFrame]:
    """Write invalid responses to ``rejects``. Return the validation results and the reject count per reason."""
    validated_df = responses.validate_responses(
        read_table(spark, source, schemas.WEATHER_RESPONSES),
        read_table(spark, municipalities, schemas.MUNICIPALITIES),
    )
    return validated_df, count_rows(
        write_table(responses.get_rejected_responses(validated_df), rejects), ["reason"]
    )
