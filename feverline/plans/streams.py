"""Streaming jobs that read the standard tables of a data folder.

Without ``target``, a stream starts from scratch. With it, the stream resumes there and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from feverline.columns import WEATHER_MEASURES
from feverline.plans.inputs import InputTables
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources.workspace import new_scratch_path
from feverline.streaming import notifications, weather
from feverline.streaming.arrivals import FileStreamSource


def stream_ingest_notifications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append monitored rows from incoming extract files with exactly-once semantics."""
    return notifications.append_monitored(
        *_prepare_stream_args(spark, data_dir, "notifications", target)
    )


def stream_weekly_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain weekly case counts per municipality, including arbitrarily late notifications."""
    return notifications.maintain_weekly_counts(
        *_prepare_stream_args(spark, data_dir, "notifications", target)
    )


def stream_late_notifications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain counts of on-time and late entries per region and week, and store late entries for follow-up."""
    return notifications.maintain_lateness(
        *_prepare_stream_args(spark, data_dir, "notifications", target)
    )


def stream_municipality_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Republish the dashboard KPIs for the municipalities affected by each micro-batch."""
    return notifications.maintain_headline_figures(
        *_prepare_stream_args(spark, data_dir, "notifications", target)
    )


def stream_forecast_breaches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Maintain one alert row per model, region and week whose running count exceeds the prediction."""
    forecasts = InputTables(spark, data_dir).filed_forecasts()
    return notifications.maintain_breaches(
        *_prepare_stream_args(spark, data_dir, "notifications", target),
        forecasts,
        season.year
    )


def stream_weather_responses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    utc_offset_seconds: int = 0,
) -> DataFrame:
    """Upsert responses into the daily weather table. A stale response never overwrites a newer one."""
    daily_df = weather.maintain_daily_weather(
        *_prepare_stream_args(spark, data_dir, "weather_responses", target),
        utc_offset_seconds
    )
    return daily_df.select("municipality", "obs_date", "response_id", *WEATHER_MEASURES)


def stream_weekly_weather(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain weekly weather per region as readings from its municipalities arrive at different times."""
    return weather.maintain_weekly_weather(
        *_prepare_stream_args(spark, data_dir, "weather_daily", target)
    )


def _prepare_stream_args(
    spark: SparkSession, data_dir: str, table: str, target: str | None
) -> tuple[FileStreamSource, DataFrame, str]:
    inputs = InputTables(spark, data_dir)
    return (
        FileStreamSource(inputs.path(table)),
        inputs.municipalities(),
        target or new_scratch_path(spark, "stream"),
    )
