"""Compare newly generated and stored forecasts with actual notified cases."""

from pyspark.sql import DataFrame, SparkSession

from feverline.columns import REGION_KEYS, CLIMATE_LABEL, HISTORY_LABEL
from feverline.operators import comparison, evaluation
from feverline.operators.cases import weeks_with_cases
from feverline.operators.series import before, filter_weeks_between
from feverline.plans.features import history_features
from feverline.plans.forecasts import forecast_from_history
from feverline.plans.inputs import InputTables
from feverline.plans.surveillance import build_actuals, regional_actuals
from feverline.reporting import JobResult, finish_job
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources.landing import read_forecasts
from feverline.sources.parquet import Source, read_table
from feverline.sources.workspace import new_scratch_path


def compare_forecasts(
    spark: SparkSession,
    extract: Source,
    municipalities: Source,
    history_forecast: Source,
    climate_forecast: Source,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Compare two stored forecasts with actuals from the year's national extract. All three inputs are required."""
    forecasts = read_forecasts(
        spark, {HISTORY_LABEL: history_forecast, CLIMATE_LABEL: climate_forecast}
    )
    actuals = build_actuals(spark, extract, municipalities, season.year).table
    errors = evaluation.errors(
        comparison.join_common_weeks(actuals, forecasts, REGION_KEYS), ["model"]
    )
    return finish_job(
        "comparison",
        align_actuals_and_forecasts(actuals, forecasts, season),
        errors=errors,
    )


def total_forecasts(
    spark: SparkSession, history_forecast: Source, climate_forecast: Source
) -> JobResult:
    """Compute per-region totals for two stored forecasts. A missing forecast is reported and skipped."""
    sources = {HISTORY_LABEL: history_forecast, CLIMATE_LABEL: climate_forecast}
    return finish_job(
        "forecast totals",
        comparison.sum_forecasts_by_model(
            read_forecasts(spark, sources, True), REGION_KEYS
        ),
    )


def review_forecast(
    spark: SparkSession,
    forecast: Source,
    features: Source,
    extract: Source,
    municipalities: Source,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Combine a stored forecast with the history from its feature table and the year's actuals, without retraining.

    Each region's rows also include both season totals and ``gap``, actual minus predicted cases over common weeks.
    """
    predictions = read_forecasts(spark, {HISTORY_LABEL: forecast})
    history = before(read_table(spark, features), season.start)
    actuals = build_actuals(spark, extract, municipalities, season.year).table
    table = comparison.projection_with_totals(
        history, predictions, actuals, REGION_KEYS
    )
    return finish_job(
        "forecast review",
        table,
        gaps=comparison.compare_common_week_totals(actuals, predictions, REGION_KEYS),
    )


def validate_fresh_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Generate a new history forecast, read it back, and combine it with its training history and the actuals."""
    tables = InputTables(spark, data_dir)
    features = history_features(spark, data_dir, season)
    forecast = new_scratch_path(spark, "history-forecast")
    forecast_from_history(spark, features, forecast, season=season)
    return review_forecast(
        spark,
        forecast,
        features,
        tables.notifications(),
        tables.municipalities(),
        season,
    ).table


def align_actuals_and_forecasts(
    actuals: DataFrame, forecasts: DataFrame, season: Season
) -> DataFrame:
    """Join the forecast year's weekly actuals to both models' predictions, sorted by region and week."""
    season_actuals = filter_weeks_between(actuals, season.start, season.end)
    joined = comparison.join_model_predictions(
        season_actuals, forecasts, REGION_KEYS, (HISTORY_LABEL, CLIMATE_LABEL)
    )
    return joined.orderBy(*REGION_KEYS, "week_end")


def compare_models_weekly(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Join each region's weekly actuals to the stored history and climate forecasts."""
    tables = InputTables(spark, data_dir)
    return align_actuals_and_forecasts(
        tables.series([season.year]), tables.filed_forecasts(), season
    )


def forecast_gap_report(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return actual minus predicted cases per region for the history model, over common weeks only."""
    forecast = InputTables(spark, data_dir).filed_forecasts(HISTORY_LABEL)
    return comparison.compare_common_week_totals(
        regional_actuals(spark, data_dir, season), forecast, REGION_KEYS
    )


def actual_and_forecast_totals(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return season totals and week counts for the actuals and the history forecast.

    The weeks are not aligned; use ``forecast_gap_report`` for a like-for-like difference.
    """
    tables = InputTables(spark, data_dir)
    return comparison.compare_full_period_totals(
        tables.series([season.year]), tables.filed_forecasts(HISTORY_LABEL), REGION_KEYS
    )


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season total, weeks covered and display text for each stored forecast."""
    return comparison.sum_forecasts_by_model(
        InputTables(spark, data_dir).filed_forecasts(), REGION_KEYS
    )


def forecast_errors(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compute error metrics for the stored forecasts and rank the models within each region.

    Each model is evaluated on the weeks it shares with the actuals, including weeks with zero cases.
    """
    tables = InputTables(spark, data_dir)
    joined = comparison.join_common_weeks(
        tables.series([season.year]), tables.filed_forecasts(), REGION_KEYS
    )
    return evaluation.rank_models(joined, REGION_KEYS)


def forecast_peaks(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compare each model's predicted peak with the actual peak, including how many weeks early it was."""
    tables = InputTables(spark, data_dir)
    actuals = weeks_with_cases(tables.tally([season.year]), REGION_KEYS)
    return comparison.compare_peaks(actuals, tables.filed_forecasts(), REGION_KEYS)


def averted_cases(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Estimate weekly and cumulative cases averted by mosquito control as the climate forecast minus actuals.

    This is a rough estimate: the difference also includes forecast error and unreported cases.
    """
    tables = InputTables(spark, data_dir)
    actuals = filter_weeks_between(
        tables.series([season.year]), season.start, season.end
    )
    return comparison.compute_averted_cases(
        actuals, tables.filed_forecasts(CLIMATE_LABEL), REGION_KEYS
    )


def history_with_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Append each region's history forecast to its observed weekly series."""
    tables = InputTables(spark, data_dir)
    observed = before(tables.series(season.history_years), season.start)
    return comparison.append_forecast(
        observed, tables.filed_forecasts(HISTORY_LABEL), REGION_KEYS
    )


def outbreak_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    quantile: float = 0.75,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Return weeks where the climate forecast exceeds the given quantile of historical counts for that ISO week."""
    tables = InputTables(spark, data_dir)
    history = tables.series(season.history_years)
    forecast = tables.filed_forecasts(CLIMATE_LABEL)
    return comparison.find_weeks_above_quantile(
        history, forecast, REGION_KEYS, quantile
    )
