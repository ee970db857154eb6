"""Generate season forecasts using trained models or user-supplied rules."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import MUNICIPALITY_KEYS, REGION_KEYS, WEATHER_MEASURES, Keys
from feverline.functions.numbers import snap_to_zero
from feverline.models.model import TreeModel
from feverline.models.settings import (
    CLIMATE_BOOSTING,
    HISTORY_BOOSTING,
    POOLED_BOOSTING,
    POOLED_HISTORY_BOOSTING,
    BoostingConfig,
)
from feverline.models.training import fit
from feverline.operators import recursion, splits
from feverline.operators.cases import build_weekly_series
from feverline.operators.comparison import find_forecast_peaks
from feverline.operators.evaluation import compare_predictions
from feverline.operators.features import (
    CLIMATE_FEATURES,
    CLIMATE_LAG_CONFIG,
    HISTORY_FEATURES,
    HISTORY_LAG_CONFIG,
    WEATHER_LAGS,
    CaseLagConfig,
)
from feverline.operators.scenarios import (
    WEATHER_SCENARIOS,
    Scenario,
    coverage_of_bands,
    under_scenarios,
    with_bands,
    with_normal_weather,
)
from feverline.operators.series import before
from feverline.plans.features import (
    climate_features,
    history_features,
    municipality_climate_features,
)
from feverline.plans.inputs import (
    InputTables,
    count_weekly_with_audit,
    read_history_rows,
)
from feverline.plans.surveillance import regional_actuals
from feverline.reporting import JobResult, finish_job, warn_if_any
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources.parquet import Source, read_table, write_table
from feverline.sources.workspace import new_scratch_path, stage

NUM_TOP_CLIMATE_FEATURES = 15

# Heuristic rules for forecasting without a trained model.
MOMENTUM_RULE = recursion.make_linear_rule(
    {
        "cases_lag_1": 0.5,
        "cases_mean_4": 0.4,
        "cases_mean_8": 0.2,
        "cases_lag_8": -0.15,
        "week_sin": 0.5,
    }
)
# The intercept centers the temperature term at 26 degrees Celsius.
BREEDING_RULE = recursion.make_linear_rule(
    {
        "cases_lag_1": 0.5,
        "cases_lag_2": 0.2,
        "cases_lag_4": 0.1,
        "cases_lag_8": -0.05,
        "rain_mm_lag_4": 0.3,
        "temp_mean_lag_3": 2.0,
    },
    intercept=-2.0 * 26,
)


def forecast_from_history(
    spark: SparkSession,
    features: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = HISTORY_BOOSTING,
    horizon: int = recursion.HORIZON_WEEKS,
) -> JobResult:
    """Train on a history feature table and write a forecast for the ``horizon`` weeks after each series ends."""
    features_df = read_table(spark, features)
    model = _fit_history_model(features_df, keys, season.start, settings)
    forecast_inputs = recursion.build_calendar_forecast_inputs(
        before(features_df, season.start), keys, HISTORY_LAG_CONFIG, horizon
    )
    predictions = model.forecast(forecast_inputs, HISTORY_LAG_CONFIG)
    forecast = write_table(
        predictions.select(*keys, "week_end", *HISTORY_FEATURES, "prediction"), target
    )
    return finish_job(
        "history forecast",
        forecast,
        model,
        too_short_to_forecast=_check_short_series(
            features_df, keys, HISTORY_LAG_CONFIG, season.start
        ),
        peaks=find_forecast_peaks(forecast, keys),
    )


def forecast_from_climate(
    spark: SparkSession,
    features: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = CLIMATE_BOOSTING,
) -> JobResult:
    """Train on a climate feature table and write a forecast for its weeks in the forecast year.

    The forecast estimates outbreak potential conditional on the weather in the table.
    """
    features_df = read_table(spark, features)
    model, forecast_inputs = _prepare_climate_forecast(
        features_df, keys, season.start, settings
    )
    predictions = model.forecast(forecast_inputs, CLIMATE_LAG_CONFIG)
    return finish_job(
        "climate forecast",
        write_table(
            predictions.select(
                *keys, "week_end", *CLIMATE_LAG_CONFIG.names, "prediction"
            ),
            target,
        ),
        model,
        too_short_to_forecast=_check_short_series(
            features_df, keys, CLIMATE_LAG_CONFIG, season.start
        ),
        most_used_features=model.importance(NUM_TOP_CLIMATE_FEATURES),
    )


def forecast_from_normals(
    spark: SparkSession,
    features: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = CLIMATE_BOOSTING,
) -> JobResult:
    """Train the climate model and write a forecast for every week of the season using each series' climate normals.

    No data from the forecast year is used, so this can run before the season starts.
    """
    features_df = read_table(spark, features)
    normals = with_normal_weather(
        before(features_df, season.start), keys, season.start, season.end
    )
    model = fit(before(features_df, season.start), keys, CLIMATE_FEATURES, settings)
    predictions = model.forecast(
        recursion.build_feature_forecast_inputs(
            normals, keys, CLIMATE_LAG_CONFIG, season.start
        ),
        CLIMATE_LAG_CONFIG,
    )
    output_columns = (
        *keys,
        "week_end",
        *WEATHER_MEASURES,
        *WEATHER_LAGS,
        *CLIMATE_LAG_CONFIG.names,
        "prediction",
    )
    return finish_job(
        "preseason forecast",
        write_table(predictions.select(*output_columns), target),
        model,
        too_short_to_forecast=_check_short_series(
            features_df, keys, CLIMATE_LAG_CONFIG, season.start
        ),
    )


def project_history(
    spark: SparkSession,
    regional: Source,
    rule: recursion.ForecastRule = MOMENTUM_RULE,
    horizon: int = recursion.HORIZON_WEEKS,
    keys: Keys = MUNICIPALITY_KEYS,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Roll each series of a regional case table forward by a rule over the history features."""
    weekly_counts, audit = count_weekly_with_audit(
        read_history_rows(spark, regional, season), keys
    )
    series = build_weekly_series(weekly_counts, keys)
    forecast_inputs = recursion.build_calendar_forecast_inputs(
        before(series, season.start), keys, HISTORY_LAG_CONFIG, horizon
    )
    predictions = recursion.forecast_recursively(
        forecast_inputs, rule, HISTORY_LAG_CONFIG
    )
    return finish_job(
        "history projection",
        predictions.select(
            *keys,
            "step",
            "week_end",
            snap_to_zero(F.col("prediction")).alias("prediction"),
        ),
        notifications=audit,
        too_short_to_forecast=_check_short_series(
            series, keys, HISTORY_LAG_CONFIG, season.start
        ),
    )


def trace_early_stopping(
    spark: SparkSession,
    features: Source,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = POOLED_HISTORY_BOOSTING,
) -> JobResult:
    """Train the history model and return its learning curve and the model truncated at the best iteration."""
    model = _fit_history_model(
        read_table(spark, features), keys, season.start, settings
    )
    curve = model.learning_curve()
    return finish_job(
        "early stopping", curve, model, best=curve.filter("is_best").drop("is_best")
    )


def forecast_calendar(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return calendar features for the 53 weeks after each region's last observed week."""
    history = before(
        InputTables(spark, data_dir).series(season.history_years), season.start
    )
    return recursion.build_future_calendar(history, REGION_KEYS)


def history_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Forecast 53 weeks per region using only its case history.

    Each row includes the features used for its prediction. A region needs at least eight training rows.
    """
    features = history_features(spark, data_dir, season)
    target = new_scratch_path(spark, "history-forecast")
    return forecast_from_history(spark, features, target, season=season).table


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = POOLED_HISTORY_BOOSTING,
) -> DataFrame:
    """Return the pooled history model's training and validation error per iteration, up to early stopping."""
    features = history_features(spark, data_dir, season)
    return trace_early_stopping(spark, features, season=season, settings=settings).table


def climate_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Forecast each region's cases for every week of the season with complete weather data.

    Incomplete weeks are skipped and the rest treated as consecutive; ``forecast_readiness`` reports these gaps.
    """
    features = climate_features(spark, data_dir, season)
    target = new_scratch_path(spark, "climate-forecast")
    return forecast_from_climate(spark, features, target, season=season).table


def preseason_climate_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Forecast from each region's weekly climate normals, for use before the season's weather is known."""
    features = climate_features(spark, data_dir, season)
    target = new_scratch_path(spark, "preseason-forecast")
    return forecast_from_normals(spark, features, target, season=season).table


def preseason_forecast_errors(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compare weekly actuals with forecasts based on observed weather and on climate normals.

    Both forecasts use the same model. Only common weeks are compared, and each row includes its region's errors.
    """
    features = climate_features(spark, data_dir, season)
    join_keys = [*REGION_KEYS, "week_end"]
    model, observed_inputs = _prepare_climate_forecast(
        features, REGION_KEYS, season.start, CLIMATE_BOOSTING
    )
    normals = with_normal_weather(
        before(features, season.start), REGION_KEYS, season.start, season.end
    )
    normals_inputs = recursion.build_feature_forecast_inputs(
        normals, REGION_KEYS, CLIMATE_LAG_CONFIG, season.start
    )

    inputs_by_label = {"observed": observed_inputs, "usual": normals_inputs}
    joined = regional_actuals(spark, data_dir, season)
    for label, forecast_inputs in inputs_by_label.items():
        predictions = model.forecast(forecast_inputs, CLIMATE_LAG_CONFIG)
        joined = joined.join(
            predictions.select(
                *join_keys, F.col("prediction").alias(f"{label}_prediction")
            ),
            join_keys,
        )
    table, overall_errors = compare_predictions(
        joined, REGION_KEYS, list(inputs_by_label)
    )
    return finish_job("preseason errors", table, model, errors=overall_errors).table


def municipality_climate_forecast(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Forecast each municipality using a single climate model pooled across all municipalities."""
    features = municipality_climate_features(spark, data_dir, season)
    target = new_scratch_path(spark, "municipality-forecast")
    return forecast_from_climate(
        spark, features, target, MUNICIPALITY_KEYS, season, POOLED_BOOSTING
    ).table


def climate_feature_importance(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the climate models' top 15 features by split count, to show which lags matter."""
    train_df = before(climate_features(spark, data_dir, season), season.start)
    return fit(train_df, REGION_KEYS, CLIMATE_FEATURES, CLIMATE_BOOSTING).importance(
        NUM_TOP_CLIMATE_FEATURES
    )


def weather_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Scenario] = WEATHER_SCENARIOS,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Forecast each weather scenario: by default, observed weather, one degree warmer, and 20% more or less rain.

    All scenarios share one model, and each derives its case lags from its own predictions.
    """
    features = climate_features(spark, data_dir, season)
    model, forecast_inputs = _prepare_climate_forecast(
        features, REGION_KEYS, season.start, CLIMATE_BOOSTING
    )
    predictions = model.forecast(
        under_scenarios(forecast_inputs, scenarios), CLIMATE_LAG_CONFIG
    )
    return predictions.select(
        "scenario", *REGION_KEYS, "week_end", "cases_lag_1", "prediction"
    )


def outbreak_potential_bands(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.9,
    replayed_seasons: int = 2,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Return the climate forecast with a prediction interval (``lower``, ``upper``) for worst-case planning.

    The last ``replayed_seasons`` history years are each backtested with models trained only on earlier years.
    Interval widths are calibrated per quarter to contain the fraction ``coverage`` of those backtest weeks.
    """
    if replayed_seasons < 1:
        raise ValueError("the bands need at least one replayed season")
    # Treat each (region, season) pair as a separate series so that all models are fitted in one stage.
    years = [*season.history_years[-replayed_seasons:], season.year]
    season_col = F.col("season")
    keys = (*REGION_KEYS, "season")
    features = climate_features(spark, data_dir, season)
    season_features = features.withColumn("season", F.explode(F.lit(years))).filter(
        F.year("week_end") <= season_col
    )
    model, forecast_inputs = _prepare_climate_forecast(
        season_features,
        keys,
        F.make_date(season_col, F.lit(1), F.lit(1)),
        CLIMATE_BOOSTING,
    )
    predictions = stage(
        model.forecast(forecast_inputs, CLIMATE_LAG_CONFIG).select(
            *keys, "week_end", "step", "prediction"
        ),
        "bands",
    )
    backtest = predictions.filter(season_col < season.year).join(
        features, [*REGION_KEYS, "week_end"]
    )
    return with_bands(
        predictions.filter(season_col == season.year), backtest, REGION_KEYS, coverage
    )


def band_coverage(
    spark: SparkSession,
    data_dir: str,
    coverage: float = 0.9,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Compute the empirical coverage of the prediction intervals by region and forecast horizon."""
    intervals = outbreak_potential_bands(spark, data_dir, coverage, season=season)
    weekly_coverage = coverage_of_bands(
        intervals, regional_actuals(spark, data_dir, season), REGION_KEYS
    )
    overall_coverage = weekly_coverage.agg(
        F.avg(F.col("inside").cast("double")).alias("reached"),
        F.lit(coverage).alias("aimed_at"),
    )
    return finish_job("band coverage", weekly_coverage, coverage=overall_coverage).table


def recursive_history_projection(
    spark: SparkSession,
    data_dir: str,
    rule: recursion.ForecastRule = MOMENTUM_RULE,
    horizon: int = recursion.HORIZON_WEEKS,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Recursively forecast each municipality by applying ``rule`` to the history features."""
    return project_history(
        spark, InputTables(spark, data_dir).regional(), rule, horizon, season=season
    ).table


def recursive_weather_projection(
    spark: SparkSession,
    data_dir: str,
    rule: recursion.ForecastRule = BREEDING_RULE,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Recursively forecast each region through the forecast year by applying ``rule`` to the climate features."""
    features = climate_features(spark, data_dir, season)
    forecast_inputs = recursion.build_feature_forecast_inputs(
        features, REGION_KEYS, CLIMATE_LAG_CONFIG, season.start
    )
    value_columns = [
        snap_to_zero(F.col(name)).alias(name)
        for name in (*CLIMATE_LAG_CONFIG.names, "prediction")
    ]
    return recursion.forecast_recursively(
        forecast_inputs, rule, CLIMATE_LAG_CONFIG
    ).select(*REGION_KEYS, "week_end", "step", *value_columns)


def _fit_history_model(
    features: DataFrame, keys: Keys, cutoff: date, settings: BoostingConfig
) -> TreeModel:
    """Fit on the first 90% of each series before the cutoff, using the rest only as early stopping validation."""
    is_validation = splits.final_role(keys, cutoff) == splits.VALIDATE
    return fit(
        before(features, cutoff), keys, HISTORY_FEATURES, settings, is_validation
    )


def _prepare_climate_forecast(
    features: DataFrame, keys: Keys, cutoff: date | Column, settings: BoostingConfig
) -> tuple[TreeModel, DataFrame]:
    """Return a model fitted on the weeks before the cutoff, and forecast inputs for the weeks on or after it."""
    model = fit(before(features, cutoff), keys, CLIMATE_FEATURES, settings)
    return model, recursion.build_feature_forecast_inputs(
        features, keys, CLIMATE_LAG_CONFIG, cutoff
    )


def _check_short_series(
    weekly_df: DataFrame, keys: Keys, lag_config: CaseLagConfig, cutoff: date
) -> DataFrame:
    short_series = recursion.find_short_series(weekly_df, keys, lag_config, cutoff)
    warn_if_any("too few weeks to forecast", short_series)
    return short_series
