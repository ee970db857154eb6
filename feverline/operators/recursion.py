"""Recursive forecasting: each prediction feeds into the next week's features.

Forecasts are sequential in time but independent across series. Each series is therefore collected into one
*forecast input* row and folded over its future weeks in one expression, with no shuffle, job or checkpoint per step.

A forecast input holds the series keys and two chronological arrays: ``recent``, the latest observed counts,
and ``future``, one struct per forecast week with ``week_end`` and the features known in advance.
"""

from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.numbers import clip_non_negative
from feverline.functions.weeks import add_weeks, calendar_features, weeks_between
from feverline.operators.features import CaseLagConfig
from feverline.operators.series import (
    ordered_series_window,
    get_latest_weeks,
    filter_weeks_since,
)

# A year can have 53 Sundays.
HORIZON_WEEKS = 53

# Predicts a week's cases from a mapping of feature names to columns.
ForecastRule = Callable[[Mapping[str, Column]], Column]


def make_linear_rule(
    weights: Mapping[str, float], intercept: float = 0.0
) -> ForecastRule:
    """Return a forecast rule that computes a weighted sum of features plus an intercept."""
    return lambda features: sum(
        (features[name] * weight for name, weight in weights.items()), F.lit(intercept)
    )


def future_weeks(last_week: Column, horizon: int) -> Column:
    """Build an array of the ``horizon`` weeks after ``last_week``, each with its calendar features."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one week, not {horizon}")

    def build_week(week_end: Column) -> Column:
        fields = {"week_end": week_end, **calendar_features(week_end)}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda step: build_week(add_weeks(last_week, step)),
    )


def build_future_calendar(
    history: DataFrame, keys: Keys, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Return one row per series and forecast ``step`` after its last observed week."""
    return (
        history.groupBy(*keys)
        .agg(F.max("week_end").alias("last_week"))
        .select(
            "*",
            F.posexplode(future_weeks(F.col("last_week"), horizon)).alias(
                "position", "week"
            ),
        )
        .select(*keys, (F.col("position") + 1).alias("step"), "last_week", "week.*")
    )


def build_calendar_forecast_inputs(
    history: DataFrame,
    keys: Keys,
    lag_config: CaseLagConfig,
    horizon: int = HORIZON_WEEKS,
) -> DataFrame:
    """Build forecast inputs for the weeks after each series ends, with only calendar features known in advance."""
    return (
        get_latest_weeks(history, keys, lag_config.weeks)
        .groupBy(*keys)
        .agg(
            _collect_ordered_counts(F.lit(True)).alias("recent"),
            F.max("week_end").alias("last_week"),
        )
        .filter(F.size("recent") == lag_config.weeks)
        .select(
            *keys, "recent", future_weeks(F.col("last_week"), horizon).alias("future")
        )
    )


def build_feature_forecast_inputs(
    features: DataFrame, keys: Keys, lag_config: CaseLagConfig, cutoff: date | Column
) -> DataFrame:
    """Build forecast inputs from feature rows on or after the cutoff. Missing weeks are skipped.

    The case counts and case-derived features in those rows are placeholders and are dropped.
    """
    is_past = F.col("week_end") < cutoff
    exogenous_cols = [
        name
        for name in features.columns
        if name not in (*keys, "week_end", "cases", *lag_config.names)
    ]
    future = F.sort_array(
        F.collect_list(F.when(~is_past, F.struct("week_end", *exogenous_cols)))
    )
    return (
        features.withColumn("_needed", _is_lookback_or_future(keys, lag_config, cutoff))
        .filter("_needed")
        .groupBy(*keys)
        .agg(_collect_ordered_counts(is_past).alias("recent"), future.alias("future"))
        .filter(F.size("recent") == lag_config.weeks)
    )


def build_rolling_forecast_inputs(
    series: DataFrame,
    keys: Keys,
    lag_config: CaseLagConfig,
    first_origin: date,
    horizon: int,
) -> DataFrame:
    """Build one forecast input per series and ``origin`` week, covering the observed weeks that follow it.

    Future weeks include the actual ``cases`` for evaluation; these are never passed to the forecast rule.
    """
    window = ordered_series_window(keys)
    recent = F.collect_list(F.col("cases").cast("double")).over(
        window.rowsBetween(1 - lag_config.weeks, 0)
    )
    calendar = calendar_features(F.col("week_end"))
    future = F.collect_list(F.struct("week_end", "cases", *calendar)).over(
        window.rowsBetween(1, horizon)
    )
    history = filter_weeks_since(
        series, first_origin - timedelta(weeks=lag_config.weeks - 1)
    ).withColumns(calendar)
    return (
        filter_weeks_since(
            history.withColumns({"recent": recent, "future": future}), first_origin
        )
        .filter(F.size("recent") == lag_config.weeks)
        .select(*keys, F.col("week_end").alias("origin"), "recent", "future")
    )


def forecast_recursively(
    forecast_inputs: DataFrame, rule: ForecastRule, lag_config: CaseLagConfig
) -> DataFrame:
    """Return one row per forecast input and future week, with its ``step``, features and ``prediction``.

    Predictions are clipped at zero but not rounded, and the clipped values feed into later steps.
    """
    future_fields = forecast_inputs.schema["future"].dataType.elementType.names

    def append_prediction(acc: Column, week: Column) -> Column:
        features = {
            name: week[name] for name in future_fields if name != "cases"
        } | lag_config.after(acc)
        return F.concat(acc, F.array(clip_non_negative(rule(features))))

    values = F.aggregate(
        "future", F.col("recent").cast("array<double>"), append_prediction
    )
    return explode_forecasts(forecast_inputs.withColumn("values", values), lag_config)


def explode_forecasts(forecasts: DataFrame, lag_config: CaseLagConfig) -> DataFrame:
    """Explode forecast inputs with ``values`` (recent counts, then predictions) into ``forecast_recursively`` rows."""
    passthrough_cols = [
        name for name in forecasts.columns if name not in ("recent", "future", "values")
    ]
    step = F.col("position") + 1
    values = F.col("values")
    lag_features = lag_config.after(F.slice(values, step, lag_config.weeks))
    return forecasts.select(
        *passthrough_cols, values, F.posexplode("future").alias("position", "week")
    ).select(
        *passthrough_cols,
        step.alias("step"),
        "week.*",
        *[value.alias(name) for name, value in lag_features.items()],
        F.element_at(values, step + lag_config.weeks).alias("prediction"),
    )


def find_short_series(
    weekly: DataFrame, keys: Keys, lag_config: CaseLagConfig, cutoff: date
) -> DataFrame:
    """Return the series with too few ``weeks`` before the cutoff to start a forecast."""
    week_count = F.count_if(F.col("week_end") < cutoff).alias("weeks")
    return (
        weekly.groupBy(*keys).agg(week_count).filter(F.col("weeks") < lag_config.weeks)
    )


def check_forecast_readiness(
    features: DataFrame,
    expected_series: DataFrame,
    keys: Keys,
    lag_config: CaseLagConfig,
    cutoff: date,
) -> DataFrame:
    """Report whether ``build_feature_forecast_inputs`` yields consecutive weeks for each of ``expected_series``."""
    week = F.col("week_end")
    required_week = F.when(F.col("_needed"), week)
    coverage = (
        features.withColumn("_needed", _is_lookback_or_future(keys, lag_config, cutoff))
        .groupBy(*keys)
        .agg(
            F.count_if(week < cutoff).alias("training_weeks"),
            F.count_if(week >= cutoff).alias("future_weeks"),
            F.max(F.when(week < cutoff, week)).alias("last_training_week"),
            (
                weeks_between(F.min(required_week), F.max(required_week)) + 1
                == F.count(required_week)
            ).alias("consecutive"),
        )
    )
    status = (
        F.when(F.col("training_weeks") < lag_config.weeks, "short_history")
        .when(F.col("future_weeks") == 0, "no_future")
        .when(~F.col("consecutive"), "not_consecutive")
        .otherwise("ready")
    )
    return (
        expected_series.select(*keys)
        .distinct()
        .join(coverage, list(keys), "left")
        .fillna(0, ["training_weeks", "future_weeks"])
        .withColumn("status", status)
        .drop("consecutive")
    )


def _is_lookback_or_future(
    keys: Keys, lag_config: CaseLagConfig, cutoff: date | Column
) -> Column:
    """Flag each series' rows on or after the cutoff and the last ``lag_config.weeks`` rows before it."""
    lead_week = F.lead("week_end", lag_config.weeks).over(ordered_series_window(keys))
    return lead_week.isNull() | (lead_week >= cutoff)


def _collect_ordered_counts(condition: Column) -> Column:
    weeks = F.collect_list(F.when(condition, F.struct("week_end", "cases")))
    return F.sort_array(weeks)["cases"]
