"""Compare forecasts with actual case counts.

``actual`` is a gap-free weekly series of ``cases``. ``forecast`` has one ``prediction`` per series and week;
``forecasts`` is a union of several forecasts, identified by a ``model`` column.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.text import whole_number_text
from feverline.functions.weeks import peak_week, weeks_between
from feverline.operators.series import ordered_series_window, series_window


def join_common_weeks(actual: DataFrame, forecast: DataFrame, keys: Keys) -> DataFrame:
    """Inner join actuals and predictions on the series keys and week."""
    return actual.join(forecast, [*keys, "week_end"])


def join_model_predictions(
    actual: DataFrame, forecasts: DataFrame, keys: Keys, models: Sequence[str]
) -> DataFrame:
    """Add one ``<model>_prediction`` column per model to the actuals, null where the model has no prediction."""
    prediction_cols = [
        F.max(F.when(F.col("model") == model, F.col("prediction"))).alias(
            f"{model}_prediction"
        )
        for model in models
    ]
    pivoted = (
        forecasts.filter(F.col("model").isin(list(models)))
        .groupBy(*keys, "week_end")
        .agg(*prediction_cols)
    )
    return actual.join(pivoted, [*keys, "week_end"], "left")


def append_forecast(actual: DataFrame, forecast: DataFrame, keys: Keys) -> DataFrame:
    """Union actual and forecast weeks into one series. A week present in both inputs appears twice."""

    def to_common_schema(df: DataFrame, value_col: str, is_forecast: bool) -> DataFrame:
        cases = F.col(value_col).cast("double").alias("cases")
        return df.select(
            *keys, "week_end", F.lit(is_forecast).alias("is_forecast"), cases
        )

    return to_common_schema(actual, "cases", False).unionByName(
        to_common_schema(forecast, "prediction", True)
    )


def compare_common_week_totals(
    actual: DataFrame, forecast: DataFrame, keys: Keys
) -> DataFrame:
    """Compute totals over the weeks common to both inputs, and their ``gap`` (actual minus forecast)."""
    return (
        join_common_weeks(actual, forecast, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("shared_weeks"),
            F.sum("cases").alias("actual_total"),
            F.sum("prediction").alias("forecast_total"),
            (F.sum("cases") - F.sum("prediction")).alias("gap"),
        )
        .filter(F.col("shared_weeks") > 0)
    )


def compare_full_period_totals(
    actual: DataFrame, forecast: DataFrame, keys: Keys
) -> DataFrame:
    """Sum actuals and predictions over their respective periods, for series present in both inputs."""
    return (
        actual.select(*keys, "cases")
        .unionByName(forecast.select(*keys, "prediction"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("cases").alias("actual_weeks"),
            F.sum("cases").alias("actual_total"),
            F.count("prediction").alias("forecast_weeks"),
            F.sum("prediction").alias("forecast_total"),
        )
        .filter((F.col("actual_weeks") > 0) & (F.col("forecast_weeks") > 0))
    )


def projection_with_totals(
    history: DataFrame, forecast: DataFrame, actual: DataFrame, keys: Keys
) -> DataFrame:
    """Merge all weeks of the three inputs and add per-series totals and gap. Series without a forecast are dropped."""
    dfs = [
        history.select(*keys, "week_end", F.col("cases").alias("history_cases")),
        forecast.select(*keys, "week_end", "prediction"),
        actual.select(*keys, "week_end", F.col("cases").alias("actual_cases")),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    forecast_error = F.col("actual_cases") - F.col("prediction")
    totals = {
        "forecast_total": F.sum("prediction"),
        "actual_total": F.sum("actual_cases"),
        "shared_weeks": F.count(forecast_error),
        "gap": F.sum(forecast_error),
    }
    return (
        unioned.groupBy(*keys, "week_end")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("history_cases", "prediction", "actual_cases")
            ]
        )
        .withColumns(
            {name: total.over(series_window(keys)) for name, total in totals.items()}
        )
        .filter(F.col("forecast_total").isNotNull())
    )


def sum_forecasts_by_model(forecasts: DataFrame, keys: Keys) -> DataFrame:
    """Sum predicted cases per series and model. Include the forecast horizon, since it differs between models."""
    return forecasts.groupBy(*keys, "model").agg(
        F.count("*").alias("week_count"),
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
        F.sum("prediction").alias("total"),
        whole_number_text(F.sum("prediction")).alias("total_text"),
    )


def find_forecast_peaks(forecast: DataFrame, keys: Keys) -> DataFrame:
    return forecast.groupBy(*keys).agg(
        F.max("prediction").alias("forecast_peak"),
        peak_week("prediction").alias("forecast_peak_week"),
    )


def compare_peaks(actual: DataFrame, forecasts: DataFrame, keys: Keys) -> DataFrame:
    """Compare each model's peak value and week with the actual peak. ``actual`` may omit weeks with no cases."""
    actual_peaks = actual.groupBy(*keys).agg(
        F.max("cases").alias("actual_peak"), peak_week().alias("actual_peak_week")
    )
    return (
        find_forecast_peaks(forecasts, [*keys, "model"])
        .join(actual_peaks, list(keys), "left")
        .withColumn(
            "weeks_early",
            weeks_between(F.col("forecast_peak_week"), F.col("actual_peak_week")),
        )
    )


def compute_averted_cases(
    actual: DataFrame, forecast: DataFrame, keys: Keys
) -> DataFrame:
    """Compute predicted minus actual cases for each common week, with a running total."""
    return (
        join_common_weeks(actual, forecast, keys)
        .select(*keys, "week_end", "cases", "prediction")
        .withColumn("averted", F.col("prediction") - F.col("cases"))
        .withColumn(
            "averted_to_date", F.sum("averted").over(ordered_series_window(keys))
        )
    )


def find_weeks_above_quantile(
    history: DataFrame, forecast: DataFrame, keys: Keys, quantile: float
) -> DataFrame:
    """Return forecast weeks above the historical quantile for the same ISO week (one observation per year)."""
    iso_week = F.weekofyear("week_end").alias("iso_week")
    thresholds = history.groupBy(*keys, iso_week).agg(
        F.percentile("cases", quantile).alias("threshold"),
        F.count("*").alias("history_weeks"),
    )
    return (
        forecast.select(*keys, "week_end", "prediction", iso_week)
        .join(thresholds, [*keys, "iso_week"])
        .filter(F.col("prediction") > F.col("threshold"))
        .drop("iso_week")
    )


def find_forecast_exceedances(
    actual: DataFrame, forecasts: DataFrame, keys: Keys
) -> DataFrame:
    """Return the weeks in which actual cases exceed a model's prediction."""
    excess = F.col("cases") - F.col("prediction")
    return (
        join_common_weeks(actual, forecasts, keys)
        .filter(F.col("cases") > F.col("prediction"))
        .select(
            *keys, "model", "week_end", "cases", "prediction", excess.alias("excess")
        )
    )
