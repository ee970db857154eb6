"""Build the feature tables for training the history and climate models.

The history model uses only calendar features and past case counts. The climate model also uses weather for the
current week and lagged weather covering the breeding period of the currently active mosquitoes.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import WEATHER_MEASURES, Keys
from feverline.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from feverline.functions.weeks import calendar_features
from feverline.operators.series import ordered_series_window, filter_weeks_between


@dataclass(frozen=True)
class CaseLagConfig:
    """A model's case count features: weekly lags, and rolling means that exclude the current week.

    Training computes these features over a window, while forecasting uses an array of recent values. Both are
    defined here to prevent training-serving skew.
    """

    lags: tuple[int, ...] = ()
    means: tuple[int, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (
            *(f"cases_lag_{k}" for k in self.lags),
            *(f"cases_mean_{n}" for n in self.means),
        )

    @property
    def weeks(self) -> int:
        """The number of weeks of history required to compute the features."""
        return max(self.lags + self.means)

    @property
    def spans(self) -> dict[str, range]:
        """A mapping from each feature name to the range of weekly lags it averages."""
        spans = [
            *(range(k, k + 1) for k in self.lags),
            *(range(1, n + 1) for n in self.means),
        ]
        return dict(zip(self.names, spans, strict=True))

    def over_series(self, keys: Keys) -> dict[str, Column]:
        """Build the features for each row of a gap-free series. Values are null until there is enough history."""
        window = ordered_series_window(keys)
        return self.from_counts(
            [F.lag("cases", k).over(window) for k in range(1, self.weeks + 1)]
        )

    def after(self, values: Column) -> dict[str, Column]:
        """Build the next week's features from an array of values in chronological order."""
        return self.from_counts(
            [F.element_at(values, -k) for k in range(1, self.weeks + 1)]
        )

    def from_counts(self, lagged_counts: list[Column]) -> dict[str, Column]:
        """Build a week's features from the counts of the preceding ``weeks`` weeks, ordered newest first."""
        lags = [lagged_counts[k - 1].cast("double") for k in self.lags]
        means = [sum(lagged_counts[1:n], lagged_counts[0]) / n for n in self.means]
        return dict(zip(self.names, lags + means, strict=True))


HISTORY_LAG_CONFIG = CaseLagConfig(lags=(1, 2, 3, 4, 8), means=(4, 8))
CLIMATE_LAG_CONFIG = CaseLagConfig(lags=(1, 2, 4, 8))

# Lagged weather features: column name -> (measure, lag in weeks).
WEATHER_LAGS = {
    f"{measure}_lag_{weeks}": (measure, weeks)
    for weeks in (2, 3, 4, 8)
    for measure in ("rain_mm", "temp_mean", "humidity")
}

HISTORY_FEATURES = (
    "iso_week",
    "month",
    "week_sin",
    "week_cos",
    *HISTORY_LAG_CONFIG.names,
)
WEATHERLESS_FEATURES = ("iso_week", "week_sin", "week_cos", *CLIMATE_LAG_CONFIG.names)
CLIMATE_FEATURES = (*WEATHER_MEASURES, *WEATHERLESS_FEATURES, *WEATHER_LAGS)


def build_history_feature_table(series: DataFrame, keys: Keys) -> DataFrame:
    """Add ``HISTORY_FEATURES`` to a gap-free case series, dropping the initial weeks with insufficient history."""
    return (
        series.withColumns(HISTORY_LAG_CONFIG.over_series(keys))
        .dropna(subset=list(HISTORY_LAG_CONFIG.names))
        .withColumns(calendar_features(F.col("week_end")))
        .select(*keys, "week_end", "cases", *HISTORY_FEATURES)
    )


def build_climate_feature_table(
    series: DataFrame, keys: Keys, start_date: date, end_date: date
) -> DataFrame:
    """Add ``CLIMATE_FEATURES`` to weekly weather and case data, dropping rows with any missing feature.

    The date filter is applied before computing lags, so the first eight weeks of the period only serve as warm-up.
    """
    window = ordered_series_window(keys)
    weather_lags = {
        name: F.lag(measure, offset).over(window)
        for name, (measure, offset) in WEATHER_LAGS.items()
    }
    lags = CLIMATE_LAG_CONFIG.over_series(keys) | weather_lags
    return (
        filter_weeks_between(series, start_date, end_date)
        .withColumns({name: snap_to_zero(F.col(name)) for name in WEATHER_MEASURES})
        .withColumns(lags)
        .dropna(subset=[*WEATHER_MEASURES, *lags])
        .withColumns(calendar_features(F.col("week_end")))
        .select(
            *keys,
            "week_end",
            *WEATHER_MEASURES,
            "cases",
            *WEATHERLESS_FEATURES,
            *WEATHER_LAGS,
        )
    )


def compute_lag_correlations(climate_features: DataFrame, keys: Keys) -> DataFrame:
    """Compute the Pearson correlation of cases with each weather lag, or null if either column is constant."""

    def build_summary(name: str) -> Column:
        measure, lag_weeks = WEATHER_LAGS[name]
        # Spark's ``corr`` fails on a constant column, and averages of equal readings differ by floating-point error.
        has_variance = (F.max("cases") > F.min("cases")) & (
            F.max(name) - F.min(name) >= ZERO_TOLERANCE
        )
        correlation = F.try_divide(
            F.covar_pop("cases", name), F.stddev_pop("cases") * F.stddev_pop(name)
        )
        clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(lag_weeks).alias("lag_weeks"),
            F.count("*").alias("week_count"),
            F.when(has_variance, snap_to_zero(clamped)).alias("correlation"),
        )

    summaries = climate_features.groupBy(*keys).agg(
        F.array(*map(build_summary, WEATHER_LAGS)).alias("summaries")
    )
    return summaries.select(*keys, F.inline("summaries"))
