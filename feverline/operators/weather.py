"""Aggregation of municipal weather readings into weekly weather per series.

Readings are averaged across locations first, then aggregated over time. A week's ``temp_max`` is therefore the
highest daily average, not the highest municipal reading, and rainfall does not scale with the size of the region.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.columns import WEATHER_MEASURES, Keys
from feverline.functions.numbers import snap_to_zero, nan_to_null, zero_if_null
from feverline.functions.weeks import week_ending
from feverline.operators.lookup import join_lookup
from feverline.operators.series import (
    fill_missing_weeks,
    filter_weeks_since,
    series_window,
    filter_weeks_between,
)
from feverline.season import Season

# The weekly aggregate function applied to each measure's daily averages.
WEEKLY_AGGREGATIONS = {
    "temp_max": F.max,
    "temp_min": F.min,
    "temp_mean": F.avg,
    "rain_mm": F.sum,
    "humidity": F.avg,
}

_DAYS_PER_MASK = 64


def get_monitored_readings(weather: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the readings of monitored municipalities with their region. Join keys are not normalized."""
    return join_lookup(
        weather, municipalities.select("municipality", "health_region"), "municipality"
    )


def filter_readings_for_weeks(
    readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Keep the readings needed for weeks ending in a date range, using a filter that supports predicate pushdown."""
    return readings.filter(
        F.col("obs_date").between(start_date - timedelta(days=6), end_date)
    )


def compute_daily_means(readings: DataFrame, keys: Keys) -> DataFrame:
    """Compute the unweighted mean of each measure per series and day. Readings are not deduplicated."""
    return readings.groupBy(*keys, "obs_date").agg(
        *[F.avg(nan_to_null(F.col(name))).alias(name) for name in WEATHER_MEASURES],
        F.count("*").alias("readings"),
    )


def aggregate_daily_to_weekly(daily: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate daily rows by week. Measures with no values stay null; partial weeks are not scaled."""
    return daily.groupBy(*keys, week_ending(F.col("obs_date")).alias("week_end")).agg(
        *[agg_func(name).alias(name) for name, agg_func in WEEKLY_AGGREGATIONS.items()],
        F.count("*").cast("int").alias("day_count"),
    )


def aggregate_readings_to_weekly(readings: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate ``compute_daily_means`` output by week. Weeks without readings are omitted."""
    return aggregate_daily_to_weekly(compute_daily_means(readings, keys), keys)


def build_weather_series(weekly_weather: DataFrame, keys: Keys) -> DataFrame:
    """Build a gap-free weekly weather series. Missing weeks get zero rainfall and null for the other measures."""
    return fill_missing_weeks(weekly_weather.drop("day_count"), keys).fillna(
        {"rain_mm": 0.0}
    )


def join_weather_and_cases(
    weekly_weather: DataFrame, weekly_cases: DataFrame, keys: Keys
) -> DataFrame:
    """Join weather and cases for every week in either date range. Measures are null outside a series' weather range.

    Neither input is gap-filled, so the join reuses the partitioning of their aggregations and
    a single shuffle by series then fills the gaps in both.
    """
    week = F.col("week_end")

    def is_in_observed_range(column: str) -> Column:
        observed_week = F.when(F.col(column).isNotNull(), week)
        return week.between(
            F.min(observed_week).over(series_window(keys)),
            F.max(observed_week).over(series_window(keys)),
        )

    return (
        fill_missing_weeks(
            weekly_weather.join(weekly_cases, [*keys, "week_end"], "full"), keys
        )
        .withColumns(
            {
                "has_weather": is_in_observed_range("day_count"),
                "has_cases": is_in_observed_range("cases"),
            }
        )
        .filter(F.col("has_weather") | F.col("has_cases"))
        .withColumn(
            "rain_mm", F.when(F.col("has_weather"), zero_if_null(F.col("rain_mm")))
        )
        .select(
            *keys,
            "week_end",
            *WEATHER_MEASURES,
            zero_if_null(F.col("cases")).alias("cases"),
        )
    )


def compute_anomalies(
    weekly_weather: DataFrame, keys: Keys, season: Season
) -> DataFrame:
    """Compare the season's weekly temperature and rainfall with the historical mean for the same ISO week."""
    iso_week_window = Window.partitionBy(*keys, F.weekofyear("week_end"))
    columns = []
    for measure, prefix in (("temp_mean", "temp"), ("rain_mm", "rain")):
        value = F.col(measure)
        normal = F.avg(F.when(F.col("week_end") < season.start, value)).over(
            iso_week_window
        )
        columns += [
            snap_to_zero(value).alias(measure),
            snap_to_zero(normal).alias(f"{prefix}_normal"),
            snap_to_zero(value - normal).alias(f"{prefix}_anomaly"),
        ]
    anomalies = filter_weeks_between(
        weekly_weather, season.history_start, season.end
    ).select(*keys, "week_end", *columns)
    return filter_weeks_since(anomalies, season.start)


def find_coverage_gaps(
    weather: DataFrame, municipalities: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find runs of consecutive days in a date range on which a monitored municipality has no complete reading.

    Covered days are aggregated into 64-day bitmasks before the shuffle. Only masks with missing days are
    exploded, so the cost after the scan scales with the number of missing days.
    """
    max_day_offset = (end_date - start_date).days
    day_offset = F.datediff("obs_date", F.lit(start_date))
    block = F.col("block")
    coverage_mask = F.col("covered")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), day_offset % _DAYS_PER_MASK
    )
    masks = (
        weather.filter(F.col("obs_date").between(start_date, end_date))
        .dropna(subset=list(WEATHER_MEASURES))
        .groupBy(
            "municipality", (day_offset / _DAYS_PER_MASK).cast("int").alias("block")
        )
        .agg(F.bit_or(day_bit).alias("covered"))
    )
    block_days = F.sequence(block * _DAYS_PER_MASK, (block + 1) * _DAYS_PER_MASK - 1)
    missing_offset = F.col("day_no")
    run_id = missing_offset - F.row_number().over(
        Window.partitionBy("municipality").orderBy(missing_offset)
    )
    return (
        municipalities.withColumn(
            "block", F.explode(F.lit(list(range(max_day_offset // _DAYS_PER_MASK + 1))))
        )
        .join(masks, ["municipality", "block"], "left")
        .fillna({"covered": 0})
        .filter(F.bitwise_not(coverage_mask) != 0)
        .withColumn("day_no", F.explode(block_days))
        .filter(
            (missing_offset <= max_day_offset)
            & (F.getbit(coverage_mask, missing_offset % _DAYS_PER_MASK) == 0)
        )
        .withColumn("run", run_id)
        .groupBy("municipality", "lat", "lon", "run")
        .agg(
            F.date_add(F.lit(start_date), F.min(missing_offset)).alias("first_day"),
            F.date_add(F.lit(start_date), F.max(missing_offset)).alias("last_day"),
            F.count("*").cast("int").alias("gap_days"),
        )
        .select("municipality", "first_day", "last_day", "gap_days", "lat", "lon")
    )
