"""Operators on weekly series: tables with one row per ``keys`` and ``week_end``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.weeks import add_weeks, peak_week, weeks_between


def series_window(keys: Keys) -> WindowSpec:
    return Window.partitionBy(*keys)


def ordered_series_window(keys: Keys) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("week_end")


def before(weekly: DataFrame, cutoff: date | Column) -> DataFrame:
    """Return the weeks that end before ``cutoff``."""
    return weekly.filter(F.col("week_end") < cutoff)


def filter_weeks_since(weekly: DataFrame, cutoff: date) -> DataFrame:
    """Return the weeks that end on or after ``cutoff``."""
    return weekly.filter(F.col("week_end") >= cutoff)


def filter_weeks_between(
    weekly: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the weeks that end between ``start_date`` and ``end_date``, inclusive."""
    return weekly.filter(F.col("week_end").between(start_date, end_date))


def fill_missing_weeks(weekly: DataFrame, keys: Keys) -> DataFrame:
    """Add a row of nulls for every week that is missing between a series' first and last week.

    Each row is exploded to fill the gap after it, so the input is read once and no calendar join is needed.
    """
    week = F.col("week_end")
    weeks_to_next = F.coalesce(
        weeks_between(week, F.lead(week).over(ordered_series_window(keys))), F.lit(1)
    )
    offset = F.col("_offset")
    value_cols = [name for name in weekly.columns if name not in (*keys, "week_end")]
    return (
        weekly.withColumn("_span", weeks_to_next)
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .select(
            *keys,
            add_weeks(week, offset).alias("week_end"),
            *[F.when(offset == 0, F.col(name)).alias(name) for name in value_cols],
        )
    )


def get_latest_weeks(weekly: DataFrame, keys: Keys, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of each series; ``weeks_back`` is 1 for the most recent."""
    window = series_window(keys).orderBy(F.desc("week_end"))
    ranked = weekly.withColumn("weeks_back", F.row_number().over(window))
    return ranked.filter(F.col("weeks_back") <= limit)


def with_period_mean(series: DataFrame, keys: Keys) -> DataFrame:
    return series.withColumn("period_mean", F.avg("cases").over(series_window(keys)))


def compute_series_stats(weekly: DataFrame, keys: Keys) -> DataFrame:
    """Compute the date range, total, weekly mean and peak of each series. Missing weeks count as zero cases."""
    first_week = F.min("week_end")
    last_week = F.max("week_end")
    total = F.sum("cases")
    week_count = (weeks_between(first_week, last_week) + 1).cast("long")
    return weekly.groupBy(*keys).agg(
        first_week.alias("first_week"),
        last_week.alias("last_week"),
        week_count.alias("week_count"),
        total.alias("total"),
        (total / week_count).alias("mean_cases"),
        F.max("cases").alias("peak_cases"),
        peak_week().alias("peak_week"),
    )


def compute_season_stats(series: DataFrame, keys: Keys) -> DataFrame:
    """Apply ``compute_series_stats`` per calendar year of a gap-free series and add the previous year's total."""
    return (
        compute_series_stats(
            series.withColumn("season", F.year("week_end")), [*keys, "season"]
        )
        .withColumn(
            "previous_total", F.lag("total").over(series_window(keys).orderBy("season"))
        )
        .drop("first_week", "last_week")
    )


def find_episodes_above_mean(weekly: DataFrame, keys: Keys) -> DataFrame:
    """Find runs of consecutive weeks above the series mean. Missing weeks count as zero cases."""
    window = series_window(keys)
    week = F.col("week_end")
    week_count = weeks_between(F.min(week).over(window), F.max(week).over(window)) + 1
    is_above_mean = F.col("cases") * week_count > F.sum("cases").over(window)
    # Gaps and islands: the week minus its row number is constant within a run of consecutive weeks.
    run_id = add_weeks(week, -F.row_number().over(ordered_series_window(keys)))
    above_mean_weeks = (
        weekly.withColumn("_high", is_above_mean)
        .filter("_high")
        .withColumn("_run", run_id)
    )
    return compute_series_stats(above_mean_weeks, [*keys, "_run"]).drop(
        "_run", "mean_cases"
    )


def count_rows(df: DataFrame, keys: Keys = ()) -> DataFrame:
    """Count ``rows`` per key, or in total if no keys are given."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows"))


def find_missing_series(
    expected_series: DataFrame, df: DataFrame, keys: Keys
) -> DataFrame:
    """Return the distinct keys in ``expected_series`` that are missing from ``df``."""
    return (
        expected_series.select(*keys)
        .distinct()
        .join(df.select(*keys).distinct(), list(keys), "left_anti")
    )
