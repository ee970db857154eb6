"""Dashboard views of the monitored notifications.

All functions expect the ``municipality`` and ``health_region`` columns added by ``cases.attach_region``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.text import day_text, ratio_text, thousands_text
from feverline.functions.weeks import peak_week, weeks_between
from feverline.operators.cases import (
    aggregate_weekly_counts,
    weeks_with_cases,
    with_weeks,
)

REGION_SCOPE = "ALL"

_LOCATION_KEYS = ("health_region", "municipality")


def compute_summary_metrics(
    notifications: DataFrame, with_regions: bool = True
) -> DataFrame:
    """Compute the total, weekly mean and peak week per municipality and, optionally, per region (scope ``ALL``).

    The total includes rows without a parseable date. Weekly metrics cover each scope's own date range.
    """
    scopes = (
        [F.col("municipality"), F.lit(REGION_SCOPE)]
        if with_regions
        else [F.col("municipality")]
    )
    dated_cases = F.col("dated")
    week_count = F.col("week_count")
    return (
        aggregate_weekly_counts(notifications, _LOCATION_KEYS)
        .withColumn("scope", F.explode(F.array(*scopes)))
        .groupBy("health_region", "scope", "week_end")
        .agg(F.sum("cases").alias("cases"), F.sum("rows").alias("rows"))
        .groupBy("health_region", "scope")
        .agg(
            F.sum("rows").alias("total"),
            F.sum("cases").alias("dated"),
            (weeks_between(F.min("week_end"), F.max("week_end")) + 1)
            .cast("long")
            .alias("week_count"),
            F.max("cases").alias("peak_cases"),
            peak_week().alias("peak_week"),
        )
        .filter(dated_cases > 0)
        .select(
            "health_region",
            "scope",
            "total",
            "week_count",
            (dated_cases / week_count).alias("mean_cases"),
            "peak_cases",
            "peak_week",
            thousands_text(F.col("total")).alias("total_text"),
            day_text(F.col("peak_week")).alias("peak_text"),
            ratio_text(dated_cases, week_count).alias("mean_text"),
        )
    )


def count_cases_by_month(notifications: DataFrame, keys: Keys) -> DataFrame:
    """Count cases by month of notification across all years. Months without cases are omitted."""
    return (
        with_weeks(notifications)
        .groupBy(*keys, F.month("notified_on").alias("month"))
        .agg(F.count("notified_on").alias("total_cases"))
        .filter(F.col("total_cases") > 0)
    )


def build_picklist(notifications: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the municipalities that have notifications, numbered in code order within each region."""
    notified_codes = notifications.select("municipality").distinct()
    position = F.row_number().over(
        Window.partitionBy("health_region").orderBy("municipality")
    )
    return municipalities.join(notified_codes, "municipality", "left_semi").select(
        *_LOCATION_KEYS, "municipality_name", position.alias("list_position")
    )


def get_earliest_cases(notifications: DataFrame, limit: int) -> DataFrame:
    """Return the earliest ``limit`` cases in each region.

    Cases with equal sort keys are counted first and exploded at the end, to avoid sorting or shuffling raw rows.
    """
    sort_cols = ("notified_on", "municipality", "source_year")
    row_number = F.row_number().over(
        Window.partitionBy("health_region").orderBy(*sort_cols)
    )

    def limit_per_region(df: DataFrame) -> DataFrame:
        return df.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)

    case_counts = (
        with_weeks(notifications)
        .groupBy("health_region", *sort_cols)
        .agg(F.least(F.count("notified_on"), F.lit(limit)).cast("int").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    exploded = limit_per_region(case_counts).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return limit_per_region(exploded).select("health_region", "row_no", *sort_cols)


def get_top_peak_contributors(notifications: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` municipalities by cases in each region's peak week of each year.

    Each week is filtered to its top municipalities before the peak is selected, so the input is read only once.
    """
    week_window = Window.partitionBy("health_region", "week_end")
    peak_window = Window.partitionBy("health_region", "season").orderBy(
        F.desc("region_cases"), "week_end"
    )
    return (
        weeks_with_cases(
            aggregate_weekly_counts(notifications, _LOCATION_KEYS), _LOCATION_KEYS
        )
        .withColumn(
            "place",
            F.row_number().over(week_window.orderBy(F.desc("cases"), "municipality")),
        )
        .withColumn("region_cases", F.sum("cases").over(week_window))
        .filter(F.col("place") <= limit)
        .withColumn("season", F.year("week_end"))
        .withColumn("week_rank", F.rank().over(peak_window))
        .filter(F.col("week_rank") == 1)
        .select(
            "health_region",
            "season",
            "place",
            F.col("week_end").alias("peak_week"),
            "municipality",
            "cases",
            (F.col("cases") / F.col("region_cases")).alias("share"),
        )
    )
