"""Aggregate national notifications into case counts.

A case is a notification from a monitored municipality with a valid date. Rows have no unique key, so
duplicates are counted. The diagnosis is ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.dates import parse_day, parse_day_strict
from feverline.functions.numbers import zero_if_null
from feverline.functions.text import is_blank, quoted, trim_space
from feverline.functions.weeks import week_ending
from feverline.operators.lookup import join_lookup
from feverline.operators.series import fill_missing_weeks


def attach_region(
    notifications: DataFrame,
    municipalities: DataFrame,
    code: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add the trimmed code as ``municipality`` and its ``health_region``.

    Rows of other municipalities are dropped, or kept with a null region if ``how`` is ``left``.
    """
    normalized = notifications.withColumn(
        "municipality", trim_space(F.col("id_mn_resi") if code is None else code)
    )
    regions = municipalities.select("municipality", "health_region")
    return join_lookup(normalized.drop("health_region"), regions, "municipality", how)


def filter_by_municipality(df: DataFrame, code: str | None) -> DataFrame:
    """Return the rows for one municipality, or all rows if ``code`` is None.

    The predicate on the untrimmed code is redundant, but it can be pushed down to the Parquet reader.
    """
    return (
        df
        if code is None
        else df.filter(
            F.col("id_mn_resi").contains(code) & (F.col("municipality") == code)
        )
    )


def select_monitored_notifications(
    notifications: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the monitored rows in their storage layout: code trimmed, region added, other columns unchanged."""
    leading_cols = ("id_mn_resi", "health_region", "source_year")
    other_cols = [
        quoted(name)
        for name in notifications.columns
        if name.lower() not in leading_cols
    ]
    normalized = notifications.drop("health_region").withColumn(
        "id_mn_resi", trim_space(F.col("id_mn_resi"))
    )
    regions = municipalities.select(
        F.col("municipality").alias("id_mn_resi"), "health_region"
    )
    return join_lookup(normalized, regions, "id_mn_resi").select(
        *leading_cols, *other_cols
    )


def with_weeks(notifications: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``notified_on`` and its ``week_end``, both null where the date cannot be parsed.

    Such rows are not filtered here, because Spark would push the filter down and parse every date twice.
    Aggregations count ``week_end`` instead. With ``strict``, a malformed date fails the query.
    """
    parse = parse_day_strict if strict else parse_day
    parsed = notifications.withColumn("notified_on", parse(F.col("dt_notific")))
    return parsed.withColumn("week_end", week_ending(F.col("notified_on")))


def aggregate_weekly_counts(
    notifications: DataFrame, keys: Keys, strict: bool = False
) -> DataFrame:
    """Aggregate notifications by series and week in a single pass that accounts for every row.

    Rows without a valid date are grouped under a null ``week_end`` with zero ``cases``. They are included in
    ``rows``, and ``malformed`` counts those whose date is non-blank but cannot be parsed.
    """
    is_malformed = F.col("week_end").isNull() & ~is_blank(F.col("dt_notific"))
    return (
        with_weeks(notifications, strict)
        .groupBy(*keys, "week_end")
        .agg(
            F.count("week_end").alias("cases"),
            F.count("*").alias("rows"),
            F.count_if(is_malformed).alias("malformed"),
        )
    )


def weeks_with_cases(weekly_counts: DataFrame, keys: Keys) -> DataFrame:
    """Return the weeks with at least one case."""
    return weekly_counts.filter(F.col("cases") > 0).select(*keys, "week_end", "cases")


def build_weekly_series(weekly_counts: DataFrame, keys: Keys) -> DataFrame:
    """Build each series from its first to its last week with cases, filling missing weeks with 0."""
    return fill_missing_weeks(weeks_with_cases(weekly_counts, keys), keys).fillna(
        {"cases": 0}
    )


def summarise_date_exclusions(weekly_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of notifications counted and excluded for a malformed or missing date."""
    rows, cases, malformed = (
        zero_if_null(F.sum(name)) for name in ("rows", "cases", "malformed")
    )
    return weekly_counts.agg(
        cases.alias("counted"),
        malformed.alias("malformed_date"),
        (rows - cases - malformed).alias("missing_date"),
    )
