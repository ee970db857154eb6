"""Change detection for republished yearly extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.numbers import zero_if_null

ADDED = "added"
CHANGED = "changed"
SAME = "same"
REMOVED = "removed"


def diff_weekly_counts(
    original: DataFrame, republished: DataFrame, years: Sequence[int], keys: Keys
) -> DataFrame:
    """Return the weeks that change when ``republished`` replaces ``years``. Inputs are weekly counts per extract."""

    def sum_cases_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("cases"))))

    return (
        original.withColumn("is_new", F.lit(False))
        .unionByName(republished.withColumn("is_new", F.lit(True)))
        .groupBy(*keys, "week_end")
        .agg(
            sum_cases_where(~F.col("is_new")).alias("cases_before"),
            sum_cases_where(
                F.col("is_new") | ~F.col("source_year").isin(list(years))
            ).alias("cases_after"),
        )
        .withColumn("revision", F.col("cases_after") - F.col("cases_before"))
        .filter(F.col("revision") != 0)
    )


def diff_rows(
    existing: DataFrame, desired: DataFrame, keys: Keys, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the changes from ``existing`` to ``desired`` with their ``status``. Removed rows retain only keys."""
    old = existing.select(*keys, F.struct(*compare_cols).alias("old"))
    new = desired.withColumn("new", F.struct(*compare_cols))
    status = (
        F.when(F.col("old").isNull(), ADDED)
        .when(F.col("new").isNull(), REMOVED)
        .otherwise(CHANGED)
    )
    return (
        new.join(old, list(keys), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(*desired.columns, status.alias("status"))
    )
