"""Build all dashboard metrics as a single long-format table of labelled values."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.operators.cases import build_weekly_series, with_weeks
from feverline.operators.series import compute_series_stats
from feverline.operators.surveillance import REGION_SCOPE

_SCOPE_KEYS = ("health_region", "scope")


def aggregate_case_counts(regional_cases: DataFrame) -> DataFrame:
    """The ``rows`` of a regional case table per municipality, week and month, from which every panel follows."""
    group_cols = (
        "health_region",
        F.col("id_mn_resi").alias("scope"),
        "week_end",
        F.month("notified_on").alias("month"),
    )
    return (
        with_weeks(regional_cases).groupBy(*group_cols).agg(F.count("*").alias("rows"))
    )


def add_region_rollup(case_counts: DataFrame) -> DataFrame:
    """Emit each row twice: once for its municipality and once for the region-wide scope ``ALL``."""
    return case_counts.withColumn(
        "scope", F.explode(F.array("scope", F.lit(REGION_SCOPE)))
    )


def build_case_panels(case_counts: DataFrame) -> DataFrame:
    """Build the ``total``, gap-free ``week``, weekly ``peak`` and ``mean``, and ``month`` panels for each scope.

    Rows without a valid date count only towards the total.
    """

    def sum_cases_by(*cols: str) -> DataFrame:
        return (
            case_counts.dropna(subset=[*_SCOPE_KEYS, *cols])
            .groupBy(*_SCOPE_KEYS, *cols)
            .agg(F.sum("rows").alias("cases"))
        )

    weekly_counts = sum_cases_by("week_end")
    peak = _build_panel_entry("peak", "peak_cases", F.col("peak_week"))
    mean = _build_panel_entry("mean", "mean_cases")
    panels = [
        _publish(sum_cases_by(), _build_panel_entry("total", "cases")),
        _publish(
            build_weekly_series(weekly_counts, _SCOPE_KEYS),
            _build_panel_entry("week", "cases", F.col("week_end")),
        ),
        _publish(compute_series_stats(weekly_counts, _SCOPE_KEYS), peak, mean),
        _publish(
            sum_cases_by("month"),
            _build_panel_entry("month", "cases", F.format_string("%02d", "month")),
        ),
    ]
    return reduce(DataFrame.unionByName, panels)


def build_picklist_panel(scopes: DataFrame) -> DataFrame:
    """Build the ``picklist`` panel with each municipality's 1-based position in its region, ordered by code."""
    position = F.row_number().over(Window.partitionBy("health_region").orderBy("scope"))
    return _publish(
        scopes.select(*_SCOPE_KEYS).distinct().withColumn("position", position),
        _build_panel_entry("picklist", "position"),
    )


def _build_panel_entry(
    panel: str, value_col: str, label: Column | str = "all"
) -> Column:
    fields = F.lit(panel), F.lit(label).cast("string"), F.col(value_col).cast("double")
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ("panel", "label", "figure"), strict=True)
        )
    )


def _publish(df: DataFrame, *entries: Column) -> DataFrame:
    return df.select(*_SCOPE_KEYS, F.inline(F.array(*entries)))
