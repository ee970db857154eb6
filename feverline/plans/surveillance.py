"""Weekly epidemic curves and surveillance dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import MUNICIPALITY_KEYS, REGION_KEYS
from feverline.operators import (
    cases,
    dashboard,
    series,
    sketches,
    surveillance,
    transmission,
)
from feverline.plans.ingest import ingest_regional_notifications
from feverline.plans.inputs import InputTables, count_weekly_with_audit, read_regional
from feverline.reporting import JobResult, finish_job
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources import schemas
from feverline.sources.landing import read_extracts
from feverline.sources.parquet import Source, read_table, write_table
from feverline.sources.task_size import small_tasks
from feverline.sources.workspace import new_scratch_path, stage


def build_actuals(
    spark: SparkSession, extract: Source, municipalities: Source, year: int
) -> JobResult:
    """Aggregate a yearly extract (one or more files) into a weekly case series per region.

    Cases dated outside the year are still counted, in the week of their date. Files without a ``source_year`` are
    assumed to belong to ``year``.
    """
    municipalities_df = read_table(spark, municipalities, schemas.MUNICIPALITIES)
    year_filter = (F.col("source_year") == year) | F.col("source_year").isNull()
    notifications = read_extracts(spark, extract, assumed_year=year).filter(year_filter)
    weekly_counts, exclusion_summary = count_weekly_with_audit(
        cases.attach_region(notifications, municipalities_df), REGION_KEYS
    )
    actuals = cases.build_weekly_series(weekly_counts, REGION_KEYS)
    return finish_job(
        "actuals",
        actuals,
        notifications=exclusion_summary,
        regions_without_cases=series.find_missing_series(
            municipalities_df, actuals, REGION_KEYS
        ),
    )


def publish_dashboard(
    spark: SparkSession, regional: Source, target: str, municipality: str | None = None
) -> JobResult:
    """Write the dashboard's figures from the regional case table alone: of every scope, or of one municipality.

    A scope is a municipality's code, or ``ALL`` for its whole region. Each row is one ``figure`` of a ``panel``: the
    ``total``, the cases per ``week`` and per ``month``, the weekly ``peak`` and ``mean``, or the place in the
    ``picklist``. Its ``label`` names the week or month.
    """
    regional_df = read_regional(spark, regional)
    with small_tasks(regional_df):
        if municipality is None:
            case_counts = stage(
                dashboard.aggregate_case_counts(regional_df), "dashboard-cells"
            )
            case_panels = dashboard.build_case_panels(
                dashboard.add_region_rollup(case_counts)
            )
            picklist = dashboard.build_picklist_panel(case_counts)
        else:
            municipality_cases = regional_df.filter(F.col("id_mn_resi") == municipality)
            case_counts = stage(
                dashboard.aggregate_case_counts(municipality_cases), "dashboard-cells"
            )
            case_panels = dashboard.build_case_panels(case_counts)
            regions = [
                region
                for (region,) in case_counts.select("health_region")
                .distinct()
                .collect()
            ]
            same_region_cases = regional_df.filter(
                F.col("health_region").isin(regions)
            ).withColumn("scope", F.col("id_mn_resi"))
            picklist = dashboard.build_picklist_panel(same_region_cases).filter(
                F.col("scope") == municipality
            )
        dashboard_df = write_table(case_panels.unionByName(picklist), target)
    return finish_job(
        "dashboard", dashboard_df, figures=series.count_rows(dashboard_df, ["panel"])
    )


def publish_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    municipality: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Publish the picklist, KPIs, weekly curves and seasonality per region and municipality as one table."""
    regional_df = ingest_regional_notifications(spark, data_dir, season)
    return publish_dashboard(
        spark, regional_df, new_scratch_path(spark, "dashboard"), municipality
    ).table


def regional_actuals(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return gap-filled weekly case counts per region from the forecast year's extract."""
    inputs = InputTables(spark, data_dir)
    return build_actuals(
        spark, inputs.notifications(), inputs.municipalities(), season.year
    ).table


def weekly_epidemic_curve(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return gap-filled weekly case counts per region for the history years, with the period mean."""
    weekly_counts, exclusion_summary = count_weekly_with_audit(
        InputTables(spark, data_dir).monitored(season.history_years), REGION_KEYS
    )
    curve = series.with_period_mean(
        cases.build_weekly_series(weekly_counts, REGION_KEYS), REGION_KEYS
    )
    return finish_job("epidemic curve", curve, notifications=exclusion_summary).table


def combined_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gap-filled weekly series across all monitored municipalities and extracts, with its mean.

    Spark warns about an unpartitioned window, but it only processes the aggregated weekly counts (52 rows a year).
    """
    return series.with_period_mean(InputTables(spark, data_dir).series(keys=()), ())


def municipality_weekly_counts(
    spark: SparkSession, data_dir: str, municipality: str | None = None
) -> DataFrame:
    """Return gap-filled weekly case counts across all extracts, for every municipality or a single one."""
    notifications = cases.filter_by_municipality(
        InputTables(spark, data_dir).monitored(), municipality
    )
    return cases.build_weekly_series(
        cases.aggregate_weekly_counts(notifications, MUNICIPALITY_KEYS),
        MUNICIPALITY_KEYS,
    )


def surveillance_summary(
    spark: SparkSession,
    data_dir: str,
    municipality: str | None = None,
    season: Season = DEFAULT_SEASON,
) -> DataFrame:
    """Return the dashboard KPIs for each region and municipality, as numbers and as display text.

    ``scope`` is a municipality code, or ``ALL`` for the regional rollup. ``total`` includes notifications without a
    parseable date; the weekly mean and peak exclude them.
    """
    notifications = cases.filter_by_municipality(
        InputTables(spark, data_dir).monitored(season.history_years), municipality
    )
    return surveillance.compute_summary_metrics(
        notifications, with_regions=municipality is None
    )


def monthly_seasonality(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Count cases per region and calendar month to show when demand peaks."""
    return surveillance.count_cases_by_month(
        InputTables(spark, data_dir).monitored(season.history_years), REGION_KEYS
    )


def municipality_picklist(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the municipalities that have notifications, in each region's picklist order."""
    inputs = InputTables(spark, data_dir)
    return surveillance.build_picklist(
        inputs.monitored(season.history_years), inputs.municipalities()
    )


def earliest_cases(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each region's earliest cases, to spot outlier dates that would extend a series."""
    return surveillance.get_earliest_cases(
        InputTables(spark, data_dir).monitored(), count
    )


def latest_weeks(
    spark: SparkSession, data_dir: str, count: int = 10, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return each region's last weeks before the forecast year, which seed the forecast."""
    history = series.before(
        InputTables(spark, data_dir).series(season.history_years), season.start
    )
    return series.get_latest_weeks(history, REGION_KEYS, count)


def yearly_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per region and year, to rank this season against earlier ones."""
    return series.compute_season_stats(
        InputTables(spark, data_dir).series(), REGION_KEYS
    )


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each municipality's outbreaks, defined as consecutive weeks above its long-term mean."""
    weekly_counts = InputTables(spark, data_dir).tally(keys=MUNICIPALITY_KEYS)
    return series.find_episodes_above_mean(
        cases.weeks_with_cases(weekly_counts, MUNICIPALITY_KEYS), MUNICIPALITY_KEYS
    )


def sudden_rise_alerts(
    spark: SparkSession,
    data_dir: str,
    baseline_weeks: int = 7,
    guard_weeks: int = 2,
    deviations: int = 3,
) -> DataFrame:
    """Detect weeks when a municipality's cases spike above its recent baseline. Needs no model or past seasons."""
    weekly_series = InputTables(spark, data_dir).series(keys=MUNICIPALITY_KEYS)
    return transmission.detect_case_spikes(
        weekly_series, MUNICIPALITY_KEYS, baseline_weeks, guard_weeks, deviations
    )


def reproduction_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's weekly reproduction number. A ``lower`` bound above 1 indicates a growing epidemic."""
    return transmission.reproduction(InputTables(spark, data_dir).series(), REGION_KEYS)


def peak_week_hotspots(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the top ``count`` municipalities in each region's yearly peak week, with their share of cases."""
    return surveillance.get_top_peak_contributors(
        InputTables(spark, data_dir).monitored(), count
    )


def approx_weekly_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly geographic spread as approximate distinct counts of affected locations and facilities."""
    return sketches.estimate_weekly_spread(InputTables(spark, data_dir).notifications())
