"""Build, incrementally update and analyze the models' feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import MUNICIPALITY_KEYS, REGION_KEYS, Keys
from feverline.operators import cases, features, recursion, revisions, splits, weather
from feverline.operators.series import before, count_rows
from feverline.plans.inputs import (
    InputTables,
    count_weekly_with_audit,
    read_history_rows,
)
from feverline.reporting import JobResult, finish_job
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources import files, schemas
from feverline.sources.keyed_table import DELETED_COLUMN, KeyedTable, partition_by_year
from feverline.sources.landing import read_extracts
from feverline.sources.parquet import (
    Source,
    read_table,
    write_table,
    write_year_partitions,
)
from feverline.sources.task_size import small_tasks
from feverline.sources.workspace import new_scratch_path, stage


def build_history_features(
    spark: SparkSession,
    regional: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    strict: bool = False,
) -> JobResult:
    """Write the history model's training table from the history years of the regional case table.

    Rows with a malformed date are left out and reported or, with ``strict``, fail the job.
    """
    weekly_counts, audit = count_weekly_with_audit(
        read_history_rows(spark, regional, season), keys, strict
    )
    table = write_table(
        features.build_history_feature_table(
            cases.build_weekly_series(weekly_counts, keys), keys
        ),
        target,
    )
    return finish_job(
        "history features", table, notifications=audit, weeks=count_rows(table)
    )


def build_climate_features(
    spark: SparkSession,
    regional: Source,
    weather_daily: Source,
    municipalities: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    strict: bool = False,
) -> JobResult:
    """Write the climate model's table from the regional case table and the daily weather.

    It runs through the forecast year, whose weeks have real weather but placeholder counts.
    """
    readings = weather.get_monitored_readings(
        read_table(spark, weather_daily, schemas.WEATHER_DAILY),
        read_table(spark, municipalities, schemas.MUNICIPALITIES),
    )
    date_range = (season.history_start, season.end)
    weekly_counts, audit = count_weekly_with_audit(
        read_history_rows(spark, regional, season), keys, strict
    )
    weekly_weather = weather.aggregate_readings_to_weekly(
        weather.filter_readings_for_weeks(readings, *date_range), keys
    )
    joined = weather.join_weather_and_cases(
        weekly_weather, cases.weeks_with_cases(weekly_counts, keys), keys
    )
    with small_tasks(readings, weekly_counts):
        table = write_table(
            features.build_climate_feature_table(joined, keys, *date_range), target
        )
    return finish_job(
        "climate features", table, notifications=audit, weeks=count_rows(table)
    )


def update_history_features(
    spark: SparkSession,
    extracts: Source,
    municipalities: Source,
    target: str,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Incrementally update the ``features`` table under ``target`` from new or republished extracts.

    Weekly counts are stored per extract, so unchanged years are not reprocessed, and only changed rows
    are upserted. The ``status`` column gives each result row's change type for this update.
    """
    municipality_lookup = read_table(spark, municipalities, schemas.MUNICIPALITIES)
    notifications = cases.select_monitored_notifications(
        read_extracts(spark, extracts), municipality_lookup
    )
    extract_counts = cases.aggregate_weekly_counts(
        read_history_rows(spark, notifications, season), [*REGION_KEYS, "source_year"]
    )
    weekly_counts = (
        write_year_partitions(extract_counts, files.join(target, "weekly_counts"))
        .groupBy(*REGION_KEYS, "week_end")
        .agg(F.sum("cases").alias("cases"))
    )
    new_features = features.build_history_feature_table(
        cases.build_weekly_series(weekly_counts, REGION_KEYS), REGION_KEYS
    )
    keys = [*REGION_KEYS, "week_end"]
    table = KeyedTable.like(
        new_features,
        files.join(target, "features"),
        keys,
        partition_by_year("week_end"),
    )
    if not table.exists():
        table.replace(new_features)
        current = table.read().withColumn("status", F.lit(revisions.ADDED))
        return finish_job(
            "feature update", current, changes=count_rows(current, ["status"])
        )

    compare_columns = ["cases", *features.HISTORY_LAG_CONFIG.names]
    changes = stage(
        revisions.diff_rows(table.read(), new_features, keys, compare_columns),
        "feature-changes",
    )
    if table.is_unfinished() or not changes.isEmpty():
        table.upsert(
            changes.withColumn(DELETED_COLUMN, F.col("status") == revisions.REMOVED)
        )
    current = (
        table.read()
        .join(changes.select(*keys, "status"), keys, "left")
        .fillna({"status": revisions.SAME})
    )
    return finish_job(
        "feature update", current, changes=count_rows(changes, ["status"])
    )


def history_features(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the history model's feature table: one row per region and week after an eight-week warm-up."""
    regional = InputTables(spark, data_dir).regional()
    target = new_scratch_path(spark, "history-features")
    return build_history_features(spark, regional, target, season=season).table


def climate_features(
    spark: SparkSession,
    data_dir: str,
    season: Season = DEFAULT_SEASON,
    keys: Keys = REGION_KEYS,
) -> DataFrame:
    """Return each region's weekly cases and weather with calendar features, case lags and weather lags."""
    tables = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "climate-features")
    inputs = tables.regional(), tables.weather_daily(), tables.municipalities()
    return build_climate_features(spark, *inputs, target, keys, season).table


def municipality_climate_features(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the climate feature table with one series per municipality instead of per region."""
    return climate_features(spark, data_dir, season, MUNICIPALITY_KEYS)


def refresh_history_features(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Return the stored history features after loading republished extracts, with each row's change status."""
    tables = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "history-features")
    municipalities = tables.municipalities()
    update_history_features(
        spark, tables.notifications(), municipalities, target, season
    )
    return update_history_features(
        spark, tables.republished_notifications(), municipalities, target, season
    ).table


def chronological_splits(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Assign each training week its split role for the holdout backtest, the gap backtest and the final fit."""
    role_columns = {
        "holdout_role": splits.holdout_role(season.holdout_start),
        "gap_role": splits.gap_role(
            season.gap_start, season.holdout_start, season.start
        ),
        "final_role": splits.final_role(REGION_KEYS, season.start),
    }
    features_df = features.build_history_feature_table(
        InputTables(spark, data_dir).series(season.history_years), REGION_KEYS
    )
    assignments = stage(
        features_df.select(*REGION_KEYS, "week_end").withColumns(role_columns), "splits"
    )
    role_counts = count_rows(
        assignments.unpivot([], list(role_columns), "split", "role"), ["split", "role"]
    )
    return finish_job(
        "splits", assignments, rows_per_role=role_counts.orderBy("split", "role")
    ).table


def weather_lag_correlation(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Compute the Pearson correlation of cases with each lagged weather measure, to validate the choice of lags.

    Only the history years are used, because later weeks contain placeholder case counts.
    """
    return features.compute_lag_correlations(
        before(climate_features(spark, data_dir, season), season.start), REGION_KEYS
    )


def forecast_readiness(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Check that each region has the consecutive weeks a climate forecast requires, and report the reason if not."""
    features_df = climate_features(spark, data_dir, season)
    municipalities = InputTables(spark, data_dir).municipalities()
    return recursion.check_forecast_readiness(
        features_df,
        municipalities,
        REGION_KEYS,
        features.CLIMATE_LAG_CONFIG,
        season.start,
    )
