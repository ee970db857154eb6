"""The regional case table: loading it from national extracts, and reloading years that are issued again."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feverline.columns import REGION_KEYS
from feverline.functions.dates import is_malformed_date, parse_day_strict
from feverline.operators.cases import (
    attach_region,
    select_monitored_notifications,
    aggregate_weekly_counts,
)
from feverline.operators.layouts import (
    CODE_COLUMNS,
    coalesce_existing_columns,
    normalize_extract,
    union_with_schema,
)
from feverline.operators.quality import count_extract_rows
from feverline.operators.revisions import diff_weekly_counts
from feverline.operators.series import count_rows
from feverline.plans.inputs import InputTables, read_regional
from feverline.reporting import JobResult, finish_job, warn_if_any
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources import schemas
from feverline.sources.landing import (
    read_landed_extracts,
    read_extracts,
    read_parquet_files,
    union_with_source_year,
    find_unreadable_files,
)
from feverline.sources.parquet import (
    Source,
    count_input_files,
    read_table,
    list_year_partitions,
    write_table,
    write_year_partitions,
)
from feverline.sources.workspace import new_scratch_path, stage

DENGUE = "DENG"
ARCHIVE_YEARS = (2015, 2016, 2017, 2018)


def ingest_extracts(
    spark: SparkSession,
    source: Source,
    years: Sequence[int] | None,
    municipalities: Source,
    target: str,
    keep_other_years: bool = True,
) -> JobResult:
    """Write the monitored rows from the given extract years (all years if None) and return every stored year.

    ``source`` is a table with ``source_year``, or a path template with ``{year}`` for one file per year. A year
    with monitored rows overwrites its partition, so this job also loads republished extracts. A year without
    monitored rows writes nothing. All source columns are preserved as strings. Only the residence code is cleaned;
    duplicates and malformed dates are left for downstream jobs.
    """
    extracts = read_extracts(spark, source, years)
    notifications = select_monitored_notifications(
        extracts, read_table(spark, municipalities, schemas.MUNICIPALITIES)
    )
    existing_years = list_year_partitions(spark, target)
    stored_df = write_year_partitions(
        notifications, target, keep_other_years, order=["id_mn_resi"]
    )
    # Years added by this load are known to be usable, so avoid rescanning their extracts.
    years_to_check = set(years or ()) - (
        list_year_partitions(spark, target) - existing_years
    )
    skipped_years = (
        {}
        if years is None
        else _check_unusable_years(
            extracts, sorted(years_to_check), F.col("id_mn_resi")
        )
    )
    if count_input_files(stored_df):
        # Merge schemas because partitions from earlier loads may have columns that this load lacks.
        merged_df = read_table(spark, target, mergeSchema=True)
        stored_df = stored_df.limit(0).unionByName(merged_df, allowMissingColumns=True)

    requested_years_df = spark.range(1).select(
        F.explode(F.lit(list(years or ())).cast("array<int>")), F.lit(0)
    )
    yearly_counts = (
        count_rows(stored_df, ["source_year"])
        .union(requested_years_df)
        .groupBy("source_year")
    )
    yearly_counts = yearly_counts.agg(F.sum("rows").alias("rows")).orderBy(
        "source_year"
    )
    return finish_job(
        "ingest",
        stored_df,
        rows_per_year=yearly_counts,
        rows_in_total=count_rows(stored_df),
        **skipped_years
    )


def ingest_landing(
    spark: SparkSession, landing: str, municipalities: Source, target: str
) -> JobResult:
    """Ingest all raw extracts in a landing directory. Each is a file or directory with its year in the name."""
    extracts = read_landed_extracts(spark, landing)
    return ingest_extracts(
        spark,
        union_with_source_year(spark, extracts),
        list(extracts),
        municipalities,
        target,
    )


def load_cases(
    spark: SparkSession, regional: Source, target: str, quarantine: str | None = None
) -> JobResult:
    """Write the regional case table with its dates typed as ``notified_on``. A missing date becomes null.

    A malformed date fails the job and leaves an earlier table as it is, unless ``quarantine`` names a place to which
    such rows go unchanged. The result has the rows of both tables, each with its ``outcome``.
    """
    notifications = read_regional(spark, regional)
    raw_date = F.col("dt_notific")
    if quarantine is None:
        notifications.agg(F.max(parse_day_strict(raw_date))).collect()
        quarantined_df = notifications.limit(0)
    else:
        quarantined_df = write_table(
            notifications.filter(is_malformed_date(raw_date)), quarantine
        )
        notifications = notifications.filter(~is_malformed_date(raw_date))
    loaded_df = write_table(
        notifications.withColumn("notified_on", parse_day_strict(raw_date)), target
    )
    combined_df = loaded_df.withColumn("outcome", F.lit("loaded")).unionByName(
        quarantined_df.withColumn("outcome", F.lit("quarantined")),
        allowMissingColumns=True,
    )
    return finish_job(
        "strict load", combined_df, outcomes=count_rows(combined_df, ["outcome"])
    )


def select_archived(
    spark: SparkSession,
    source: Source,
    municipalities: Source,
    disease: str,
    years: Sequence[int],
    code_columns: Sequence[str] = CODE_COLUMNS,
) -> JobResult:
    """Select monitored rows from one disease's archived extracts, coalescing ``code_columns`` into the residence code.

    If the archive is partitioned as ``disease=.../source_year=...``, partition pruning skips all other directories.
    """
    schema = StructType(list(schemas.ARCHIVED_NOTIFICATIONS))
    for name in sorted({name.lower() for name in code_columns} - set(schema.names)):
        schema.add(name, "string")
    extracts = read_table(spark, source, schema).filter(
        (F.col("disease") == disease) & F.col("source_year").isin(list(years))
    )
    code = coalesce_existing_columns(extracts, code_columns)
    notifications = attach_region(
        extracts, read_table(spark, municipalities, schemas.MUNICIPALITIES), code
    ).select(
        "source_year",
        "municipality",
        "health_region",
        F.col("dt_notific").alias("notified_on"),
    )
    return finish_job(
        "archive", notifications, **_check_unusable_years(extracts, years, code)
    )


def count_landed(
    spark: SparkSession,
    source: str,
    municipalities: Source,
    skip_unreadable: bool = False,
) -> JobResult:
    """Count the monitored rows per extract and region in a landing file, directory or glob pattern.

    An unreadable file fails the job unless ``skip_unreadable`` is set, in which case skipped files are reported.
    """
    schema = StructType(
        [schemas.NOTIFICATIONS[name] for name in ("id_mn_resi", "source_year")]
    )
    notifications = attach_region(
        read_parquet_files(spark, source, schema, skip_unreadable),
        read_table(spark, municipalities, schemas.MUNICIPALITIES),
    )
    counts = count_rows(notifications, ["source_year", *REGION_KEYS]).withColumnRenamed(
        "rows", "kept_rows"
    )
    if not skip_unreadable:
        return finish_job("landing", counts)
    skipped_files = find_unreadable_files(spark, source, schema)
    warn_if_any("skipped unreadable files", skipped_files)
    return finish_job("landing", counts, skipped_files=skipped_files)


def ingest_regional_notifications(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """The regional case table of the history years, written year by year."""
    tables = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "regional-notifications")
    return ingest_extracts(
        spark,
        tables.notifications(),
        season.history_years,
        tables.municipalities(),
        target,
    ).table


def strict_case_load(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Every row of the regional case table, either loaded with a typed date or quarantined for a malformed one."""
    regional = ingest_regional_notifications(spark, data_dir, season)
    outcomes = load_cases(
        spark,
        regional,
        new_scratch_path(spark, "cases"),
        new_scratch_path(spark, "quarantine"),
    ).table
    return outcomes.select(
        "id_mn_resi",
        "health_region",
        "source_year",
        "dt_notific",
        "notified_on",
        "outcome",
    )


def regional_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored rows per region and extract, with region subtotals under a null ``source_year``."""
    extract_counts = count_rows(
        InputTables(spark, data_dir).monitored(), [*REGION_KEYS, "source_year"]
    )
    grouping_sets = [[*REGION_KEYS, "source_year"], list(REGION_KEYS)]
    return extract_counts.groupingSets(grouping_sets, *REGION_KEYS, "source_year").agg(
        F.sum("rows").alias("kept_rows")
    )


def replace_republished_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional case table after republished extracts have replaced or added their years.

    Notifications have no key, so a year is swapped as a whole. The files of other years are not touched.
    """
    tables = InputTables(spark, data_dir)
    target = new_scratch_path(spark, "regional-notifications")
    ingest_extracts(
        spark, tables.notifications(), None, tables.municipalities(), target
    )
    return ingest_extracts(
        spark, tables.republished_notifications(), None, tables.municipalities(), target
    ).table


def weekly_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the regional weekly counts revised by republished extracts."""
    tables = InputTables(spark, data_dir)
    group_keys = [*REGION_KEYS, "source_year"]
    republished = attach_region(
        tables.republished_notifications(), tables.municipalities()
    )
    revised_counts = stage(
        aggregate_weekly_counts(republished, group_keys), "republished-tally"
    )
    years = [
        year for (year,) in revised_counts.select("source_year").distinct().collect()
    ]
    return diff_weekly_counts(
        tables.tally(keys=group_keys), revised_counts, years, REGION_KEYS
    )


def scan_archived_years(
    spark: SparkSession,
    data_dir: str,
    disease: str = DENGUE,
    years: Sequence[int] = ARCHIVE_YEARS,
) -> DataFrame:
    """Return monitored rows from a disease's archived extracts, accepting any known residence code column name."""
    tables = InputTables(spark, data_dir)
    return select_archived(
        spark, tables.archived_notifications(), tables.municipalities(), disease, years
    ).table


def union_drifted_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and current dengue extracts into one national history with a common schema."""
    tables = InputTables(spark, data_dir)
    archived = tables.archived_notifications().filter(F.col("disease") == DENGUE)
    normalized_extracts = [
        normalize_extract(archived, "archived"),
        normalize_extract(tables.notifications(), "current"),
    ]
    return union_with_schema(spark, normalized_extracts, schemas.LONG_HISTORY)


def _check_unusable_years(
    extracts: DataFrame, years: Sequence[int], code: Column
) -> dict[str, list[int]]:
    """Warn about requested years with no extract or no residence codes. Collects one row per year to the driver."""
    extract_counts = count_extract_rows(
        extracts.filter(F.col("source_year").isin(list(years))), code
    )
    coded_rows_by_year = {
        row.source_year: row.coded_rows for row in extract_counts.collect()
    }
    missing_years = sorted(set(years) - set(coded_rows_by_year))
    years_without_code = sorted(
        year for year, count in coded_rows_by_year.items() if count == 0
    )
    warn_if_any("skipped years without an extract", missing_years)
    warn_if_any("skipped years without a code of residence", years_without_code)
    return {"absent_years": missing_years, "years_without_code": years_without_code}
