"""Data quality checks to run on national extracts before using their counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.functions.dates import is_malformed_date
from feverline.operators import quality, sketches
from feverline.operators.series import count_rows
from feverline.plans.inputs import InputTables
from feverline.reporting import JobResult, finish_job, log, warn_if_any
from feverline.sources import schemas
from feverline.sources.landing import (
    read_landed_extracts,
    read_extracts,
    list_stored_columns,
    union_with_source_year,
)
from feverline.sources.parquet import Source, read_table, write_table
from feverline.sources.task_size import fits_one_task, small_tasks
from feverline.sources.workspace import new_scratch_path, stage

MAX_DISPLAY_COLUMNS = 10


class MalformedDateError(ValueError):
    """Raised by strict validation when a date is present but invalid."""


def diagnose_codes(
    spark: SparkSession, source: Source, municipalities: Source
) -> JobResult:
    """Count the formats of each monitored code per extract, and profile the extracts as stored.

    ``source`` is a table, a single raw extract, or a path template containing ``{year}``.
    """
    columns = list_stored_columns(spark, source)
    has_code_column = "id_mn_resi" in map(str.lower, columns)
    if not has_code_column:
        log.warning("the extracts have no column id_mn_resi; it may have been renamed")
    extracts = read_extracts(spark, source)
    format_counts = stage(quality.count_code_formats(extracts), "code-forms")
    return finish_job(
        "code diagnosis",
        quality.summarize_formats_by_municipality(
            format_counts, read_table(spark, municipalities, schemas.MUNICIPALITIES)
        ),
        column_count=len(columns),
        first_columns=columns[:MAX_DISPLAY_COLUMNS],
        has_code_column=has_code_column,
        extracts=quality.profile_codes(extracts),
    )


def diagnose_landing(
    spark: SparkSession, source: str, municipalities: Source
) -> JobResult:
    """Profile a raw yearly extract, or every extract in a landing folder, before ingestion.

    Returns one row per extract with its size, the data type of the residence code, and counts of monitored codes
    in plain, check-digit and float format. Ingestion keeps only the plain format.
    """
    extracts = read_landed_extracts(spark, source)
    schema_summaries = [
        (year, len(extract.columns), quality.get_code_type(extract))
        for year, extract in extracts.items()
    ]
    years_without_code = [
        year for year, _, code_type in schema_summaries if code_type == "absent"
    ]
    warn_if_any("extracts without a column id_mn_resi", years_without_code)

    extracts_df = union_with_source_year(spark, extracts)
    municipalities_df = read_table(spark, municipalities, schemas.MUNICIPALITIES)
    format_counts = quality.summarize_formats_by_extract(
        quality.count_code_formats(extracts_df), municipalities_df
    )
    schema_summary_df = spark.createDataFrame(
        schema_summaries, "source_year int, column_count int, code_type string"
    )
    profile_df = schema_summary_df.join(format_counts, "source_year", "left").fillna(0)
    return finish_job(
        "landing diagnosis",
        profile_df.select(
            "source_year",
            "extract_rows",
            "column_count",
            "code_type",
            *quality.CODE_FORMAT_LENGTHS,
        ),
        first_columns={
            year: extract.columns[:MAX_DISPLAY_COLUMNS]
            for year, extract in extracts.items()
        },
        years_without_code=years_without_code,
        extracts=quality.profile_codes(extracts_df),
    )


def validate_dates(
    spark: SparkSession, source: Source, quarantine: str, strict: bool = False
) -> JobResult:
    """Count notification dates by format and copy rows with malformed dates to ``quarantine``.

    With ``strict``, malformed dates fail the job after they are quarantined. Missing dates never fail it.
    """
    extracts = read_extracts(spark, source)
    quarantined = write_table(
        extracts.filter(is_malformed_date(F.col("dt_notific"))), quarantine
    )
    if strict and (example := quarantined.select("dt_notific").first()):
        raise MalformedDateError(
            f"malformed date {example[0]!r}; all such rows are in {quarantine}"
        )
    return finish_job(
        "date validation",
        quality.summarize_date_statuses(extracts),
        quarantined=count_rows(quarantined),
    )


def diagnose_extract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monitored codes in plain, check-digit and float format. Only plain codes count as cases.

    Returns one row per extract and municipality, so a missing municipality appears with zero counts.
    """
    inputs = InputTables(spark, data_dir)
    return diagnose_codes(
        spark, inputs.path("notifications"), inputs.municipalities()
    ).table


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract's row count, number of rows with a code, and sample raw codes."""
    return quality.profile_codes(InputTables(spark, data_dir).notifications())


def validate_notification_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ISO, compact, missing and malformed dates per extract, and quarantine the malformed rows."""
    return validate_dates(
        spark,
        InputTables(spark, data_dir).notifications(),
        new_scratch_path(spark, "quarantine"),
    ).table


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each extract's row count with its case count.

    Also counts cases dated in another year and cases that are exact duplicates of another row.
    """
    inputs = InputTables(spark, data_dir)
    reconciliation_df = quality.reconcile_row_counts(
        inputs.notifications(), inputs.municipalities()
    )
    if fits_one_task(reconciliation_df):
        return reconciliation_df
    # Each task holds every distinct case it reads. Task size only applies at execution time, so materialize here.
    with small_tasks(reconciliation_df):
        return stage(reconciliation_df, "reconciliation")


def approx_frequent_codes(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find codes in at least ``share`` of an extract's rows, to detect placeholders and large unmonitored towns."""
    inputs = InputTables(spark, data_dir)
    return sketches.find_frequent_codes(
        inputs.notifications(), inputs.municipalities(), share
    )
