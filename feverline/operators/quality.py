"""Data quality checks on national extracts: which rows a filter would drop, and why."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.dates import day_status, parse_day
from feverline.functions.numbers import zero_if_null
from feverline.functions.text import trim_space
from feverline.operators.cases import attach_region, with_weeks
from feverline.operators.lookup import join_lookup

# Municipality code formats, identified by length: 123456, 1234567 (check digit), 123456.0 (float).
CODE_FORMAT_LENGTHS = {"six_digit_rows": 6, "seven_digit_rows": 7, "decimal_rows": 8}
_CODE_FORMAT_PATTERN = r"\A[0-9]{6}([0-9]|\.0)?\z"
_CODE_TYPES = {"string": "text", "float": "double"} | dict.fromkeys(
    ("tinyint", "smallint", "int", "bigint"), "integer"
)


def _sum_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("rows"))))


def _compact_text_key(text: Column) -> Column:
    """Return a grouping key of at most 64 bytes, hashing long values to avoid shuffling free text."""
    return F.when(F.octet_length(text) >= 64, F.sha2(text, 256)).otherwise(text)


def count_extract_rows(extracts: DataFrame, code: Column) -> DataFrame:
    """Count total ``rows`` and rows with a non-null code per extract."""
    return extracts.groupBy("source_year").agg(
        F.count("*").alias("rows"), F.count(code).alias("coded_rows")
    )


def count_code_formats(notifications: DataFrame) -> DataFrame:
    """Count ``rows`` per extract and six-digit ``municipality``, in total and per format in ``CODE_FORMAT_LENGTHS``.

    Rows with any other code are grouped under a null municipality, so the counts cover the whole extract.
    """
    code = F.col("code")
    format_aggs = [
        _sum_rows_where(F.length(code) == length).alias(name)
        for name, length in CODE_FORMAT_LENGTHS.items()
    ]
    return (
        notifications.groupBy(
            "source_year", trim_space(F.col("id_mn_resi")).alias("code")
        )
        .agg(F.count("*").alias("rows"))
        .groupBy(
            "source_year",
            F.when(code.rlike(_CODE_FORMAT_PATTERN), code.substr(1, 6)).alias(
                "municipality"
            ),
        )
        .agg(F.sum("rows").alias("rows"), *format_aggs)
    )


def summarize_formats_by_municipality(
    format_counts: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Report ``count_code_formats`` output for every extract and monitored municipality, including null years."""
    # Collect one small entry per yearly extract, so unmatched municipalities still get a row for each.
    extract_totals = (
        format_counts.groupBy("source_year")
        .agg(F.sum("rows").alias("extract_rows"))
        .agg(F.collect_list(F.struct("source_year", "extract_rows")))
    )
    code_counts = format_counts.select(
        F.col("source_year").alias("year"),
        F.col("municipality").alias("code"),
        *CODE_FORMAT_LENGTHS,
    )
    join_condition = F.col("source_year").eqNullSafe(F.col("year")) & (
        F.col("municipality") == F.col("code")
    )
    return (
        municipalities.select("municipality", F.inline(extract_totals.scalar()))
        .join(code_counts, join_condition, "left")
        .select("source_year", "municipality", "extract_rows", *CODE_FORMAT_LENGTHS)
        .fillna(0, list(CODE_FORMAT_LENGTHS))
    )


def summarize_formats_by_extract(
    format_counts: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Sum ``count_code_formats`` output over monitored municipalities, alongside the total ``extract_rows``."""
    joined = join_lookup(
        format_counts,
        municipalities.select("municipality", F.lit(True).alias("listed")),
        "municipality",
        "left",
    )
    format_aggs = [
        F.sum(F.when(F.col("listed"), F.col(name)).otherwise(0)).alias(name)
        for name in CODE_FORMAT_LENGTHS
    ]
    return joined.groupBy("source_year").agg(
        F.sum("rows").alias("extract_rows"), *format_aggs
    )


def get_code_type(extract: DataFrame) -> str:
    """Return the type of ``id_mn_resi``: ``text``, ``integer``, ``double``, ``absent`` or another Spark type."""
    code_dtype = {name.lower(): dtype for name, dtype in extract.dtypes}.get(
        "id_mn_resi", "absent"
    )
    return _CODE_TYPES.get(code_dtype, code_dtype)


def profile_codes(notifications: DataFrame, num_samples: int = 5) -> DataFrame:
    """Return ``count_extract_rows`` output with each extract's most frequent raw codes, quoted to show padding."""
    code = F.col("id_mn_resi")
    frequency_rank = F.row_number().over(
        Window.partitionBy("source_year").orderBy(F.desc("rows"), code)
    )
    sorted_codes = F.sort_array(
        F.collect_list(F.struct("place", F.format_string("'%s'", code).alias("quoted")))
    )
    sample_codes = (
        notifications.filter(code.isNotNull())
        .groupBy("source_year", code)
        .agg(F.count("*").alias("rows"))
        .withColumn("place", frequency_rank)
        .filter(F.col("place") <= num_samples)
        .groupBy(F.col("source_year").alias("year"))
        .agg(F.array_join(sorted_codes["quoted"], ", ").alias("sample_codes"))
    )
    join_condition = F.col("source_year").eqNullSafe(F.col("year"))
    return (
        count_extract_rows(notifications, code)
        .join(sample_codes, join_condition, "left")
        .drop("year")
    )


def summarize_date_statuses(notifications: DataFrame) -> DataFrame:
    """Return the row count and date range per extract and ``day_status``, parsing only distinct date strings."""
    raw_date = F.col("dt_notific")
    return (
        notifications.groupBy("source_year", raw_date)
        .agg(F.count("*").alias("rows"))
        .groupBy("source_year", day_status(raw_date).alias("status"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min(parse_day(raw_date)).alias("first_date"),
            F.max(parse_day(raw_date)).alias("last_date"),
        )
    )


def reconcile_row_counts(
    notifications: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count each extract's rows by category: missing code, unmonitored municipality, no valid date, or case.

    Cases are grouped by all columns to count duplicates. Other rows have those columns nulled first, so partial
    aggregation reduces them to a few counts before the shuffle, as it does for duplicate rows.
    """
    category = (
        F.when(F.coalesce("municipality", F.lit("")) == "", "no_code")
        .when(F.col("health_region").isNull(), "unlisted")
        .when(F.col("notified_on").isNull(), "undated")
        .when(F.year("notified_on") != F.col("source_year"), "other_year")
        .otherwise("same_year")
    )
    is_case = F.col("fate").isin("same_year", "other_year")
    dedup_keys = [
        F.when(
            is_case,
            _compact_text_key(F.col(name)) if dtype == "string" else F.col(name),
        ).alias(name)
        for name, dtype in notifications.dtypes
        if name != "source_year"
    ]

    def count_category(name: str) -> Column:
        return _sum_rows_where(F.col("fate") == name).alias(f"{name}_rows")

    return (
        with_weeks(attach_region(notifications, municipalities, how="left"))
        .withColumn("fate", category)
        .groupBy("source_year", "fate", *dedup_keys)
        .agg(F.count("*").alias("rows"))
        .groupBy("source_year")
        .agg(
            F.sum("rows").alias("total_rows"),
            count_category("no_code"),
            count_category("unlisted"),
            count_category("undated"),
            _sum_rows_where(is_case).alias("case_rows"),
            count_category("other_year"),
            (_sum_rows_where(is_case) - F.count_if(is_case)).alias("repeated_rows"),
        )
    )
