"""Handle schema drift in extracts whose column names and types change from year to year."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from feverline.functions.dates import parse_day
from feverline.functions.text import quoted, trim_space
from feverline.sources.schemas import NOTIFICATIONS

# Current and legacy column names for the municipality of residence code, newest first.
CODE_COLUMNS = ("id_mn_resi", "mun_resid")


def coalesce_existing_columns(
    df: DataFrame,
    candidates: Sequence[str],
    data_type: DataType | str = "string",
    required: bool = False,
) -> Column:
    """Return the first non-null value among the candidate columns that exist in ``df``."""
    column_names = {name.lower() for name in df.columns}
    existing_cols = [
        F.col(name).cast(data_type)
        for name in candidates
        if name.lower() in column_names
    ]
    if required and not existing_cols:
        raise ValueError(
            f"expected one of the columns {list(candidates)}, found {df.columns}"
        )
    return F.coalesce(*existing_cols, F.lit(None).cast(data_type))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types. Missing columns are filled with null."""
    return df.select(
        *[
            coalesce_existing_columns(df, [f.name], f.dataType).alias(f.name)
            for f in schema
        ]
    )


def union_with_schema(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: StructType
) -> DataFrame:
    """Conform the inputs to ``schema`` and union them, keeping duplicates. The result is empty if ``dfs`` is empty."""
    if not dfs:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [conform_to_schema(df, schema) for df in dfs])


def union_extracts(spark: SparkSession, extracts: Sequence[DataFrame]) -> DataFrame:
    """Union the extracts, with the ``NOTIFICATIONS`` columns first, followed by any extra columns.

    Column names are lowercased. Since types may change from year to year, all columns except ``source_year`` are cast
    to strings: integers as digits, floats with their ``.0``, dates as ``yyyy-MM-dd`` and nested values as JSON.
    """

    def normalize_schema(extract: DataFrame) -> DataFrame:
        columns = {
            field.name: F.lit(None).cast(field.dataType) for field in NOTIFICATIONS
        }
        columns |= {
            field.name.lower(): _cast_to_string(field) for field in extract.schema
        }
        columns["source_year"] = coalesce_existing_columns(
            extract, ["source_year"], "int"
        )
        return extract.select(*(value.alias(name) for name, value in columns.items()))

    if not extracts:
        return spark.createDataFrame([], NOTIFICATIONS)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(normalize_schema, extracts),
    )


def normalize_extract(extract: DataFrame, layout: str) -> DataFrame:
    """Tag an extract with its layout and derive a trimmed ``id_mn_resi`` and a ``notified_on`` date."""
    raw_date = F.col("dt_notific")
    is_date = extract.select(raw_date).schema[0].dataType == DateType()
    return extract.withColumns(
        {
            "layout": F.lit(layout),
            "id_mn_resi": trim_space(coalesce_existing_columns(extract, CODE_COLUMNS)),
            "notified_on": raw_date if is_date else parse_day(raw_date),
        }
    )


def _cast_to_string(field: StructField) -> Column:
    value = quoted(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(value)
    if isinstance(field.dataType, DoubleType | FloatType):
        # A plain cast would use scientific notation for whole numbers of ten million or more.
        return F.when(value % 1 == 0, F.format_string("%.1f", value)).otherwise(
            value.cast("string")
        )
    return value.cast("string")
