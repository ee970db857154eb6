"""Readers for landing files: Parquet part files, one extract per year, one forecast per model."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feverline.operators.layouts import (
    coalesce_existing_columns,
    union_with_schema,
    union_extracts,
)
from feverline.reporting import log, warn_if_any
from feverline.sources import files, schemas
from feverline.sources.parquet import MissingInputError, Source, read_table
from feverline.sources.task_files import open_file

PARQUET_GLOB = "*.parquet"

_YEAR_PLACEHOLDER = "{year}"


def read_parquet_files(
    spark: SparkSession,
    path: Source,
    schema: StructType | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read the ``.parquet`` files at a file, directory or glob path as one table, inferring the schema by default.

    A column missing from a file is null for that file's rows. A corrupt file fails the query unless
    ``skip_unreadable`` is set, in which case any rows read before the corruption are kept.
    """
    options = {
        "pathGlobFilter": PARQUET_GLOB,
        "mergeSchema": True,
        "ignoreCorruptFiles": skip_unreadable,
    }
    return read_table(spark, path, schema, **options)


def find_unreadable_files(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Return the files that ``read_parquet_files`` fully or partly skips, with the readable row count of each.

    Spark only logs skipped files, so this compares the row count in each footer with the number of rows
    that can be decoded. This also distinguishes a file without a footer from a valid empty file.
    """

    def read_footer_count(path: str) -> int | None:
        with open_file(path) as stream, suppress(pa.ArrowException, OSError):
            return pq.read_metadata(stream).num_rows

    def read_footer_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(read_footer_count, paths.to_pylist()), pa.int64())
            for paths in batches
        )

    file_path = F.col("_metadata.file_path").alias("file")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", PARQUET_GLOB)
        .load(str(path))
    )
    expected_counts = files_df.select(
        file_path, F.arrow_udf(read_footer_counts, "long")("path").alias("due")
    )
    df = read_parquet_files(spark, path, schema, skip_unreadable=True)
    # The hash value is irrelevant; computing it forces Spark to decode every column.
    actual_counts = df.groupBy(file_path).agg(
        F.count_if(F.hash(*df.columns) >= -(2**31)).alias("rows_read")
    )
    joined_df = expected_counts.join(actual_counts, "file", "left").fillna(
        {"rows_read": 0}
    )
    return joined_df.filter(~F.col("rows_read").eqNullSafe(F.col("due"))).select(
        "file", "rows_read"
    )


def read_extracts(
    spark: SparkSession,
    source: Source,
    years: Sequence[int] | None = None,
    assumed_year: int | None = None,
) -> DataFrame:
    """Read notification extracts, whatever their stored types, and combine them with ``union_extracts``.

    ``source`` is a table, or a path template such as ``landing/DENG{year}.parquet`` for one extract per year. Files
    without ``source_year`` use ``assumed_year``, falling back to the year in their name, if any. If given, ``years``
    limits the result to the extracts for those years.
    """
    if isinstance(source, DataFrame):
        extracts = union_extracts(spark, [source])
    elif _YEAR_PLACEHOLDER in str(source):
        extracts = union_with_source_year(
            spark, _read_yearly_extracts(spark, str(source), years)
        )
    else:
        raw_df = read_parquet_files(spark, source)
        if "source_year" not in map(str.lower, raw_df.columns):
            raw_df = raw_df.withColumn(
                "source_year", F.lit(assumed_year or _parse_year_from_path(source))
            )
        extracts = union_extracts(spark, [raw_df])
    return (
        extracts
        if years is None
        else extracts.filter(F.col("source_year").isin(list(years)))
    )


def list_stored_columns(spark: SparkSession, source: Source) -> list[str]:
    """Return the column names physically present in the files of a ``read_extracts`` source."""
    is_yearly = isinstance(source, str) and _YEAR_PLACEHOLDER in source
    extracts = (
        _read_yearly_extracts(spark, source, None).values()
        if is_yearly
        else [read_parquet_files(spark, source)]
    )
    return list(dict.fromkeys(name for df in extracts for name in df.columns))


def read_landed_extracts(spark: SparkSession, source: str) -> dict[int, DataFrame]:
    """Read the raw extracts in a landing directory, or the single extract at ``source``, keyed by the year in each name.

    An extract is a ``.parquet`` file or a directory of them. Other files are ignored.
    """
    if _YEAR_PLACEHOLDER in str(source):
        return _read_yearly_extracts(spark, str(source), None)
    entries = [
        path
        for path in files.glob(spark, files.join(source, "[!_.]*"))
        if _contains_parquet(spark, path)
    ]
    if files.count(spark, source) and not entries and not files.is_file(spark, source):
        log.warning("nothing has landed in %s", source)
        return {}
    if not any(map(_parse_year_from_path, entries)):
        extract = read_parquet_files(spark, source)
        if not _parse_year_from_path(source):
            raise ValueError(f"no extract at {source} has a year in its name")
        return {_parse_year_from_path(source): extract}

    warn_if_any(
        "skipped extracts without a year in their name",
        [path for path in entries if not _parse_year_from_path(path)],
    )
    paths_by_year = {}
    for path in sorted(
        filter(_parse_year_from_path, entries), key=_parse_year_from_path
    ):
        if (
            existing_path := paths_by_year.setdefault(_parse_year_from_path(path), path)
        ) != path:
            raise ValueError(
                f"{existing_path} and {path} are of the same year; put the parts of one extract in a folder"
            )
    return {
        year: read_parquet_files(spark, path) for year, path in paths_by_year.items()
    }


def union_with_source_year(
    spark: SparkSession, extracts: Mapping[int, DataFrame]
) -> DataFrame:
    """Union extracts, setting ``source_year`` from the mapping key regardless of their dates or existing columns."""
    return union_extracts(
        spark,
        [df.withColumn("source_year", F.lit(year)) for year, df in extracts.items()],
    )


def read_forecasts(
    spark: SparkSession, sources: Mapping[str, Source], skip_missing: bool = False
) -> DataFrame:
    """Read and union one forecast table per model. The value column may be named ``prediction`` or ``cases``."""
    forecasts = []
    for model, source in sources.items():
        try:
            forecast = read_table(spark, source)
        except MissingInputError as error:
            if not skip_missing:
                raise
            log.warning("no forecast of model %s: %s", model, error)
        else:
            prediction = coalesce_existing_columns(
                forecast, ("prediction", "cases"), "double", required=True
            )
            forecasts.append(
                forecast.withColumns({"model": F.lit(model), "prediction": prediction})
            )
    return union_with_schema(spark, forecasts, schemas.FILED_FORECASTS)


def _read_yearly_extracts(
    spark: SparkSession, path_template: str, years: Sequence[int] | None
) -> dict[int, DataFrame]:
    """Read the extracts for ``years``, or all that match the template if it is None. Missing years are skipped."""
    if years is None:
        matched_paths = files.glob(
            spark, path_template.replace(_YEAR_PLACEHOLDER, "[0-9]" * 4)
        )
        years = sorted(
            {
                int(digits)
                for path in matched_paths
                for digits in re.findall("(?=([0-9]{4}))", path)
            }
        )
    paths = {
        year: path_template.replace(_YEAR_PLACEHOLDER, str(year)) for year in years
    }
    return {
        year: read_parquet_files(spark, path)
        for year, path in paths.items()
        if _contains_parquet(spark, path)
    }


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    is_parquet_file = path.endswith(".parquet") and any(
        files.is_file(spark, match) for match in files.glob(spark, path)
    )
    return is_parquet_file or files.count(spark, files.join(path, PARQUET_GLOB)) > 0


def _parse_year_from_path(path: str) -> int | None:
    """Parse the year from the last path component. Randomly generated part file names yield None."""
    basename = str(path).rstrip("/").rpartition("/")[2]
    year_match = re.search("(?<![0-9])(19|20)[0-9]{2}(?![0-9])", basename)
    return (
        int(year_match[0])
        if year_match and not re.match("part-|[0-9a-f]{32}", basename)
        else None
    )
