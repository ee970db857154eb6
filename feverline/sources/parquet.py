"""Read and write Parquet tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feverline.functions.text import quoted
from feverline.sources import files
from feverline.sources.task_size import split_for_sorting, small_tasks

# A job input: a file, a directory, a glob pattern, or an existing DataFrame.
Source = str | DataFrame

# The partition column of a table that supports upserts, and where merged partitions are staged until published.
PARTITION_COLUMN = "section"
STAGING_PATH = "_unpublished/rows"

# Entries allowed in a table directory: data files, partition directories, markers and checksums.
_TABLE_ENTRIES_GLOB = "{part-*.parquet,source_year=*," + PARTITION_COLUMN + "=*,_*,.*}"


class MissingInputError(FileNotFoundError):
    """Raised when an input path contains no data."""

    def __init__(self, path: str) -> None:
        super().__init__(f"missing input: no Parquet file found at {path}")


def read_table(
    spark: SparkSession,
    source: Source,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a table, raising ``MissingInputError`` if no files are found.

    A corrupt file fails the query regardless of the session default, unless overridden in ``options``.
    """
    if isinstance(source, DataFrame):
        return source
    if not files.is_file(spark, source) and files.count(
        spark, files.join(source, STAGING_PATH, "_SUCCESS")
    ):
        raise ValueError(
            f"a merge into {source} has not finished; if it was stopped, run it again"
        )
    reader = spark.read.option("ignoreCorruptFiles", False).options(**options)
    try:
        df = (reader.schema(schema) if schema else reader).parquet(str(source))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(source) from None
        raise
    # An empty partitioned table has no data files either, but it does have a _SUCCESS marker.
    if count_input_files(df) == 0 and not files.count(
        spark, files.join(source, "_SUCCESS")
    ):
        raise MissingInputError(source)
    return df


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write rows, overwriting any existing table, and return the written table."""
    _require_safe_overwrite(rows, path)
    writer = rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.options(partitionOverwriteMode="static", **options).partitionBy(
        *partition_by
    ).parquet(str(path))
    return _read_back(rows, path)


def write_year_partitions(
    rows: DataFrame, path: str, keep_other_years: bool = True, order: Sequence[str] = ()
) -> DataFrame:
    """Write rows partitioned by ``source_year`` and return the full stored table.

    Each year in the input overwrites its whole partition, and only after every task has succeeded, so retrying
    an interrupted run neither mixes nor duplicates rows. Each file is sorted by ``order`` to enable data skipping
    on those columns. Each task sorts only a small input split, and no shuffle is needed unless the input's row
    groups are too large for that.
    """
    _require_safe_overwrite(rows, path)
    mode = "dynamic" if keep_other_years else "static"
    with small_tasks(rows):
        writer = (
            split_for_sorting(rows).sortWithinPartitions("source_year", *order).write
        )
        writer.option("partitionOverwriteMode", mode).mode("overwrite").partitionBy(
            "source_year"
        ).parquet(str(path))
    # Dynamic partition overwrite writes no _SUCCESS marker, so an empty load would look like a missing table.
    files.write_text_file(rows.sparkSession, files.join(path, "_SUCCESS"), "")
    return _read_back(rows, path).select(*map(quoted, rows.columns))


def list_year_partitions(spark: SparkSession, path: str) -> set[int]:
    """Return the years that ``write_year_partitions`` has written to a path, without opening any files."""
    return {
        int(folder.rpartition("=")[2])
        for folder in files.glob(spark, files.join(path, "source_year=[0-9]*"))
    }


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file in these tables is added, removed or rewritten. Opens no files."""
    for path in paths:
        if not files.count(spark, path):
            raise MissingInputError(path)
    files_df = spark.read.format("binaryFile").load(
        [str(path) for path in paths], recursiveFileLookup=True
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files. PySpark's ``inputFiles`` would fetch their names from the JVM one by one."""
    return len(df._jdf.inputFiles())


def require_table_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than a table."""
    for target in files.glob(spark, path):
        num_entries, num_table_entries = (
            files.count(spark, files.join(target, pattern))
            for pattern in ("*", _TABLE_ENTRIES_GLOB)
        )
        if num_entries > num_table_entries or files.is_file(spark, target):
            raise FileExistsError(
                f"{path} holds something other than an earlier table and is left as it is"
            )


def _require_safe_overwrite(rows: DataFrame, path: str) -> None:
    """Validate an overwrite target. Spark clears it before writing, so a mistyped path must be caught first."""
    require_table_folder(rows.sparkSession, path)
    if any(_reads_from(rows, target) for target in files.glob(rows.sparkSession, path)):
        raise FileExistsError(
            f"{path} is an input of the table that would replace it and is left as it is"
        )


def _reads_from(rows: DataFrame, folder: str) -> bool:
    """Return whether any input file is under ``folder``. The search runs in the JVM, so only one name is fetched."""
    jvm = rows.sparkSession._jvm
    uri = jvm.org.apache.hadoop.fs.Path(folder).toUri()
    prefix = f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}/"
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    candidate = jvm.java.util.TreeSet(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    ).ceiling(prefix)
    return (candidate or "").startswith(prefix)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
