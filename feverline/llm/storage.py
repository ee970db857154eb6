"""Intermediate tables materialised to shared storage. Unlike cached DataFrames, they survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from feverline.sources import files
from feverline.sources.parquet import write_table
from feverline.sources.workspace import new_scratch_path

# Rows can be megabytes each, so check sizes after every row and keep row groups small enough to read at once.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_WRITE_CONF_OVERRIDES = {
    # Writing a table truncates the lineage, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time. Larger batches would only sit in JVM and Python worker buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Scratch:
    """Context manager for a temporary folder that holds one operator's intermediate tables and is deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, name)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        files.delete_folder(self._spark, self._folder)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` for reuse within the ``with`` block."""
        return _write_with_overrides(
            df, files.join(self._folder, f"{name}-{uuid.uuid4().hex}")
        )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` to a table that outlives the call, so a lazily evaluated result can still read it."""
    return _write_with_overrides(df, new_scratch_path(df.sparkSession, name))


def _write_with_overrides(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key, None) for key in _WRITE_CONF_OVERRIDES}
    try:
        for key, value in _WRITE_CONF_OVERRIDES.items():
            conf.set(key, value)
        return write_table(df, path, **_PARQUET_OPTIONS)
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
