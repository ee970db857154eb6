"""Upserts on a plain, partitioned Parquet table."""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feverline.columns import Keys
from feverline.sources import files
from feverline.sources.parquet import (
    PARTITION_COLUMN,
    STAGING_PATH,
    require_table_folder,
    write_table,
)
from feverline.sources.skew import SALT_COLUMN, salt_hot_keys
from feverline.sources.task_size import fits_one_task, small_tasks

# Optional tombstone flag on an upserted row: when true, its key is deleted from the table.
DELETED_COLUMN = "is_deleted"

# The change set of the latest upsert, for incremental consumers. Readers of the table ignore this path.
LAST_CHANGES_PATH = "_last_changes/rows"

# Maximum number of 64-bit words in the bitmap of changed keys, which bounds the broadcast size.
_BITMAP_WORDS = 1 << 19


def partition_by_year(date_column: str) -> Column:
    """Return a year partition expression, for tables whose changes cluster in time."""
    return F.coalesce(F.year(date_column), F.lit(0))


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table partitioned by ``section``, a low-cardinality integer expression derived from ``keys``.

    Any Parquet reader can read the current rows at ``path``. An upsert reads and rewrites only the affected
    partitions. Their new contents are staged first, so an upsert interrupted at any point can be retried without
    data loss. Concurrent writers are not supported.

    Among rows with the same keys, the highest ``precedence`` wins, with ties going to the latest upsert.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Keys
    section: Column
    precedence: Keys = ()

    @classmethod
    def like(
        cls, rows: DataFrame, path: str, keys: Keys, partition_expr: Column
    ) -> Self:
        """Return a table at ``path`` with the same schema as ``rows``."""
        return cls(rows.sparkSession, path, rows.schema, keys, partition_expr)

    def exists(self) -> bool:
        return files.is_file(self.spark, files.join(self.path, "_SUCCESS"))

    def is_unfinished(self) -> bool:
        """Return whether an upsert was interrupted while publishing staged partitions. The next upsert completes it."""
        return files.is_file(
            self.spark, files.join(self.path, STAGING_PATH, "_SUCCESS")
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Duplicate keys are allowed; a later upsert replaces all rows for a key."""
        with small_tasks(rows):
            write_table(
                self._with_section(rows.select(*self.schema.names)),
                self.path,
                partition_by=[PARTITION_COLUMN],
            )

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Insert, update or delete one row per key. ``rows`` is evaluated once, and its materialized copy is returned."""
        require_table_folder(self.spark, self.path)
        staging_path = files.join(self.path, STAGING_PATH)
        if self.is_unfinished():
            self._publish(self.spark.read.parquet(staging_path))

        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else F.lit(False)
        )
        flagged_df = self._with_section(
            rows.select(*self.schema.names, is_deleted.alias(DELETED_COLUMN))
        )
        if fits_one_task(rows):
            flagged_df = flagged_df.hint("rebalance", PARTITION_COLUMN)
        with small_tasks(rows):
            changes_df = write_table(
                flagged_df, files.join(self.path, LAST_CHANGES_PATH)
            )
        if not files.count(self.spark, files.join(self.path, f"{PARTITION_COLUMN}=*")):
            self._publish(changes_df)
        else:
            existing_df = self._sections_of(changes_df)
            with small_tasks(existing_df, changes_df):
                staged_df = write_table(
                    self._new_sections(existing_df, changes_df), staging_path
                )
            self._publish(staged_df)
            files.delete_folder(self.spark, staging_path)
        return changes_df.drop(PARTITION_COLUMN)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        return (
            self._stored().drop(PARTITION_COLUMN)
            if self.exists()
            else self.spark.createDataFrame([], self.schema)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self._sections_of(self._with_section(rows)).drop(PARTITION_COLUMN)

    def _with_section(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PARTITION_COLUMN, self.section.cast("int"))

    def _stored(self) -> DataFrame:
        schema = StructType(
            [*self.schema, StructField(PARTITION_COLUMN, IntegerType())]
        )
        return self.spark.read.schema(schema).parquet(self.path)

    def _sections_of(self, rows: DataFrame) -> DataFrame:
        affected_partitions = [
            partition
            for (partition,) in rows.select(PARTITION_COLUMN).distinct().collect()
        ]
        return self._stored().filter(F.col(PARTITION_COLUMN).isin(affected_partitions))

    def _new_sections(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply the changes to the affected partitions. Small ones are compacted; large ones are only partly shuffled.

        The partition value and first key of each change are hashed into a bitmap. An existing row whose bit is not set
        cannot match any change, so it is copied without a shuffle.
        """
        if fits_one_task(existing_df):
            return self._merge(existing_df, changes_df).hint(
                "rebalance", PARTITION_COLUMN
            )
        key_hash = F.xxhash64(
            PARTITION_COLUMN,
            F.col(self.keys[0]).cast(self.schema[self.keys[0]].dataType),
        )
        word_index = F.pmod(F.shiftright(key_hash, 6), _BITMAP_WORDS)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
        )
        bitmap_df = F.broadcast(
            changes_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_marks")
            )
        )
        might_match = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_marks")) != 0
        )
        candidates_df, unchanged_df = (
            existing_df.join(bitmap_df, might_match, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(
            self._merge(candidates_df, changes_df)
        )

    def _merge(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the existing rows that are not replaced plus the changes that take precedence, including tombstones."""

        def join_condition(columns: Keys) -> Column:
            return reduce(
                and_, [F.col(f"old.{name}") == F.col(f"new.{name}") for name in columns]
            )

        old_df, new_df = salt_hot_keys(existing_df, changes_df, self.keys)
        is_replaced = join_condition([*self.keys, SALT_COLUMN])
        if self.precedence:
            old_rank, new_rank = (
                F.struct(*[f"{side}.{name}" for name in self.precedence])
                for side in ("old", "new")
            )
            is_replaced &= old_rank <= new_rank
            ranked_df = existing_df.filter(
                reduce(or_, [F.col(name).isNotNull() for name in self.precedence])
            ).alias("old")
            if not ranked_df.isEmpty():
                changes_df = changes_df.alias("new").join(
                    ranked_df,
                    join_condition(self.keys) & (old_rank > new_rank),
                    "left_anti",
                )
        retained_df = (
            old_df.alias("old")
            .join(new_df.alias("new"), is_replaced, "left_anti")
            .drop(SALT_COLUMN)
        )
        return retained_df.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(
            changes_df
        )

    def _publish(self, staged_df: DataFrame) -> None:
        """Overwrite whole partitions. Dynamic overwrite skips those without rows, so emptied ones are written separately."""
        writer = (
            staged_df.filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        with small_tasks(staged_df):
            writer.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(self.path)
        for partition, is_empty in (
            staged_df.groupBy(PARTITION_COLUMN).agg(F.every(DELETED_COLUMN)).collect()
        ):
            if is_empty:
                write_table(
                    staged_df.select(*self.schema.names).limit(0),
                    files.join(self.path, f"{PARTITION_COLUMN}={partition}"),
                )
        files.write_text_file(self.spark, files.join(self.path, "_SUCCESS"), "")
