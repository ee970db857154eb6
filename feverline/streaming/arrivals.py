"""File stream source and its two sink types: append and upsert."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feverline.sources import files
from feverline.sources.landing import PARQUET_GLOB
from feverline.sources.parquet import MissingInputError


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of immutable Parquet files arriving at ``source``, which is a file, directory or glob pattern.

    A run stops after processing the files available at startup, unless ``poll_seconds`` is set to keep polling.
    """

    source: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        source = str(self.source)
        if not files.count(spark, source):
            raise MissingInputError(source)
        if files.is_file(spark, source):
            # Spark streams only directories and globs, so turn the file path into a glob.
            source = f"{source[:-1]}[{source[-1]}]"
        reader = spark.readStream.schema(schema).options(
            pathGlobFilter=PARQUET_GLOB, ignoreCorruptFiles=False
        )
        # By default Spark ignores files whose timestamp is over a week older than the newest it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(source)

    def run(self, target: str, **writers: DataStreamWriter) -> None:
        """Run named streaming queries concurrently, each with a checkpoint under ``target``. If one fails, all stop."""
        interval_trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        trigger = interval_trigger if self.poll_seconds else {"availableNow": True}
        active_queries = []
        try:
            for name, writer in writers.items():
                checkpoint = files.join(target, "_checkpoints", name)
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def build_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends to a Parquet table. Its commit log hides uncommitted batches from readers."""
    return df.writeStream.format("parquet").option("path", path)


def build_update_writer(
    df: DataFrame, write_batch: Callable[[DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
