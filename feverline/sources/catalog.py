"""Catalog of the standard input tables in a data folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.sources import files, schemas
from feverline.sources.parquet import read_table


@dataclass(frozen=True)
class Catalog:
    """A data folder that stores each table at ``NAME.parquet``, as a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return files.join(self.folder, f"{table_name}.parquet")

    def notifications(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read the national extracts, optionally filtered by source year."""
        df = read_table(self.spark, self.path("notifications"), schemas.NOTIFICATIONS)
        return (
            df if years is None else df.filter(F.col("source_year").isin(list(years)))
        )

    def republished_notifications(self) -> DataFrame:
        return read_table(
            self.spark, self.path("republished_notifications"), schemas.NOTIFICATIONS
        )

    def archived_notifications(self) -> DataFrame:
        return read_table(
            self.spark,
            self.path("archived_notifications"),
            schemas.ARCHIVED_NOTIFICATIONS,
        )

    def municipalities(self) -> DataFrame:
        """Read the lookup table of monitored municipalities and their regions, one row per municipality."""
        return read_table(
            self.spark, self.path("municipalities"), schemas.MUNICIPALITIES
        )

    def weather_daily(self) -> DataFrame:
        return read_table(self.spark, self.path("weather_daily"), schemas.WEATHER_DAILY)

    def weather_responses(self) -> DataFrame:
        return read_table(
            self.spark, self.path("weather_responses"), schemas.WEATHER_RESPONSES
        )

    def filed_forecasts(self, model: str | None = None) -> DataFrame:
        """Read the stored forecasts, optionally filtered by model."""
        df = read_table(
            self.spark, self.path("filed_forecasts"), schemas.FILED_FORECASTS
        )
        return df if model is None else df.filter(F.col("model") == model)
