"""Input tables and helpers shared across queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import REGION_KEYS, Keys
from feverline.operators.cases import (
    attach_region,
    summarise_date_exclusions,
    select_monitored_notifications,
    aggregate_weekly_counts,
    build_weekly_series,
)
from feverline.operators.weather import get_monitored_readings
from feverline.reporting import log
from feverline.season import Season
from feverline.sources import schemas
from feverline.sources.catalog import Catalog
from feverline.sources.parquet import Source, count_input_files, read_table
from feverline.sources.workspace import stage


class InputTables(Catalog):
    """A catalog with additional views filtered to the monitored municipalities."""

    def monitored(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return notifications for monitored municipalities, optionally filtered by extract year."""
        return attach_region(self.notifications(years), self.municipalities())

    def regional(self) -> DataFrame:
        """The regional case table as ingest would store it."""
        return select_monitored_notifications(
            self.notifications(), self.municipalities()
        )

    def tally(
        self, years: Sequence[int] | None = None, keys: Keys = REGION_KEYS
    ) -> DataFrame:
        return aggregate_weekly_counts(self.monitored(years), keys)

    def series(
        self, years: Sequence[int] | None = None, keys: Keys = REGION_KEYS
    ) -> DataFrame:
        """Return gap-filled weekly case counts for the given extract years. Dates may fall outside those years."""
        return build_weekly_series(self.tally(years, keys), keys)

    def readings(self) -> DataFrame:
        """Return daily weather readings for monitored municipalities."""
        return get_monitored_readings(self.weather_daily(), self.municipalities())


def read_regional(spark: SparkSession, source: Source) -> DataFrame:
    """A regional case table with all its columns. Any other table is refused."""
    df = read_table(spark, source, schemas.REGIONAL_NOTIFICATIONS)
    if count_input_files(df):
        df = read_table(spark, source, mergeSchema=True)
    if "health_region" not in df.columns:
        raise ValueError(
            "the table has no health_region; expected the regional case table that ingest writes"
        )
    return df


def read_history_rows(spark: SparkSession, source: Source, season: Season) -> DataFrame:
    """The rows of a regional case table that come from the extracts of the history years."""
    missing_region_error = F.raise_error(
        "a row has no health_region; expected the regional case table that ingest writes"
    )
    return (
        read_table(spark, source, schemas.REGIONAL_NOTIFICATIONS)
        .filter(F.col("source_year").isin(list(season.history_years)))
        .withColumns(
            {
                "municipality": F.col("id_mn_resi"),
                "health_region": F.coalesce("health_region", missing_region_error),
            }
        )
    )


def count_weekly_with_audit(
    notifications: DataFrame, keys: Keys, strict: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Return staged weekly counts and their date exclusion summary, scanning the notifications only once."""
    weekly_counts = stage(
        aggregate_weekly_counts(notifications, keys, strict), "weekly-tally"
    )
    exclusion_summary = summarise_date_exclusions(weekly_counts).first().asDict()
    if exclusion_summary["malformed_date"]:
        log.warning(
            "left out %(malformed_date)d notifications with a malformed date, counted %(counted)d",
            exclusion_summary,
        )
    return weekly_counts, exclusion_summary
