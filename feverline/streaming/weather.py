"""Streaming jobs for incoming weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import REGION_KEYS, WEATHER_MEASURES
from feverline.functions.numbers import nan_to_null
from feverline.functions.weeks import week_ending
from feverline.operators import responses
from feverline.operators.weather import (
    get_monitored_readings,
    aggregate_daily_to_weekly,
)
from feverline.sources import files, schemas
from feverline.sources.keyed_table import KeyedTable, partition_by_year
from feverline.streaming.arrivals import (
    FileStreamSource,
    build_append_writer,
    build_update_writer,
)


def daily_weather_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the daily weather table used by both streaming and batch upserts. The latest fetch takes precedence."""
    keys = responses.DAY_KEYS
    precedence = responses.FETCH_ORDER
    return KeyedTable(
        spark,
        str(path),
        schemas.FETCHED_WEATHER,
        keys,
        partition_by_year("obs_date"),
        precedence,
    )


def maintain_daily_weather(
    arrivals: FileStreamSource,
    municipalities: DataFrame,
    target: str,
    utc_offset_seconds: int = 0,
) -> DataFrame:
    """Upsert readings from incoming responses into ``daily_weather`` and return that table.

    The latest fetch is kept for each day, regardless of arrival order. Invalid responses are appended to
    ``rejected_responses`` with their rejection reason.
    """
    spark = municipalities.sparkSession
    validated_df = responses.validate_responses(
        arrivals.read(spark, schemas.WEATHER_RESPONSES), municipalities
    )
    table = daily_weather_table(spark, files.join(target, "daily_weather"))

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(responses.deduplicate_by_latest_fetch(batch_df))

    arrivals.run(
        target,
        daily_weather=build_update_writer(
            responses.daily_rows(validated_df, utc_offset_seconds), upsert_batch
        ),
        rejected_responses=build_append_writer(
            responses.get_rejected_responses(validated_df),
            files.join(target, "rejected_responses"),
        ),
    )
    return table.read()


def maintain_weekly_weather(
    arrivals: FileStreamSource, municipalities: DataFrame, target: str
) -> DataFrame:
    """Upsert regional aggregates of incoming daily readings into ``weekly_weather`` and return that table.

    A late reading can lower its day's average and therefore the weekly maximum. Each week's state thus holds
    running averages for all seven days, and an updated week is re-aggregated from them.
    """
    readings = get_monitored_readings(
        arrivals.read(municipalities.sparkSession, schemas.WEATHER_DAILY),
        municipalities,
    )
    week_end = F.col("week_end")
    days_left = F.col("days_left")
    daily_aggs = [
        F.struct(
            F.date_sub(week_end, offset).alias("obs_date"),
            F.bool_or(days_left == offset).alias("has_readings"),
            *[
                F.avg(F.when(days_left == offset, F.col(name))).alias(name)
                for name in WEATHER_MEASURES
            ],
        )
        for offset in range(7)
    ]
    weekly_state = (
        readings.withColumns(
            {name: nan_to_null(F.col(name)) for name in WEATHER_MEASURES}
        )
        .withColumn("week_end", week_ending(F.col("obs_date")))
        .withColumn("days_left", F.datediff(week_end, "obs_date"))
        .groupBy(*REGION_KEYS, week_end)
        .agg(F.array(*daily_aggs).alias("days"))
    )

    def aggregate_weekly(state_df: DataFrame) -> DataFrame:
        daily_df = state_df.select(*REGION_KEYS, F.inline("days")).filter(
            "has_readings"
        )
        return aggregate_daily_to_weekly(daily_df, REGION_KEYS).fillna({"rain_mm": 0.0})

    path = files.join(target, "weekly_weather")
    table = KeyedTable.like(
        aggregate_weekly(weekly_state),
        path,
        (*REGION_KEYS, "week_end"),
        partition_by_year("week_end"),
    )
    arrivals.run(
        target,
        weekly_weather=build_update_writer(
            weekly_state, lambda batch_df: table.upsert(aggregate_weekly(batch_df))
        ),
    )
    return table.read()
