"""Operators on weather service responses, which hold a time axis and five parallel arrays per municipality."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.columns import WEATHER_MEASURES
from feverline.functions.dates import SECONDS_PER_DAY, epoch_day
from feverline.functions.numbers import nan_to_null
from feverline.operators.lookup import join_lookup

DAY_KEYS = ("municipality", "obs_date")

# When several responses cover the same day, deduplication keeps the one that sorts highest by these columns.
FETCH_ORDER = ("fetched_at", "response_id")


def validate_responses(responses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``municipality_name`` and a rejection ``reason``, which is null for valid responses."""
    expected_days = F.ceil(F.try_subtract("end_epoch", "start_epoch") / SECONDS_PER_DAY)
    reason = (
        F.when(F.col("listed").isNull(), "unlisted_municipality")
        .when(~F.col("step_seconds").eqNullSafe(SECONDS_PER_DAY), "step_not_daily")
        .when(F.col("end_epoch") <= F.col("start_epoch"), "empty_time_axis")
        .when(
            reduce(or_, [F.col(name).isNull() for name in WEATHER_MEASURES]),
            "missing_list",
        )
        .when(
            reduce(
                or_,
                [~F.size(name).eqNullSafe(expected_days) for name in WEATHER_MEASURES],
            ),
            "wrong_list_length",
        )
    )
    lookup = municipalities.select(
        "municipality", "municipality_name", F.lit(True).alias("listed")
    )
    return (
        join_lookup(responses, lookup, "municipality", "left")
        .withColumn("reason", reason)
        .drop("listed")
    )


def get_rejected_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the full invalid responses, each with its rejection reason."""
    return validated_responses.filter(F.col("reason").isNotNull()).drop(
        "municipality_name"
    )


def daily_rows(
    validated_responses: DataFrame, utc_offset_seconds: int = 0
) -> DataFrame:
    """Explode each valid response into one row per day, converting NaN to null."""
    passthrough_cols = (
        "response_id",
        "fetched_at",
        "municipality",
        "municipality_name",
    )
    first_day = epoch_day(F.col("start_epoch"), utc_offset_seconds).alias("first_day")
    return (
        validated_responses.filter(F.col("reason").isNull())
        .select(
            *passthrough_cols,
            first_day,
            F.posexplode(F.arrays_zip(*WEATHER_MEASURES)).alias("position", "day"),
        )
        .select(
            *passthrough_cols,
            F.date_add("first_day", F.col("position")).alias("obs_date"),
            *[nan_to_null(F.col("day")[name]).alias(name) for name in WEATHER_MEASURES],
        )
    )


def deduplicate_by_latest_fetch(daily: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per municipality and day, including any null values."""
    latest = F.max(F.struct(*FETCH_ORDER, *WEATHER_MEASURES))
    return (
        daily.groupBy(*DAY_KEYS)
        .agg(latest.alias("latest"))
        .select(*DAY_KEYS, "latest.*")
    )
