"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.numbers import nan_to_null
from feverline.functions.text import trim_space
from feverline.operators.cases import with_weeks

# 2^14 HyperLogLog buckets: a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Number of counters in the frequent-items sketch; keeps the count error below 0.05% of the extract's rows.
MAX_TRACKED_CODES = 6_000


def _approx_distinct_count(value: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_CONFIG_K))


def estimate_weekly_spread(notifications: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of municipalities and facilities per week."""
    code = F.col("code")
    facility = F.col("id_unidade")
    return (
        with_weeks(notifications)
        .withColumn("code", trim_space(F.col("id_mn_resi")))
        .groupBy("week_end")
        .agg(
            F.count("week_end").alias("row_count"),
            _approx_distinct_count(F.when(code.rlike(r"\A[0-9]{6}\z"), code)).alias(
                "approx_municipalities"
            ),
            # Hash first because the sketch ignores empty strings.
            _approx_distinct_count(
                F.when(facility.isNotNull(), F.xxhash64(facility))
            ).alias("approx_facilities"),
        )
        .filter(F.col("row_count") > 0)
    )


def find_frequent_codes(
    notifications: DataFrame, municipalities: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find codes that account for at least ``min_share`` of an extract's coded rows, and flag the monitored ones.

    The threshold is 25% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError(f"the sketch resolves shares from 0.002 to 1, not {min_share}")
    threshold = 0.75 * min_share
    # Request one more item than can exceed the threshold, because the sketch also counts null as an item.
    top_k = F.call_function(
        "approx_top_k",
        F.col("code"),
        F.lit(int(1 / threshold) + 2),
        F.lit(MAX_TRACKED_CODES),
    )
    monitored_codes = municipalities.select(
        F.col("municipality").alias("code"), F.lit(True).alias("monitored")
    )
    return (
        notifications.withColumn(
            "code", F.nullif(trim_space(F.col("id_mn_resi")), F.lit(""))
        )
        .groupBy("source_year")
        .agg(F.count("code").alias("coded_rows"), top_k.alias("top"))
        .select(
            "source_year", "coded_rows", F.inline("top").alias("code", "approx_rows")
        )
        .filter(
            F.col("code").isNotNull()
            & (F.col("approx_rows") >= threshold * F.col("coded_rows"))
        )
        .join(monitored_codes, "code", "left")
        .select(
            "source_year",
            "code",
            "approx_rows",
            F.col("monitored").isNotNull().alias("monitored"),
        )
    )


def estimate_monthly_quantiles(
    readings: DataFrame,
    keys: Keys,
    measures: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate the named quantiles of individual weather readings per calendar month and measure."""

    def summarize_measure(measure: str) -> Column:
        value = nan_to_null(F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            F.percentile_approx(
                value, list(quantiles.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )

    return (
        readings.groupBy(*keys, F.month("obs_date").alias("month"))
        .agg(F.array(*map(summarize_measure, measures)).alias("summaries"))
        .select(*keys, "month", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
