"""Reporting delay analysis. Data entry lags behind notification, so recent weeks are undercounted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feverline.columns import REGION_KEYS
from feverline.operators import delays
from feverline.plans.inputs import InputTables

DEFAULT_REPORT_DAY = date(2024, 4, 28)
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each region's weekly count at 0, 1, 2, 4 and 8 weeks after the week ended.

    Cases whose entry date is unparseable or precedes notification never count as entered and are reported separately.
    """
    return delays.compute_completeness(
        InputTables(spark, data_dir).monitored(), REGION_KEYS
    )


def nowcast_recent_weeks(
    spark: SparkSession, data_dir: str, report_day: date = DEFAULT_REPORT_DAY
) -> DataFrame:
    """Estimate final counts for the eight weeks up to ``report_day`` from each region's historical delays.

    Delays are estimated from weeks that ended at least half a year earlier; regions with no such weeks are omitted.
    """
    return delays.nowcast(
        InputTables(spark, data_dir).monitored(), REGION_KEYS, report_day
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 entry delay in days, to identify regions and years with slow reporting."""
    notifications = InputTables(spark, data_dir).monitored()
    return delays.compute_delay_quantiles(
        notifications, [*REGION_KEYS, "source_year"], DELAY_QUANTILES
    )
