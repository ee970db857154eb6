"""How long notifications take to be entered, and what that means for recent weeks."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.dates import parse_day
from feverline.functions.weeks import add_weeks, weeks_between
from feverline.operators.cases import with_weeks
from feverline.operators.features import CaseLagConfig
from feverline.operators.series import (
    fill_missing_weeks,
    ordered_series_window,
    series_window,
)

# Hardly any case of a week is entered after this many weeks.
MATURITY_WEEKS = 26


def with_entry_date(notifications: DataFrame) -> DataFrame:
    """``with_weeks`` plus ``entered_on`` and ``days_after_week``, counted from ``week_end``.

    Both are null unless both dates are readable and the entry is not before the notification.
    """
    entered = F.col("entered_on")
    return (
        with_weeks(notifications)
        .withColumn("entered_on", parse_day(F.col("dt_digita")))
        .withColumn("entered_on", F.when(entered >= F.col("notified_on"), entered))
        .withColumn("days_after_week", F.datediff(entered, "week_end"))
    )


def entered_within(weeks: int) -> Column:
    """Whether a row of ``with_entry_day`` was entered at most so many weeks after its week closed."""
    return F.col("days_after_week") <= 7 * weeks


def late_cases(dated: DataFrame, grace_weeks: int) -> DataFrame:
    """The rows of ``with_entry_day`` that were entered more than ``grace_weeks`` after their week closed."""
    # A filter would be pushed below the parsing and repeat it many times over; a generator stays in place.
    once_if_late = F.when(~entered_within(grace_weeks), F.array(F.lit(True)))
    return dated.withColumn("_late", F.explode(once_if_late)).drop("_late")


def count_cases_by_timeliness(
    dated: DataFrame, keys: Keys, grace_weeks: int
) -> DataFrame:
    """Per week with cases in ``with_entry_day`` rows: the ``late_cases``, and all others as on time."""
    late = F.count_if(~entered_within(grace_weeks))
    return (
        dated.groupBy(*keys, "week_end")
        .agg(
            (F.count("week_end") - late).alias("on_time_cases"),
            late.alias("late_cases"),
        )
        .filter(F.col("on_time_cases") + F.col("late_cases") > 0)
    )


def compute_completeness(
    notifications: DataFrame, keys: Keys, ages: Sequence[int] = (0, 1, 2, 4, 8)
) -> DataFrame:
    """Per week with cases: the final count, and how much of it was known at each age in weeks."""
    return (
        with_entry_date(notifications)
        .groupBy(*keys, "week_end")
        .agg(
            F.count("week_end").alias("cases"),
            *[F.count_if(entered_within(age)).alias(f"known_{age}") for age in ages],
            (F.count("week_end") - F.count("entered_on")).alias("no_entry_day"),
        )
        .filter(F.col("cases") > 0)
    )


def counts_by_age(
    notifications: DataFrame, keys: Keys, memory: CaseLagConfig
) -> DataFrame:
    """Gap-free ``completeness`` at every age at which a week serves as a feature."""
    return fill_missing_weeks(
        compute_completeness(notifications, keys, range(memory.weeks)), keys
    ).fillna(0)


def correct_for_reporting_delay(
    weeks: DataFrame, keys: Keys, memory: CaseLagConfig, today: date
) -> DataFrame:
    """``counts_by_age`` with each known count divided by the share that its series usually has at that age.

    The shares come from the weeks that were mature on ``today``. Without such a share, a count stays as it is.
    """
    is_mature = F.col("week_end") <= today - timedelta(weeks=MATURITY_WEEKS)

    def mature(name: str) -> Column:
        return F.sum(F.when(is_mature, F.col(name))).over(series_window(keys))

    def corrected(name: str) -> Column:
        return F.col(name) * F.coalesce(
            F.try_divide(mature("cases"), mature(name)), F.lit(1.0)
        )

    return weeks.withColumns(
        {f"known_{age}": corrected(f"known_{age}") for age in range(memory.weeks)}
    )


def build_point_in_time_series(
    weeks: DataFrame, keys: Keys, memory: CaseLagConfig
) -> DataFrame:
    """The final ``cases`` of ``counts_by_age``, with case features from what was known the Sunday before each week."""
    newest_first = [
        F.lag(f"known_{age}", age + 1).over(ordered_series_window(keys))
        for age in range(memory.weeks)
    ]
    features = (
        value.alias(name) for name, value in memory.from_counts(newest_first).items()
    )
    return weeks.select(*keys, "week_end", "cases", *features)


def nowcast(
    notifications: DataFrame,
    keys: Keys,
    report_day: date,
    recent_weeks: int = 8,
    mature_weeks: int = MATURITY_WEEKS,
) -> DataFrame:
    """Estimate the final counts of the latest weeks from what was entered by ``report_day``, a Sunday.

    A week's known count is divided by the share of cases that long-closed weeks had at the same age.
    """
    if report_day.isoweekday() != 7:
        raise ValueError(
            f"the report day must be a Sunday, but {report_day} is a {report_day:%A}"
        )
    today, age = F.lit(report_day), F.col("age")
    mature = age >= mature_weeks
    weeks = [
        F.struct(
            F.lit(weeks_old).alias("age_weeks"),
            F.count_if(age == weeks_old).alias("known_cases"),
            F.try_divide(
                F.count_if(mature & entered_within(weeks_old)), F.count_if(mature)
            ).alias("share"),
        )
        for weeks_old in range(recent_weeks)
    ]
    return (
        with_entry_date(notifications)
        .withColumn(
            "age",
            F.when(
                F.col("entered_on") <= today, weeks_between(F.col("week_end"), today)
            ),
        )
        .groupBy(*keys)
        .agg(F.array(*weeks).alias("weeks"))
        .select(*keys, F.inline("weeks"))
        .filter(F.col("share").isNotNull())
        .select(
            *keys,
            add_weeks(today, -F.col("age_weeks")).alias("week_end"),
            "age_weeks",
            "known_cases",
            F.col("share").alias("completeness"),
            F.try_divide("known_cases", "share").alias("estimate"),
        )
    )


def compute_delay_quantiles(
    notifications: DataFrame, keys: Keys, quantiles: Mapping[str, float]
) -> DataFrame:
    """Named quantiles of the days from notification to entry.

    Delays are whole days, so a histogram is as small as a sketch, faster to build, and exact.
    """
    group = Window.partitionBy(*keys)
    share_so_far = F.sum("cases").over(group.orderBy("delay")) / F.sum("cases").over(
        group
    )
    return (
        with_entry_date(notifications)
        .withColumn("delay", F.datediff("entered_on", "notified_on"))
        .groupBy(*keys, "delay")
        .agg(F.count("delay").alias("cases"))
        .filter(F.col("cases") > 0)
        .withColumn("share", share_so_far)
        .groupBy(*keys)
        .agg(
            F.sum("cases").alias("delay_count"),
            *[
                F.min(F.when(F.col("share") >= p, F.col("delay"))).alias(name)
                for name, p in quantiles.items()
            ],
        )
    )
