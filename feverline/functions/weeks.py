"""Week helpers. Weeks run from Monday to Sunday and are identified by their Sunday in the ``week_end`` column."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.numbers import snap_to_zero

# Use a 53-week seasonal period for every year so that an ISO week always maps to the same angle.
WEEKS_PER_CYCLE = 53


def week_ending(day: Column) -> Column:
    """Return the Sunday on or after the given date."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def add_weeks(day: Column, weeks: Column) -> Column:
    return F.date_add(day, weeks * 7)


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole weeks between two Sundays, negative if ``end`` is before ``start``."""
    return (F.datediff(end, start) / 7).cast("int")


def calendar_features(week_end: Column) -> dict[str, Column]:
    """Build calendar features for a week. Cyclical sine/cosine encoding keeps late December close to early January."""
    iso_week = F.weekofyear(week_end)
    angle = iso_week * math.tau / WEEKS_PER_CYCLE
    return {
        "iso_week": iso_week,
        "month": F.month(week_end),
        "week_sin": snap_to_zero(F.sin(angle)),
        "week_cos": snap_to_zero(F.cos(angle)),
    }


def peak_week(value_col: str = "cases") -> Column:
    """Return an aggregate expression for the week with the highest value, breaking ties by earliest week."""
    return F.min_by("week_end", F.struct(-F.col(value_col), "week_end"))
