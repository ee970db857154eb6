"""String helpers for cleaning codes and formatting report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since names read from files may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def byte_at(text: Column, position: int) -> Column:
    """Return the byte at a 1-based position. Negative positions count from the end.

    Checking a few bytes is several times cheaper than a regex match.
    """
    return text.cast("binary").substr(position, 1)


def trim_space(value: Column) -> Column:
    """Cast to string and strip leading and trailing Unicode whitespace.

    Spark's ``trim`` would leave tabs and non-breaking spaces. No other cleaning is applied: a code
    with a seventh digit or a decimal point is left unchanged.
    """
    text = value.cast("string")
    has_printable_ends = byte_at(text, 1).between(b"!", b"~") & byte_at(
        text, -1
    ).between(b"!", b"~")
    return F.when(has_printable_ends, text).otherwise(
        F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    )


def is_blank(value: Column) -> Column:
    """Return true for null, empty or whitespace-only values."""
    return value.isNull() | ~value.cast("string").rlike(r"(?U)\S")


def thousands_text(count: Column) -> Column:
    """Format a count with dots as thousands separators, e.g. 12.345."""
    return F.translate(F.format_number(count, 0), ",", ".")


def whole_number_text(value: Column) -> Column:
    """Round half to even and format as an integer without separators."""
    return F.format_string("%.0f", F.rint(value))


def ratio_text(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts, rounded half to even to one decimal place.

    Uses decimal division because a double cannot represent ties such as 0.15 exactly.
    """
    ratio = numerator.cast("decimal(19,0)") / denominator.cast("decimal(12,0)")
    return F.bround(ratio, 1).cast("string")


def day_text(day: Column) -> Column:
    """Format a date as ``dd/MM/yyyy`` for the dashboard, e.g. 31/12/2024."""
    return F.format_string(
        "%02d/%02d/%04d", F.dayofmonth(day), F.month(day), F.year(day)
    )
