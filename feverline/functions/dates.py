"""Date parsing for data extracts and weather responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.text import byte_at, is_blank

# Years outside this range are treated as data entry errors. The range also caps each weekly series
# at about 30,500 rows, so a full series fits in a single window partition or task.
FIRST_YEAR = 1678
LAST_YEAR = 2261

SECONDS_PER_DAY = 86_400


def parse_day(value: Column) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` or ``yyyyMMdd``, returning null for anything else."""
    text = value.cast("string")
    with_dashes = F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    has_dashes = (byte_at(text, 5) == b"-") & (byte_at(text, 8) == b"-")
    iso_text = F.when((F.octet_length(text) == 10) & has_dashes, text).when(
        F.octet_length(text) == 8, with_dashes
    )
    in_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    # The cast validates the calendar date and every digit except the last, where it also accepts a space or "T".
    return F.when(in_range & byte_at(text, -1).between(b"0", b"9"), iso_text).try_cast(
        "date"
    )


def is_malformed_date(value: Column) -> Column:
    """Return true for non-blank values that cannot be parsed as a date. Missing dates are not malformed."""
    return parse_day(value).isNull() & ~is_blank(value)


def parse_day_strict(value: Column) -> Column:
    """Like ``parse_day``, but a malformed date fails the query and shows its text."""
    parse_error = F.raise_error(
        F.format_string("malformed date '%s'", value.cast("string"))
    )
    return F.coalesce(parse_day(value), F.when(~is_blank(value), parse_error))


def day_status(value: Column) -> Column:
    """Classify the format of a date as ``missing``, ``malformed``, ``iso`` or ``compact``."""
    return (
        F.when(is_blank(value), "missing")
        .when(parse_day(value).isNull(), "malformed")
        .when(value.contains("-"), "iso")
        .otherwise("compact")
    )


def epoch_day(seconds: Column, utc_offset_seconds: int = 0) -> Column:
    """Convert epoch seconds to a date, in UTC by default.

    For zones ahead of UTC, pass the offset so that local midnight does not map to the previous day.
    """
    return F.date_from_unix_date(
        F.floor((seconds + utc_offset_seconds) / SECONDS_PER_DAY).cast("int")
    )
