import re
import sys
import unicodedata
from datetime import date
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feverline.functions import dates, numbers, text, weeks
from tests.made_up import NAN, parse_iso_date, days


def evaluate_column_function(spark, function, *columns):
    column_names = [f"c{i}" for i in range(len(columns))]
    df = spark.createDataFrame(pa.table(list(map(list, columns)), column_names))
    return (
        df.select(function(*map(F.col, column_names))).toArrow().column(0).to_pylist()
    )


def reference_parse_date(date_string):
    match = re.fullmatch(r"([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})", date_string)
    try:
        return (
            date(*map(int, match.group(1, 3, 4)))
            if match and 1678 <= int(match[1]) <= 2261
            else None
        )
    except ValueError:
        return None


def test_parse_day_matches_reference_parser_on_all_double_typos(spark):
    typos = ["", "0", "3", "-", " ", "T", "+", "\n", "é", "٣", "11"]
    date_strings = {
        "1677-12-31",
        "1678-01-01",
        "22611231",
        "2262-01-01",
        "2024-02-29",
        "19000229",
        "2023-01-05 10:00",
    }
    for valid in ("2023-01-05", "20230105"):
        for (i, j), (first_typo, second_typo) in product(
            combinations(range(len(valid)), 2), product(typos, typos)
        ):
            date_strings.add(
                valid[:i] + first_typo + valid[i + 1 : j] + second_typo + valid[j + 1 :]
            )
    date_strings = sorted(date_strings)
    assert evaluate_column_function(spark, dates.parse_day, date_strings) == [
        reference_parse_date(value) for value in date_strings
    ]


def test_day_status(spark):
    date_strings = [
        "2023-01-05",
        "20230105",
        None,
        "",
        " \t",
        "2023-02-30",
        " 2023-01-05",
    ]
    assert evaluate_column_function(spark, dates.day_status, date_strings) == [
        "iso",
        "compact",
        *["missing"] * 3,
        *["malformed"] * 2,
    ]


def test_parse_day_strict_allows_missing_dates_and_raises_on_malformed(spark):
    assert evaluate_column_function(
        spark, dates.parse_day_strict, ["20230105", " ", None]
    ) == [parse_iso_date("2023-01-05"), None, None]
    with pytest.raises(PySparkException, match="malformed date '0223-01-05'"):
        evaluate_column_function(spark, dates.parse_day_strict, ["0223-01-05"])


def test_epoch_day_uses_utc_unless_offset_is_given(spark):
    assert evaluate_column_function(spark, dates.epoch_day, [1546311600, -1]) == [
        parse_iso_date("2019-01-01"),
        parse_iso_date("1969-12-31"),
    ]
    manila_midnight_epoch = 1546272000
    assert evaluate_column_function(
        spark, lambda c: dates.epoch_day(c, 8 * 3600), [manila_midnight_epoch]
    ) == [parse_iso_date("2019-01-01")]


def test_trim_space_strips_exactly_unicode_whitespace(spark):
    all_chars = map(chr, range(sys.maxunicode + 1))
    whitespace = "\t\n\v\f\r\x85" + "".join(
        c for c in all_chars if unicodedata.category(c).startswith("Z")
    )
    padded = [
        template.format(chr(code_point))
        for code_point in range(0x3100)
        for template in ("{0}12 3", "123{0}{0}", "{0}")
    ]
    assert evaluate_column_function(spark, text.trim_space, [*padded, "", None]) == [
        *(p.strip(whitespace) for p in padded),
        "",
        None,
    ]


def test_trim_space_casts_numeric_codes_to_string_without_normalizing(spark):
    assert evaluate_column_function(spark, text.trim_space, [123456]) == ["123456"]
    assert evaluate_column_function(spark, text.trim_space, [123456.0]) == ["123456.0"]


def test_week_ending_returns_sunday_of_iso_week(spark):
    input_dates = days("2018-10-01", "2025-03-31") + [
        parse_iso_date("1678-01-01"),
        parse_iso_date("2261-12-31"),
    ]
    expected = [date.fromisocalendar(*day.isocalendar()[:2], 7) for day in input_dates]
    assert evaluate_column_function(spark, weeks.week_ending, input_dates) == expected


def test_cyclical_week_encoding_has_53_week_period(spark):
    week_ends = [
        parse_iso_date("2024-01-07"),
        parse_iso_date("2023-01-01"),
        parse_iso_date("2021-01-03"),
    ]
    week_1, week_52, week_53 = evaluate_column_function(
        spark, lambda c: F.array(*weeks.calendar_features(c).values()), week_ends
    )
    assert week_1 == pytest.approx([1, 1, 0.118273, 0.992981], abs=1e-6)
    assert week_52 == pytest.approx([52, 1, -0.118273, 0.992981], abs=1e-6)
    assert week_53 == [53, 1, 0.0, 1.0]


def test_report_formatting_rounds_half_to_even(spark):
    assert evaluate_column_function(
        spark, text.ratio_text, [3, 5, 7, 1234], [20, 20, 20, 1]
    ) == ["0.2", "0.2", "0.4", "1234.0"]
    assert evaluate_column_function(
        spark, text.whole_number_text, [0.5, 1.5, 12345678.5]
    ) == ["0", "2", "12345678"]
    assert evaluate_column_function(
        spark, text.thousands_text, [999, 12345, 10**10]
    ) == ["999", "12.345", "10.000.000.000"]
    assert evaluate_column_function(
        spark, text.day_text, [parse_iso_date("2024-03-09")]
    ) == ["09/03/2024"]


def test_clip_non_negative_keeps_fractions_and_zeroes_negative_nan_and_null(spark):
    assert evaluate_column_function(
        spark, numbers.clip_non_negative, [1.25, -3.0, NAN, None]
    ) == [1.25, 0.0, 0.0, 0.0]
