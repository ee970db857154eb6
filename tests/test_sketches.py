"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from feverline.operators import sketches
from feverline.plans import quality, surveillance, weather
from feverline.plans.sql import with_shared_ctes
from tests.made_up import make_df, municipality, collect_sorted_rows
from tests.sql_check import run_sql


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    )


def test_weekly_distinct_counts_are_within_error_bounds(spark, data):
    expected = run_exact_query(
        data,
        """
        SELECT week_end, count(*), count(DISTINCT municipality) FILTER (regexp_full_match(municipality, '[0-9]{6}')),
            count(DISTINCT id_unidade)
        FROM parsed WHERE week_end IS NOT NULL GROUP BY week_end
        """,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(surveillance.approx_weekly_spread(spark, data)),
        expected,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2] and approx_row[2:] == pytest.approx(
            exact_row[2:], rel=0.03
        )


def test_weather_quantiles_are_within_rank_error_bounds(spark, data):
    expected = run_exact_query(
        data,
        """
        SELECT health_region, month(obs_date), measure, list(reading ORDER BY reading)
        FROM (UNPIVOT readings ON temp_max, rain_mm INTO NAME measure VALUE reading) GROUP BY ALL
        """,
    )
    estimates = collect_sorted_rows(weather.approx_weather_extremes(spark, data))
    for (*group_key, count, p50, p95), (*expected_key, values) in zip(
        estimates, expected, strict=True
    ):
        assert (group_key, count) == (expected_key, len(values))
        for quantile, estimate in ((0.5, p50), (0.95, p95)):
            lower_rank = bisect_left(values, estimate) / count
            upper_rank = bisect_right(values, estimate) / count
            assert (
                lower_rank < upper_rank
                and lower_rank <= quantile + 0.005
                and upper_rank >= quantile - 0.005
            )


def test_frequent_code_counts_are_within_error_bounds(spark, data):
    expected = run_exact_query(
        data,
        """
        SELECT source_year, municipality, count(*), sum(count(*)) OVER (PARTITION BY source_year)::BIGINT,
            bool_or(health_region IS NOT NULL)
        FROM parsed WHERE municipality <> '' GROUP BY source_year, municipality
        """,
    )
    estimates = {
        (year, code): rest
        for year, code, *rest in collect_sorted_rows(
            quality.approx_frequent_codes(spark, data)
        )
    }
    for year, code, exact_count, year_total, is_monitored in expected:
        if estimate := estimates.pop((year, code), None):
            assert (
                exact_count >= 0.005 * year_total
                and abs(estimate[0] - exact_count) <= 0.001 * year_total
                and estimate[1] == is_monitored
            )
        else:
            assert exact_count < 0.01 * year_total
    assert not estimates


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = F.col("id")
    code = (
        F.when(row_id % 100 == 0, "000001")
        .when(row_id % 100 == 1, None)
        .otherwise(F.format_string("%06d", row_id))
    )
    notifications_df = spark.range(400_000).select(
        code.alias("id_mn_resi"),
        F.lit("2023-01-01").alias("dt_notific"),
        F.lit(2023).alias("source_year"),
        row_id.cast("string").alias("id_unidade"),
    )
    spread = sketches.estimate_weekly_spread(notifications_df).first()
    assert (spread.approx_municipalities, spread.approx_facilities) == pytest.approx(
        (392_001, 400_000), rel=0.03
    )
    frequent_codes_df = sketches.find_frequent_codes(
        notifications_df,
        make_df(spark, "municipalities", [municipality("000001", "a")]),
    )
    assert collect_sorted_rows(frequent_codes_df) == [
        (2023, "000001", pytest.approx(4_000, abs=400), True)
    ]
