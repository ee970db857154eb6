from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feverline.operators import cases, series
from feverline.plans import delays, surveillance
from tests.made_up import (
    parse_iso_date,
    make_df,
    municipality,
    make_notification,
    collect_sorted_rows,
    make_weekly_df,
)

SERIES_KEYS = ["place"]


def test_only_exact_six_digit_codes_are_monitored(spark):
    codes = ["123456", " 123456 ", "\t123456", "1234567", "123456.0", None]
    notifications_df = make_df(
        spark,
        "notifications",
        [make_notification(code, "2023-01-01") for code in codes],
    )
    monitored_df = cases.attach_region(
        notifications_df,
        make_df(spark, "municipalities", [municipality("123456", "north")]),
    )
    assert (
        collect_sorted_rows(monitored_df, "municipality", "health_region")
        == [("123456", "north")] * 3
    )


def test_empty_keys_produce_single_series_and_peak_ties_use_earliest_week(spark):
    raw_dates = ["2024-01-01", "2024-01-07", "2024-01-15", "20240115", "never", None]
    counts_df = cases.aggregate_weekly_counts(
        make_df(
            spark,
            "notifications",
            [make_notification("1", raw_date) for raw_date in raw_dates],
        ),
        [],
    )
    series_df = cases.build_weekly_series(counts_df, [])
    assert collect_sorted_rows(series_df) == [
        (parse_iso_date("2024-01-07"), 2),
        (parse_iso_date("2024-01-14"), 0),
        (parse_iso_date("2024-01-21"), 2),
    ]
    stats = series.compute_series_stats(series_df, []).first()
    assert (stats.total, stats.mean_cases, stats.peak_week) == (
        4,
        4 / 3,
        parse_iso_date("2024-01-07"),
    )
    assert cases.summarise_date_exclusions(counts_df).first().asDict() == {
        "counted": 4,
        "malformed_date": 1,
        "missing_date": 1,
    }


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.dates(parse_iso_date("2020-10-01"), parse_iso_date("2021-03-01")),
        ),
        min_size=1,
    ),
    partitions=st.integers(1, 5),
)
def test_weekly_series_match_reference_counts_regardless_of_partitioning(
    spark, events, partitions
):
    counts = Counter(
        (code, event_date + timedelta(6 - event_date.weekday()))
        for code, event_date in events
    )
    expected = []
    for code in sorted({code for code, _ in events}):
        observed_weeks = [week for event_code, week in counts if event_code == code]
        all_weeks = [
            min(observed_weeks) + timedelta(n)
            for n in range(0, (max(observed_weeks) - min(observed_weeks)).days + 1, 7)
        ]
        expected += [(code, week, counts[code, week]) for week in all_weeks]
    notifications_df = make_df(
        spark, "notifications", [make_notification(*event) for event in events]
    ).repartition(partitions)
    assert (
        collect_sorted_rows(
            cases.build_weekly_series(
                cases.aggregate_weekly_counts(notifications_df, ["id_mn_resi"]),
                ["id_mn_resi"],
            )
        )
        == expected
    )


def test_episodes_are_consecutive_weeks_strictly_above_mean(spark):
    episodes_df = series.find_episodes_above_mean(
        make_weekly_df(spark, wave=[4, 0, 3, 3, 2, 1, 1], flat=[2, 2, 2]), SERIES_KEYS
    )
    assert collect_sorted_rows(
        episodes_df, "place", "first_week", "week_count", "total", "peak_week"
    ) == [
        ("wave", parse_iso_date("2023-01-01"), 1, 4, parse_iso_date("2023-01-01")),
        ("wave", parse_iso_date("2023-01-15"), 2, 6, parse_iso_date("2023-01-15")),
    ]


def test_single_municipality_query_matches_filtered_full_result(spark, awkward_data):
    for query, column in (
        (surveillance.municipality_weekly_counts, "municipality"),
        (surveillance.surveillance_summary, "scope"),
    ):
        municipality_rows = collect_sorted_rows(query(spark, awkward_data, "100002"))
        assert municipality_rows and municipality_rows == collect_sorted_rows(
            query(spark, awkward_data).filter(F.col(column) == "100002")
        )


def test_nowcast_rejects_incomplete_week(spark, awkward_data):
    with pytest.raises(ValueError, match="Monday"):
        delays.nowcast_recent_weeks(spark, awkward_data, parse_iso_date("2024-04-29"))
