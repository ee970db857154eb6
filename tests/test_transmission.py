"""Tests for alerts, reproduction numbers and delay corrections against hand-calculated results."""

import pytest

from feverline.operators.delays import correct_for_reporting_delay
from feverline.operators.features import CaseLagConfig
from feverline.operators.transmission import reproduction, detect_case_spikes
from tests.made_up import parse_iso_date, collect_sorted_rows, make_sundays

SERIES_KEYS = ("place",)


def make_weekly_df(spark, **counts_by_place):
    rows = [
        (place, *week)
        for place, counts in counts_by_place.items()
        for week in zip(make_sundays("2024-01-07", len(counts)), counts)
    ]
    return spark.createDataFrame(rows, "place string, week_end date, cases bigint")


def test_spike_must_exceed_three_deviations_above_baseline_excluding_guard_weeks(spark):
    series_df = make_weekly_df(
        spark,
        noisy=[0, 4, 8, 99, 17],
        steady=[9, 9, 9, 0, 19],
        quiet=[0, 0, 0, 0, 4],
        tied=[0, 4, 8, 0, 16],
        falling=[100, 100, 100, 0, 0],
        short=[0, 0, 0, 50],
    )
    spikes_df = detect_case_spikes(
        series_df, SERIES_KEYS, baseline_weeks=3, guard_weeks=1, deviations=3
    )
    assert collect_sorted_rows(spikes_df.drop("week_end")) == [
        ("noisy", 17, 4, 16),
        ("quiet", 4, 0, 3),
        ("steady", 19, 9, 18),
    ]


def test_doubling_each_generation_gives_a_reproduction_number_of_two(spark):
    series_df = make_weekly_df(spark, growing=[50, 0, 99, 7], new=[5, 5])
    [row] = reproduction(series_df, SERIES_KEYS, {2: 1}).collect()
    assert (row.place, row.cases, row.pressure) == ("growing", 99, 50)
    # The 2.5% and 97.5% quantiles of the gamma distribution with shape 100 are 81.36 and 120.53.
    assert [row.lower, row.reproduction, row.upper] == pytest.approx(
        [x / 50.2 for x in (81.36, 100, 120.53)], 1e-3
    )


def test_rejects_invalid_settings(spark):
    series_df = make_weekly_df(spark)
    with pytest.raises(ValueError, match="baseline"):
        detect_case_spikes(
            series_df, SERIES_KEYS, baseline_weeks=1, guard_weeks=0, deviations=3
        )
    with pytest.raises(ValueError, match="generation"):
        reproduction(series_df, SERIES_KEYS, {0: 1})


def test_delay_correction_uses_completeness_of_mature_weeks_only(spark):
    rows = [
        ("old", parse_iso_date("2023-03-05"), 8, 2, 4),
        ("old", parse_iso_date("2023-12-31"), 100, 3, 5),
        ("slow", parse_iso_date("2023-03-05"), 6, 0, 3),
        ("slow", parse_iso_date("2024-01-07"), 9, 1, 2),
        ("young", parse_iso_date("2024-01-07"), 9, 1, 2),
    ]
    weekly_df = spark.createDataFrame(
        rows, "place string, week_end date, cases long, known_0 long, known_1 long"
    )
    corrected_df = correct_for_reporting_delay(
        weekly_df, SERIES_KEYS, CaseLagConfig(lags=(1, 2)), parse_iso_date("2024-01-01")
    )
    assert [row[3:] for row in collect_sorted_rows(corrected_df)] == [
        (8, 8),
        (12, 10),
        (0, 6),
        (1, 4),
        (1, 2),
    ]
