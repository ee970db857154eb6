"""Test that compiled per-series boosting runs outside Python and builds exactly the same trees as NumPy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feverline.models import per_series
from feverline.models.model import TreeModel
from feverline.models.settings import CLIMATE_BOOSTING, HISTORY_BOOSTING, BoostingConfig
from feverline.models.training import fit
from feverline.plans.forecasts import preseason_climate_forecast
from tests.made_up import parse_iso_date, collect_sorted_rows, make_sundays

SERIES_KEYS = ["place"]
FEATURES = ["smooth", "steps", "twin", "flat", "zeros", "endless"]
SERIES_LENGTHS = [1, 2, 9, 70, 130]


@pytest.fixture(scope="module")
def weeks(spark):
    """Build series of varying length and scale, with tied values, duplicate features, signed zeros and infinities."""
    rng = np.random.default_rng(0)
    num_rows = sum(SERIES_LENGTHS)
    continuous = rng.normal(size=num_rows)
    discrete = rng.integers(-2, 3, num_rows)
    with_signed_zeros = rng.choice([-0.0, 0.0, 1.0], num_rows)
    with_inf = rng.choice([-np.inf, 1.0, 2.0], num_rows)
    columns = {
        "place": np.repeat(range(len(SERIES_LENGTHS)), SERIES_LENGTHS),
        "week_end": [
            week
            for length in SERIES_LENGTHS
            for week in make_sundays("2021-01-03", length)
        ],
        "cases": rng.poisson(np.exp(continuous) + discrete + 2)
        * np.repeat([1, 1, 0, 10**9, 1], SERIES_LENGTHS),
    }
    feature_columns = dict(
        zip(
            FEATURES,
            [
                continuous,
                discrete,
                discrete,
                np.ones(num_rows),
                with_signed_zeros,
                with_inf,
            ],
            strict=True,
        )
    )
    return spark.createDataFrame(pa.table(columns | feature_columns))


def test_plan_boosts_each_series_once_without_python_workers(
    weeks, monkeypatch, capsys
):
    monkeypatch.setattr(
        TreeModel, "from_packed", lambda ensembles, *_: ensembles.explain()
    )
    fit(weeks, SERIES_KEYS, FEATURES, BoostingConfig(trees=2, depth=2, rate=0.5))
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan and plan.count("feverline_boost_series(") == 1


@pytest.mark.parametrize(
    "settings",
    [
        CLIMATE_BOOSTING,
        HISTORY_BOOSTING,
        BoostingConfig(30, 10, 1, 0.3, patience=3, seed=7),
        BoostingConfig(5, 1, 0.5),
    ],
    ids=["climate", "history", "deep and sparse", "stumps"],
)
def test_compiled_model_is_identical_to_numpy_fallback(weeks, monkeypatch, settings):
    def fit_ensembles():
        model = fit(
            weeks,
            SERIES_KEYS,
            FEATURES,
            settings,
            validates=F.col("week_end") >= parse_iso_date("2023-01-01"),
        )
        return model.ensembles.toArrow().sort_by("place").to_pylist()

    assert per_series.compiled.register(weeks.sparkSession)
    compiled = fit_ensembles()
    monkeypatch.setattr(per_series.compiled, "register", lambda spark: False)
    assert [
        actual == expected
        for actual, expected in zip(compiled, fit_ensembles(), strict=True)
    ] == [True] * len(SERIES_LENGTHS)


def test_preseason_forecast_uses_compiled_boosting_and_matches_fallback(
    spark, awkward_data, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(per_series, "boost", None)
        forecast = collect_sorted_rows(preseason_climate_forecast(spark, awkward_data))
    monkeypatch.setattr(per_series.compiled, "register", lambda spark: False)
    assert (
        forecast
        == collect_sorted_rows(preseason_climate_forecast(spark, awkward_data))
        != []
    )
