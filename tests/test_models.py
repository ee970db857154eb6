from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feverline.models.model import TreeModel
from feverline.models.pooled import (
    ROWS_PER_TASK,
    _repartition_for_training,
    find_early_stopping_point,
    make_trial_evaluator,
)
from feverline.models.settings import BoostingConfig
from feverline.models.training import fit, search_settings
from feverline.operators.features import (
    HISTORY_FEATURES,
    HISTORY_LAG_CONFIG,
    build_history_feature_table,
)
from feverline.operators.recursion import build_calendar_forecast_inputs
from feverline.operators.series import before
from feverline.sources.parquet import MissingInputError
from tests.made_up import parse_iso_date, collect_sorted_rows, make_sundays

SERIES_KEYS = ["place"]
FEATURES = ["noise", "rain", "more_noise"]
PER_SERIES_SETTINGS = BoostingConfig(trees=40, depth=3, rate=0.2)
POOLED_SETTINGS = replace(PER_SERIES_SETTINGS, pooled=True)
CUTOFF = parse_iso_date("2023-01-01")


@pytest.fixture(scope="module")
def planted(spark):
    """Return three years of synthetic weekly data for three places, with cases proportional to rain."""
    rng = np.random.default_rng(0)
    weeks = make_sundays("2021-01-03", 156)
    rain = rng.integers(0, 40, 3 * len(weeks))
    columns = {
        "place": np.repeat(["a", "b", "c"], len(weeks)),
        "week_end": weeks * 3,
        "cases": 3 * rain,
    }
    noise = {"noise": rng.random(len(rain)), "more_noise": rng.random(len(rain))}
    return spark.createDataFrame(pa.table({**columns, "rain": rain / 10, **noise}))


@pytest.fixture(
    scope="module",
    params=[PER_SERIES_SETTINGS, POOLED_SETTINGS],
    ids=["per series", "pooled"],
)
def model(request, planted):
    return fit(before(planted, CUTOFF), SERIES_KEYS, FEATURES, request.param)


def test_save_and_load_preserve_predictions_regardless_of_column_order(
    spark, model, planted, tmp_path
):
    model.save(str(tmp_path / "model"))
    loaded_model = TreeModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.features == tuple(FEATURES)
    reordered_df = planted.select(*reversed(planted.columns))
    compare_cols = ("place", "week_end", "prediction")
    assert collect_sorted_rows(
        loaded_model.predict(reordered_df, SERIES_KEYS), *compare_cols
    ) == collect_sorted_rows(model.predict(planted, SERIES_KEYS), *compare_cols)


def test_predict_and_fit_reject_missing_feature_column(model, planted):
    with pytest.raises(ValueError, match="lacks features of the model: rain"):
        model.predict(planted.drop("rain"), SERIES_KEYS)
    with pytest.raises(ValueError, match="lacks features of the model: rain"):
        fit(planted.drop("rain"), SERIES_KEYS, FEATURES, PER_SERIES_SETTINGS)


@pytest.mark.parametrize("hole", [None, float("nan")])
def test_predict_error_names_null_or_nan_feature(model, planted, hole):
    incomplete_df = planted.withColumn(
        "rain", F.when(F.col("rain") > 0, F.col("rain")).otherwise(hole)
    )
    with pytest.raises(PySparkException, match="no value for the feature rain"):
        model.predict(incomplete_df, SERIES_KEYS).collect()


def test_missing_model_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        TreeModel.load(spark, str(tmp_path / "absent"))


def test_fit_rejects_null_feature_values(planted):
    incomplete_df = planted.withColumn("rain", F.when(F.col("rain") > 0, F.col("rain")))
    with pytest.raises(PySparkException, match="a value for every feature"):
        fit(incomplete_df, SERIES_KEYS, FEATURES, PER_SERIES_SETTINGS)


def test_series_predictions_are_unchanged_when_fitted_alone_without_keys(planted):
    subsample_settings = replace(PER_SERIES_SETTINGS, sample_share=0.8)
    single_series_df = planted.filter("place = 'b'").drop("place").orderBy("noise")
    expected_df = (
        fit(planted, SERIES_KEYS, FEATURES, subsample_settings)
        .predict(planted, SERIES_KEYS)
        .filter("place = 'b'")
    )
    actual_df = fit(single_series_df, [], FEATURES, subsample_settings).predict(
        single_series_df, []
    )
    assert collect_sorted_rows(
        expected_df, "week_end", "prediction"
    ) == collect_sorted_rows(actual_df, "week_end", "prediction")


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        ([5, 4, 4, 4, 1], (2, 4)),
        ([5, 6, 4, 7, 7, 0], (3, 5)),
        ([3, 2, 1], (3, 5)),
        ([1], (1, 3)),
    ],
)
def test_early_stopping_counts_patience_from_first_best_round(curve, expected):
    assert find_early_stopping_point(curve, patience=2) == expected


def test_pooled_training_bounds_partition_size(spark):
    df = spark.range(300_000).selectExpr(
        "id as place", "date '2023-01-01' as week_end", "id as rain", "1 as cases"
    )
    repartitioned_df, *_ = _repartition_for_training(df, SERIES_KEYS, ["rain"])
    assert (
        max(
            count
            for _, count in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1.05 * ROWS_PER_TASK
    )


def test_forecast_matches_predict_on_its_output_features(planted):
    features_df = build_history_feature_table(planted, SERIES_KEYS)
    model = fit(features_df, SERIES_KEYS, HISTORY_FEATURES, PER_SERIES_SETTINGS)
    forecast_df = model.forecast(
        build_calendar_forecast_inputs(
            features_df, SERIES_KEYS, HISTORY_LAG_CONFIG, 12
        ),
        HISTORY_LAG_CONFIG,
    )
    rescored = model.predict(forecast_df, SERIES_KEYS, "again").collect()
    assert len(rescored) == 36 and all(row.prediction == row.again for row in rescored)


def test_search_selects_best_depth_and_skips_unusable_validation_years(planted):
    trials_df = search_settings(
        planted,
        SERIES_KEYS,
        FEATURES,
        replace(POOLED_SETTINGS, trees=2),
        [1, 4],
        [100],
        [2021, 2023, 2030],
    )
    assert collect_sorted_rows(trials_df.drop("mae")) == [
        (1, 100, 2023, 312, 156, False),
        (4, 100, 2023, 312, 156, True),
    ]


def test_search_warns_when_trial_has_not_converged(planted, caplog):
    search_settings(
        planted,
        SERIES_KEYS,
        FEATURES,
        replace(POOLED_SETTINGS, trees=2, rate=1),
        [1],
        [100],
        [2023],
    )
    assert "depth 1 on 100% is still improving after 2 trees" in caplog.text
