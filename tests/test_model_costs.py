"""Test how training and scoring costs scale with the number of series."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feverline.models import per_series, pooled, scoring, trees
from feverline.models.settings import BoostingConfig
from feverline.models.training import fit
from feverline.operators.features import (
    HISTORY_FEATURES,
    HISTORY_LAG_CONFIG,
    build_history_feature_table,
)
from feverline.operators.recursion import (
    build_calendar_forecast_inputs,
    forecast_recursively,
)
from tests.made_up import collect_sorted_rows, make_sundays


@pytest.fixture(scope="module")
def history(spark):
    cases = np.random.default_rng(0).integers(0, 50, 120)
    weekly_data = {
        "place": np.repeat([0, 3, 11], 40),
        "week_end": make_sundays("2021-01-03", 40) * 3,
        "cases": cases,
    }
    return spark.createDataFrame(
        build_history_feature_table(
            spark.createDataFrame(pa.table(weekly_data)), ["place"]
        ).toArrow()
    )


@pytest.fixture(scope="module")
def model(history):
    return fit(
        history, [], HISTORY_FEATURES, BoostingConfig(trees=4, depth=2, rate=0.9)
    )


def model_to_rule(model):
    """Return a function that expresses the model's single ensemble as nested CASE WHEN expressions."""
    ensemble = model.ensembles.first()

    def build_tree_expr(tree, features, node=0):
        if node >= len(tree.features):
            return F.lit(tree.leaves[node - len(tree.features)])
        goes_right = (
            features[model.features[tree.features[node]]].cast("float")
            > tree.thresholds[node]
        )
        return F.when(
            goes_right, build_tree_expr(tree, features, 2 * node + 2)
        ).otherwise(build_tree_expr(tree, features, 2 * node + 1))

    return lambda features: sum(
        (build_tree_expr(tree, features) for tree in ensemble.trees),
        F.lit(ensemble.base),
    )


def test_predictions_match_reference_without_interpreted_aggregate(
    model, history, capsys
):
    predictions_df = model.predict(history, ["place"])
    predictions_df.explain("extended")
    assert "aggregate(" not in capsys.readouterr().out
    expected_df = history.withColumn(
        "prediction", F.greatest(F.lit(0.0), model_to_rule(model)(history))
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(expected_df)


def test_variable_horizon_forecasts_match_reference_without_interpreted_aggregate(
    model, history, capsys
):
    inputs_df = build_calendar_forecast_inputs(history, ["place"], HISTORY_LAG_CONFIG)
    inputs_df = inputs_df.withColumn(
        "future", F.slice("future", 1, F.col("place").cast("int"))
    )
    forecast_df = model.forecast(inputs_df, HISTORY_LAG_CONFIG)
    forecast_df.explain()
    assert "aggregate(" not in capsys.readouterr().out
    expected = collect_sorted_rows(
        forecast_recursively(inputs_df, model_to_rule(model), HISTORY_LAG_CONFIG)
    )
    assert len(expected) == 14 and collect_sorted_rows(forecast_df) == expected


def test_boosting_sorts_each_series_independently_in_place():
    values = np.arange(16)[::-1].reshape(2, 8).copy()
    for view in trees._get_series_views(values, np.array([2, 0, 2, 3])):
        view.sort()
    assert values.tolist() == [[14, 15, 12, 13, 9, 10, 11, 8], [6, 7, 4, 5, 1, 2, 3, 0]]


def make_single_week_series(spark, num_series):
    return spark.range(num_series).selectExpr(
        "id as place", "date '2023-01-01' as week_end", "id as rain", "1 as cases"
    )


def test_trial_uses_few_partitions_to_limit_histogram_traffic(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        pooled, "_assemble", lambda df, features: captured_dfs.append(df)
    )
    pooled.make_trial_evaluator(
        make_single_week_series(spark, 900_000),
        make_single_week_series(spark, 1),
        ["place"],
        ["rain"],
    )
    partition_sizes = [
        count
        for _, count in captured_dfs[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 900_000
        and len(partition_sizes) == 3
        and max(partition_sizes) < pooled.MAX_ROWS_PER_TASK
    )


def test_pooled_training_partition_count_is_unchanged_when_rows_double(spark):
    training_dfs = [
        pooled._repartition_for_training(
            make_single_week_series(spark, count), ["place"], ["rain"]
        )[0]
        for count in (500_000, 1_000_000)
    ]
    assert [(df.rdd.getNumPartitions(), df.count()) for df in training_dfs] == [
        (24, 500_000),
        (24, 1_000_000),
    ]


def test_training_task_count_rounds_up_to_multiple_of_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = make_single_week_series(spark, num_cores * per_series.SERIES_PER_TASK + 1)
    assert per_series._task_count(df, ["place"]) == 2 * num_cores


@pytest.mark.parametrize("at_once", [1, 250])
def test_batching_features_in_split_search_produces_identical_trees(
    monkeypatch, at_once
):
    rng = np.random.default_rng(0)
    buffer_size = np.getbufsize()
    values = rng.normal(size=(7, 120)).round(1).astype(np.float32)
    batch = trees.SeriesBatch(
        np.repeat([0, 1, 2], [50, 50, 20]), values, rng.random(120), np.zeros(120, bool)
    )
    config = BoostingConfig(trees=8, depth=4, rate=0.3, sample_share=0.8)
    expected = trees.boost(batch._replace(values=values.astype(float)), config)
    monkeypatch.setattr(trees, "_SEARCHED_AT_ONCE", at_once)
    np.testing.assert_equal(trees.boost(batch, config), expected)
    assert np.getbufsize() == buffer_size


def test_trees_are_joined_to_series_as_binary_and_saved_as_arrays(
    history, capsys, tmp_path
):
    fitted_model = fit(
        history, ["place"], HISTORY_FEATURES, BoostingConfig(trees=4, depth=2, rate=0.9)
    )
    inputs_df = build_calendar_forecast_inputs(history, ["place"], HISTORY_LAG_CONFIG)
    forecast_df = fitted_model.forecast(inputs_df, HISTORY_LAG_CONFIG)
    saved_model = fitted_model.save(str(tmp_path))
    forecast_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "trees:binary" in plan and "ArrowEvalPython" not in plan
    assert [len(row.trees) for row in saved_model.ensembles.collect()] == [4, 4, 4]
    assert collect_sorted_rows(forecast_df) == collect_sorted_rows(
        saved_model.forecast(inputs_df, HISTORY_LAG_CONFIG)
    )


def test_scenarios_of_same_series_reuse_deserialized_trees(monkeypatch):
    stump = pa.record_batch(
        {"features": [[0]], "thresholds": [[0.5]], "leaves": [[1.0, 2.0]]}
    ).to_struct_array()
    rows = [
        {
            "place": series_id,
            "_series": series_id,
            "_inputs": [[rain]],
            "base": 10.0 * series_id,
        }
        for series_id, rain in [(1, 0.0), (1, 1.0), (1, 0.2), (2, 1.0), (2, 0.0)]
    ]
    stumps = pa.ListArray.from_arrays([0, 1], stump).take([0] * len(rows))
    batch = pa.RecordBatch.from_pylist(rows).append_column("trees", stumps)
    chunk_sizes = []
    original_read_forest = scoring.read_forest
    monkeypatch.setattr(
        scoring,
        "read_forest",
        lambda chunk, depth: chunk_sizes.append(len(chunk))
        or original_read_forest(chunk, depth),
    )
    scored_batches = scoring.score_series(
        [batch], None, ["place"], depth=1, width=1, spans={}
    )
    assert pa.Table.from_batches(scored_batches)["_predictions"].to_pylist() == [
        [11],
        [12],
        [11],
        [22],
        [21],
    ]
    assert chunk_sizes == [3, 2]
