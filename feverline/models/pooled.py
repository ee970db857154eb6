"""Train a single model for all series using distributed MLlib training.

Pooling suits series that are too sparse to model individually, such as small municipalities.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.numbers import clip_non_negative
from feverline.models.model import (
    ENSEMBLE_SCHEMA,
    TreeModel,
    ensemble_to_row,
    model_input,
)
from feverline.models.settings import BoostingConfig
from feverline.models.trees import Ensemble
from feverline.sources import files
from feverline.sources.workspace import new_scratch_path, get_checkpoint_dir

# Candidate thresholds per feature. MLlib's default of 32 is too coarse for the long tail of case counts.
MAX_BINS = 256

# Roughly the rows needed to amortize the full set of histograms each task sends per tree level. MLlib samples by
# partition, so deriving the task count from cluster size would produce different models on different clusters.
ROWS_PER_TASK = 20_000

# Additional tasks mostly add histogram overhead, so beyond this count partitions grow, up to MAX_ROWS_PER_TASK.
TASKS_PER_FIT = 24
MAX_ROWS_PER_TASK = 400_000

# Trials run concurrently, so each needs fewer tasks to keep the cluster busy.
TASKS_PER_TRIAL = 2

# MLlib has no warm start, so the model is retrained with this many times the trees until early stopping triggers.
_TREE_BUDGET_GROWTH_FACTOR = 4


class TrialResult(NamedTuple):
    """A model's mean absolute error and the error reduction from the last quarter of its trees."""

    mae: float
    late_gain: float


def fit_pooled(
    rows: DataFrame,
    keys: Keys,
    features: Sequence[str],
    settings: BoostingConfig,
    validates: Column | None = None,
) -> TreeModel:
    """Train one model of ``cases`` on all series. With no training rows, the model produces no predictions.

    Rows where ``validates`` is true are held out for early stopping. Following MLlib's convention,
    the first tree has full weight.
    """
    spark = rows.sparkSession
    prepared_df, train_count, valid_count = _repartition_for_training(
        rows, keys, features, validates
    )
    if not train_count:
        return TreeModel(
            spark.createDataFrame([], ENSEMBLE_SCHEMA),
            (),
            tuple(features),
            settings.depth,
        )
    train_df, valid_df = (
        _assemble(prepared_df.filter(cond), features)
        for cond in ("not validates", "validates")
    )
    if settings.patience and valid_count:
        ensemble = _fit_with_early_stopping(train_df, valid_df, settings)
    else:
        fitted = _build_regressor(settings, settings.trees).fit(train_df)
        ensemble = Ensemble(
            0.0, *_export_trees(spark, fitted), np.zeros(0), np.zeros(0)
        )
    ensemble_df = spark.createDataFrame(
        pa.table(ensemble_to_row(ensemble, len(features))), ENSEMBLE_SCHEMA
    )
    return TreeModel(ensemble_df, (), tuple(features), settings.depth)


def make_trial_evaluator(
    train_rows: DataFrame, valid_rows: DataFrame, keys: Keys, features: Sequence[str]
) -> Callable[[BoostingConfig], TrialResult]:
    """Return a function that trains on ``train_rows`` with the given settings and evaluates on ``valid_rows``."""
    prepared_df, _, _ = _repartition_for_training(
        train_rows, keys, features, spread=TASKS_PER_TRIAL
    )
    train_df = _assemble(prepared_df, features)
    valid_df = _assemble(
        valid_rows.withColumns({name: model_input(F.col(name)) for name in features}),
        features,
    )
    mae = F.avg(F.abs(F.col("cases") - clip_non_negative(F.col("prediction"))))

    def evaluate_trial(settings: BoostingConfig) -> TrialResult:
        fitted = _build_regressor(settings, settings.trees).fit(train_df)
        errors = fitted.evaluateEachIteration(
            valid_df.withColumn("label", F.col("cases").cast("double")), "absolute"
        )
        error_at_three_quarters = errors[max(3 * len(errors) // 4 - 1, 0)]
        return TrialResult(
            fitted.transform(valid_df).agg(mae).first()[0],
            error_at_three_quarters - errors[-1],
        )

    return evaluate_trial


def _repartition_for_training(
    rows: DataFrame,
    keys: Keys,
    features: Sequence[str],
    validates: Column | None = None,
    spread: int = TASKS_PER_FIT,
) -> tuple[DataFrame, int, int]:
    """Repartition and sort the rows deterministically, and return them with the training and validation row counts.

    MLlib samples by partition and row position, so reproducible training requires a deterministic layout.
    """
    get_checkpoint_dir(
        rows.sparkSession
    )  # Ensure a checkpoint directory is set; MLlib needs it too.
    rows = rows.select(
        F.xxhash64(*keys, "week_end").alias("row_id"),
        *[model_input(F.col(name)).alias(name) for name in features],
        F.col("cases").cast("double").alias("label"),
        (F.lit(False) if validates is None else validates).alias("validates"),
    )
    train_count, valid_count = rows.agg(
        F.count_if(~F.col("validates")), F.count_if("validates")
    ).first()
    row_count = train_count + valid_count
    num_tasks = max(
        1,
        min(spread, math.ceil(row_count / ROWS_PER_TASK)),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return (
        rows.repartition(num_tasks, "row_id")
        .sortWithinPartitions("row_id")
        .checkpoint(),
        train_count,
        valid_count,
    )


def _assemble(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def _build_regressor(settings: BoostingConfig, trees: int) -> GBTRegressor:
    return GBTRegressor(
        maxIter=trees,
        maxDepth=settings.depth,
        # Halve the learning rate because MLlib's gradient is twice the residual.
        stepSize=settings.rate / 2,
        subsamplingRate=settings.sample_share,
        featureSubsetStrategy=(
            "all" if settings.sample_share == 1 else str(settings.sample_share)
        ),
        seed=settings.seed,
        maxBins=MAX_BINS,
        checkpointInterval=5,
    )


def find_early_stopping_point(
    errors: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round (1-based) and the early stopping round, which may exceed ``len(errors)``."""
    best_round = 1
    for round_no, error in enumerate(errors, 1):
        if round_no <= best_round + patience and error < errors[best_round - 1]:
            best_round = round_no
    return best_round, best_round + patience


def _fit_with_early_stopping(
    train_df: DataFrame, valid_df: DataFrame, settings: BoostingConfig
) -> Ensemble:
    """Train an ensemble, keeping the trees up to the best round and the errors up to the stopping round.

    Retraining with a larger tree budget reproduces the same initial trees.
    """
    tree_budgets = [settings.trees]
    while tree_budgets[0] // _TREE_BUDGET_GROWTH_FACTOR > settings.patience:
        tree_budgets.insert(0, tree_budgets[0] // _TREE_BUDGET_GROWTH_FACTOR)
    for num_trees in tree_budgets:
        fitted = _build_regressor(settings, num_trees).fit(train_df)
        valid_rmse = np.sqrt(fitted.evaluateEachIteration(valid_df, "squared"))
        best_round, stop_round = find_early_stopping_point(
            valid_rmse, settings.patience
        )
        if stop_round <= num_trees:
            break
    fit_rmse = np.sqrt(fitted.evaluateEachIteration(train_df, "squared"))
    truncated_arrays = (
        array[:best_round] for array in _export_trees(train_df.sparkSession, fitted)
    )
    return Ensemble(
        0.0, *truncated_arrays, fit_rmse[:stop_round], valid_rmse[:stop_round]
    )


def _export_trees(
    spark: SparkSession, fitted: GBTRegressionModel
) -> tuple[np.ndarray, ...]:
    """Extract an MLlib model's features, thresholds, gains and leaves in the layout used by the ``trees`` module.

    Nodes can only be read in bulk from a saved model. The node count is bounded by the settings, not the data size.
    """
    path = new_scratch_path(spark, "mllib-model")
    fitted.save(path)
    node_rows = (
        spark.read.parquet(files.join(path, "data"))
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes = {(node.treeID, node.id): node for node in node_rows}

    weights = fitted.treeWeights
    num_internal = 2 ** fitted.getMaxDepth() - 1
    features = np.zeros((len(weights), num_internal), np.int16)
    thresholds = np.full((len(weights), num_internal), np.inf)
    gains = np.zeros((len(weights), num_internal))
    leaves = np.zeros((len(weights), num_internal + 1))
    stack = [(tree_id, 0, 0) for tree_id in range(len(weights))]
    while stack:
        tree_id, node_id, slot = stack.pop()
        node = nodes[tree_id, node_id]
        split_values = node.split.leftCategoriesOrThreshold
        if slot >= num_internal:
            leaves[tree_id, slot - num_internal] = weights[tree_id] * node.prediction
        elif node.leftChild < 0:
            stack.append((tree_id, node_id, 2 * slot + 1))
        else:
            features[tree_id, slot], thresholds[tree_id, slot] = (
                node.split.featureIndex,
                split_values[0],
            )
            # MLlib reports gain per row and, from the second tree on, computes it on doubled residuals.
            gains[tree_id, slot] = (
                node.gain * node.impurityStats[0] / (4 if tree_id else 1)
            )
            stack += [
                (tree_id, node.leftChild, 2 * slot + 1),
                (tree_id, node.rightChild, 2 * slot + 2),
            ]
    return features, thresholds, gains, leaves
