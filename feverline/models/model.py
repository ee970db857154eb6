"""A trained model stored as a DataFrame and scored in the tasks that join it to the series."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.functions.numbers import nan_to_null
from feverline.models.packing import unpack_trees
from feverline.models.scoring import read_forest, score_series
from feverline.models.trees import Ensemble
from feverline.operators.features import CaseLagConfig
from feverline.operators.recursion import explode_forecasts
from feverline.sources import files
from feverline.sources.parquet import (
    MissingInputError,
    count_input_files,
    read_table,
    write_table,
)
from feverline.sources.workspace import new_scratch_path

_TREES_TYPE = "array<struct<features: array<smallint>, thresholds: array<double>, leaves: array<double>>>"

ENSEMBLE_SCHEMA = f"""
    base double,
    trees {_TREES_TYPE},
    tree_count int,
    splits array<bigint>,
    gains array<double>,
    fit_rmse array<double>,
    valid_rmse array<double>
"""

# The ensemble schema after ``pack_trees`` has serialized the trees.
PACKED_ENSEMBLE_SCHEMA = ENSEMBLE_SCHEMA.replace(_TREES_TYPE, "binary")

_METADATA_FILE = "_model.json"

# Keep row groups small: an ensemble can take a megabyte, and readers decode a whole row group at once.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 8}


def model_input(value: Column) -> Column:
    """Cast a feature to single precision so that the summation order of an average cannot change a split decision."""
    return value.cast("float")


def require_features(features: Sequence[str], available_columns: Sequence[str]) -> None:
    if missing := [name for name in features if name not in available_columns]:
        raise ValueError(f"the input lacks features of the model: {', '.join(missing)}")


def ensemble_to_row(ensemble: Ensemble, feature_count: int) -> dict[str, pa.Array]:
    """Convert an ensemble to a single row matching ``ENSEMBLE_SCHEMA``."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    field_names = ["features", "thresholds", "leaves"]
    trees = pa.StructArray.from_arrays(
        [to_list_array(getattr(ensemble, name)) for name in field_names], field_names
    )
    is_split = np.isfinite(ensemble.thresholds)
    gains = np.bincount(
        ensemble.features[is_split], ensemble.gains[is_split], feature_count
    )
    return {
        "base": pa.array([ensemble.base], pa.float64()),
        "trees": pa.ListArray.from_arrays([0, len(trees)], trees),
        "tree_count": pa.array([len(trees)], pa.int32()),
        "splits": to_list_array(
            np.bincount(ensemble.features[is_split], None, feature_count)[None]
        ),
        "gains": to_list_array(gains.astype(float)[None]),
        "fit_rmse": to_list_array(ensemble.fit_rmse[None]),
        "valid_rmse": to_list_array(ensemble.valid_rmse[None]),
    }


@dataclass(frozen=True)
class TreeModel:
    """A model with one ensemble per value of ``keys``, or a single ensemble for all series if ``keys`` is empty.

    Series without an ensemble get no predictions. A null or NaN feature fails the query with an error naming it.
    ``packed`` holds the same ensembles in ``PACKED_ENSEMBLE_SCHEMA`` and is used for scoring when provided.
    """

    ensembles: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    depth: int
    packed: DataFrame | None = None

    @classmethod
    def from_packed(
        cls, packed_df: DataFrame, keys: Keys, features: Sequence[str], depth: int
    ) -> TreeModel:
        """Build a model from ``PACKED_ENSEMBLE_SCHEMA`` rows, materializing them once. Trees are unpacked lazily."""
        saved_df = write_table(
            packed_df,
            new_scratch_path(packed_df.sparkSession, "model"),
            **_SMALL_ROW_GROUP_OPTIONS,
        )
        ensembles_df = saved_df.withColumn(
            "trees", F.arrow_udf(unpack_trees, _TREES_TYPE)("trees")
        )
        return cls(ensembles_df, tuple(keys), tuple(features), depth, saved_df)

    def predict(
        self, df: DataFrame, keys: Keys, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a prediction for each row from its own features, clipped at zero. ``keys`` identifies the series."""
        require_features(self.features, df.columns)
        non_key_columns = [column for column in df.columns if column not in keys]
        # Collapse each series to one row before the join to avoid copying the trees to every week.
        series_df = df.groupBy(*keys).agg(
            F.collect_list(F.struct(*non_key_columns)).alias("weeks")
        )
        scored = F.zip_with(
            "weeks",
            "_predictions",
            lambda week, prediction: week.withField(output_col, prediction),
        )
        return self._with_predictions(series_df, "weeks", CaseLagConfig()).select(
            *keys, F.inline(scored)
        )

    def forecast(self, outlooks_df: DataFrame, lag_config: CaseLagConfig) -> DataFrame:
        """Forecast as in ``forecast_recursively``, using this model to predict each step."""
        require_features(
            self.features,
            [
                *outlooks_df.schema["future"].dataType.elementType.names,
                *lag_config.names,
            ],
        )
        predictions_df = self._with_predictions(outlooks_df, "future", lag_config)
        values = F.concat(F.col("recent").cast("array<double>"), "_predictions")
        return explode_forecasts(
            predictions_df.withColumn("values", values).drop("_predictions"), lag_config
        )

    def importance(self, top_n: int) -> DataFrame:
        """Return the ``top_n`` features by split count across all retained trees, with their share of total gain."""
        feature_stats_df = (
            self.ensembles.withColumn("feature", F.lit(list(self.features)))
            .select(F.inline(F.arrays_zip("feature", "splits", "gains")))
            .groupBy("feature")
            .agg(F.sum("splits").alias("splits"), F.sum("gains").alias("gain"))
            .filter(F.col("splits") > 0)
        )
        ranked = F.sort_array(
            F.collect_list(F.struct(-F.col("splits"), "feature", "splits", "gain"))
        )
        return (
            feature_stats_df.agg(
                F.slice(ranked, 1, top_n).alias("ranked"),
                F.sum("gain").alias("all_gain"),
            )
            .select("all_gain", F.posexplode("ranked").alias("position", "used"))
            .select(
                "used.feature",
                (F.col("position") + 1).alias("place"),
                "used.splits",
                (F.col("used.gain") / F.col("all_gain")).alias("gain_share"),
            )
        )

    def learning_curve(self) -> DataFrame:
        """Return the errors after each boosting round. ``is_best`` marks the last round retained in the model."""
        round_no = F.col("position") + 1
        rounds = F.posexplode(F.arrays_zip("fit_rmse", "valid_rmse")).alias(
            "position", "errors"
        )
        return self.ensembles.select(*self.keys, "tree_count", rounds).select(
            *self.keys,
            round_no.alias("round_no"),
            "errors.*",
            (round_no == F.col("tree_count")).alias("is_best"),
        )

    def save(self, path: str) -> TreeModel:
        """Write the model and its ordered feature names, and return a model backed by the saved files."""
        saved_df = write_table(self.ensembles, path, **_SMALL_ROW_GROUP_OPTIONS)
        metadata = {"keys": self.keys, "features": self.features, "depth": self.depth}
        files.write_text_file(
            saved_df.sparkSession,
            files.join(path, _METADATA_FILE),
            json.dumps(metadata),
        )
        return TreeModel(saved_df, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        metadata_json = files.read_text_file(spark, files.join(path, _METADATA_FILE))
        if not metadata_json:
            raise MissingInputError(path)
        metadata = json.loads(metadata_json)
        return cls(
            read_table(spark, path),
            tuple(metadata["keys"]),
            tuple(metadata["features"]),
            metadata["depth"],
        )

    def _with_predictions(
        self, series_df: DataFrame, weeks_col: str, lag_config: CaseLagConfig
    ) -> DataFrame:
        """Add ``_predictions`` for the array of weeks in ``weeks_col``. Expects one row per series.

        The features in ``lag_config`` are computed from the ``recent`` column and earlier predictions.
        """
        spans = {
            name: lags
            for name, lags in lag_config.spans.items()
            if name in self.features
        }

        def build_feature_array(week: Column) -> Column:
            values = (
                (
                    F.lit(0)
                    if name in spans
                    else _require_feature_value(model_input(week[name]), name)
                )
                for name in self.features
            )
            return F.array(*map(model_input, values))

        def get_lagged_cases(lag: int) -> Column:
            value = F.element_at("recent", -lag).cast("double")
            dependent_features = [name for name in spans if lag <= spans[name][-1]]
            return (
                _require_feature_value(value, dependent_features[0])
                if dependent_features
                else value
            )

        columns = [
            F.struct("*").alias("_series"),
            F.transform(weeks_col, build_feature_array).alias("_inputs"),
        ]
        if spans:
            columns.append(
                F.array(*map(get_lagged_cases, range(1, lag_config.weeks + 1))).alias(
                    "_newest_first"
                )
            )
        input_df = series_df.filter(F.size(weeks_col) > 0).select(*self.keys, *columns)
        shared = None
        template_df = input_df.select(
            "_series", F.lit(None).cast("array<double>").alias("_predictions")
        )

        # Set partition counts explicitly: scoring costs far more per byte than Spark assumes when coalescing.
        if self.keys:
            stored_df = self.ensembles if self.packed is None else self.packed
            num_tasks = max(1, count_input_files(stored_df))
            trees_df = stored_df.select(*self.keys, "base", "trees").repartition(
                num_tasks, *self.keys
            )
            input_df = (
                input_df.repartition(num_tasks, *self.keys)
                .hint("shuffle_hash")
                .join(trees_df, list(self.keys))
            )
        else:
            # Send the single ensemble to every task. Its size depends only on the settings.
            ensemble = self.ensembles.select("base", "trees").toArrow()
            spark = series_df.sparkSession
            if not ensemble.num_rows:
                return template_df.limit(0).select("_series.*", "_predictions")
            num_tasks = max(
                spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
            input_df = input_df.repartition(num_tasks)
            shared = read_forest(ensemble, self.depth)
        spans_by_idx = {self.features.index(name): lags for name, lags in spans.items()}
        score_partition = partial(
            score_series,
            shared=shared,
            keys=self.keys,
            depth=self.depth,
            width=len(self.features),
            spans=spans_by_idx,
        )
        return input_df.mapInArrow(score_partition, template_df.schema).select(
            "_series.*", "_predictions"
        )


def _require_feature_value(value: Column, feature: str) -> Column:
    missing_value_error = F.raise_error(
        f"a week to predict has no value for the feature {feature}"
    )
    return F.coalesce(nan_to_null(value), missing_value_error)
