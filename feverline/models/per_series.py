"""Train one model per series in a single Spark job.

Case counts differ by orders of magnitude between regions, and each region is best modeled from its own history.
Independent training also needs no communication between tasks: a thousand trees take one stage, not thousands of passes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feverline.columns import Keys
from feverline.models import compiled
from feverline.models.model import (
    PACKED_ENSEMBLE_SCHEMA,
    TreeModel,
    ensemble_to_row,
    model_input,
)
from feverline.models.packing import pack_trees
from feverline.models.settings import BoostingConfig
from feverline.models.trees import SeriesBatch, boost

SERIES_PER_TASK = 80

# Bounds task memory. Larger than SERIES_PER_TASK because series are not distributed perfectly evenly.
SERIES_PER_BATCH = 96


def fit_per_series(
    rows: DataFrame,
    keys: Keys,
    features: Sequence[str],
    settings: BoostingConfig,
    validates: Column | None = None,
) -> TreeModel:
    """Train a model of ``cases`` for each series on its own weekly rows, whose count is bounded by the date range.

    Rows where ``validates`` is true are held out for early stopping. A series with no training rows
    gets no model. Each result is independent of the other series and of row order.
    """
    series = _build_training_series(rows, keys, features, validates).repartition(
        _task_count(rows, keys)
    )
    if compiled.register(rows.sparkSession):
        max_weeks = (
            rows.groupBy(*keys)
            .agg(F.count("*").alias("weeks"))
            .agg(F.max("weeks"))
            .first()[0]
            or 0
        )
        ensemble = compiled.fit_ensemble_in_jvm(
            F.col("weeks"), len(features), max_weeks, settings
        )
        # The inline generator evaluates the function once per series, regardless of how many fields are read.
        ensembles_df = series.select(*keys, F.inline(F.array(ensemble)))
    else:
        ensembles_df = _fit_with_numpy(series, keys, len(features), settings)
    return TreeModel.from_packed(ensembles_df, keys, features, settings.depth)


def _build_training_series(
    rows: DataFrame, keys: Keys, features: Sequence[str], validates: Column | None
) -> DataFrame:
    """Return one row per series that has training data, with its ``weeks`` in chronological order."""
    values = [model_input(F.col(name)) for name in features]
    week = F.struct("week_end", F.array(*values).alias("values"), "cases", "validates")
    missing_flags = F.array(
        *[value.isNull() | F.isnan(value) for value in (*values, F.col("cases"))]
    )
    missing_value_error = F.raise_error(
        "training rows must have a count and a value for every feature"
    )
    return (
        rows.withColumn("validates", F.lit(False) if validates is None else validates)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(week)).alias("weeks"),
            F.every("validates").alias("nothing_to_fit"),
            F.some(F.array_contains(missing_flags, True)).alias("has_holes"),
        )
        .filter(~F.col("nothing_to_fit"))
        .select(
            *keys,
            F.when(F.col("has_holes"), missing_value_error)
            .otherwise(F.col("weeks"))
            .alias("weeks")
        )
    )


def _fit_with_numpy(
    series: DataFrame, keys: Keys, feature_count: int, settings: BoostingConfig
) -> DataFrame:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_series_batch(batch):
                for row_idx, ensemble in enumerate(
                    boost(_unpack_series(chunk["weeks"]), settings)
                ):
                    key_columns = {name: chunk[name].slice(row_idx, 1) for name in keys}
                    columns = key_columns | ensemble_to_row(ensemble, feature_count)
                    yield pa.record_batch(
                        columns | {"trees": pack_trees(columns["trees"])}
                    )

    schema = StructType(
        [*series.select(*keys).schema, *StructType.fromDDL(PACKED_ENSEMBLE_SCHEMA)]
    )
    return series.mapInArrow(fit_partition, schema)


def _task_count(rows: DataFrame, keys: Keys) -> int:
    """Return a task count that balances the cores and keeps a task retry under a minute of training."""
    num_series = rows.groupBy(*keys).count().count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            num_series,
            num_cores * math.ceil(num_series / (num_cores * SERIES_PER_TASK)),
        ),
    )


def _split_series_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into even chunks, keeping equal-length series adjacent so they can be sorted in one call."""
    length_order = np.argsort(batch["weeks"].value_lengths().to_numpy())
    num_chunks = math.ceil(batch.num_rows / SERIES_PER_BATCH)
    return map(
        batch.take, np.array_split(length_order, num_chunks) if num_chunks else []
    )


def _unpack_series(series: pa.ListArray) -> SeriesBatch:
    weeks = series.flatten()
    values = (
        weeks.field("values")
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(weeks), -1)
    )
    cases = weeks.field("cases").to_numpy(zero_copy_only=False).astype(float)
    return SeriesBatch(
        series=np.repeat(np.arange(len(series)), series.value_lengths().to_numpy()),
        values=np.ascontiguousarray(values.T),
        cases=cases,
        validates=weeks.field("validates").to_numpy(zero_copy_only=False),
    )
