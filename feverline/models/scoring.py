"""The scoring step that a task runs on its series. All trees of an ensemble descend one level at a time."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feverline.models.packing import unpack_trees

# Weeks times trees that descend together. It bounds a task's memory.
_PATHS_PER_CHUNK = 1 << 15


class Forest(NamedTuple):
    """``base`` and the nodes of ``trees`` trees of ``depth`` levels, one tree after another."""

    base: float
    trees: int
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


def read_forest(ensemble: pa.RecordBatch | pa.Table, depth: int) -> Forest:
    """The forest in the first row of the columns ``base`` and ``trees``."""
    trees = unpack_trees(ensemble["trees"].slice(0, 1))[0].values
    features, thresholds, leaves = (
        part.flatten().to_numpy() for part in trees.flatten()
    )
    return Forest(
        ensemble["base"][0].as_py(),
        len(trees),
        depth,
        features.astype(np.intp),
        thresholds,
        leaves,
    )


def score_series(
    batches: Iterator[pa.RecordBatch],
    shared: Forest | None,
    keys: Sequence[str],
    depth: int,
    width: int,
    spans: Mapping[int, range],
) -> Iterator[pa.RecordBatch]:
    """Turn each series' ``_inputs``, ``width`` features per week, into ``_predictions``.

    Without a ``shared`` forest, each row brings that of its ``keys``. The features at the positions in ``spans`` are
    means over so many weeks back, taken from ``_newest_first`` and then from the predictions themselves.
    """
    for batch in batches:
        for series in [batch] if shared else _split_batch_by_key(batch, keys):
            forest = shared or read_forest(series, depth)
            weeks = series["_inputs"]
            offsets = np.append(0, weeks.value_lengths().to_numpy().cumsum())
            inputs = np.array(weeks.flatten().flatten()).reshape(-1, width)
            if spans:
                newest_first = np.array(series["_newest_first"].to_pylist(), float)
                predictions = _forecast_recursively(
                    forest, inputs, offsets, newest_first, spans
                )
            else:
                predictions = _score(forest, inputs)
            column = pa.ListArray.from_arrays(offsets, predictions)
            yield pa.record_batch(
                {"_series": series["_series"], "_predictions": column}
            )


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal keys, such as the scenarios of one region."""
    start = 0
    for _, run in groupby(batch.select(keys).to_pylist()):
        length = len(list(run))
        yield batch.slice(start, length)
        start += length


def _forecast_recursively(
    forest: Forest,
    inputs: np.ndarray,
    offsets: np.ndarray,
    newest_first: np.ndarray,
    spans: Mapping[int, range],
) -> np.ndarray:
    lengths = np.diff(offsets)
    predictions = np.empty(len(inputs))
    for step in range(lengths.max(initial=0)):
        running = np.flatnonzero(lengths > step)
        weeks = offsets[running] + step
        counts = newest_first[running]
        known = inputs[weeks]
        for position, back in spans.items():
            known[:, position] = counts[:, back.start - 1 : back.stop - 1].cumsum(
                axis=1
            )[:, -1] / len(back)
        predictions[weeks] = newest_first[running, 0] = _score(forest, known)
        newest_first[running, 1:] = counts[:, :-1]
    return predictions


def _score(forest: Forest, inputs: np.ndarray) -> np.ndarray:
    """The forest's value for each line of features, clipped at zero."""
    inner = 2**forest.depth - 1
    tree = np.arange(forest.trees)
    totals = np.empty(len(inputs))
    chunk = max(1, _PATHS_PER_CHUNK // max(1, forest.trees))
    roots = tree * inner
    for start in range(0, len(inputs), chunk):
        weeks = inputs[start : start + chunk].astype(float)
        first_feature = np.arange(0, weeks.size, weeks.shape[1])[:, None]
        node = 0
        for _ in range(forest.depth):
            at = roots + node
            node = (
                2 * node
                + 1
                + (
                    weeks.take(first_feature + forest.features[at])
                    > forest.thresholds[at]
                )
            )
        terms = np.hstack(
            [
                np.full((len(weeks), 1), forest.base),
                forest.leaves[roots + tree - inner + node],
            ]
        )
        # Summed strictly tree by tree, so that a week's value does not depend on the weeks scored with it.
        totals[start : start + chunk] = terms.cumsum(axis=1)[:, -1]
    return np.where(totals > 0, totals, 0.0)
