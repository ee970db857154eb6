"""NumPy gradient boosting for a task's weekly series, used as a fallback when ``BoostSeries.java`` cannot be compiled.

A series has only a few hundred rows, too few to vectorize efficiently, so dozens of series are trained as one batch.
Sums that span multiple series use integer arithmetic, so rounding errors from one series cannot affect another's model.

Trees are complete and stored in level order: node ``i`` has children ``2i + 1`` and ``2i + 2``, and a row
goes right if its feature value is above the threshold. A node that does not split has an infinite threshold.
"""

from collections.abc import Callable
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feverline.models.settings import BoostingConfig

# L2 regularization term added to a leaf's row count. Shrinks the values of leaves with few rows towards zero.
LEAF_L2_PENALTY = 1.0

# Each series' residuals are quantized to integers whose absolute values sum to this, so sums fit in 32 bits.
RESIDUAL_SCALE = 2.0**30

# NumPy's cumsum is sequential. Splitting the input into blocks of this size vectorizes the sum across blocks.
_BLOCK_SIZE = 8

# Chunk size (rows times features) for the split search, small enough to fit in a core's cache.
_SEARCHED_AT_ONCE = 50_000

# NumPy copies operands whose rows are shorter than its buffer, and the copy costs more than the arithmetic.
_BUFFER_SIZE = 512


class SeriesBatch(NamedTuple):
    """The concatenated rows of several series. ``values`` has shape (features, rows)."""

    series: np.ndarray
    values: np.ndarray
    cases: np.ndarray
    validates: np.ndarray


class Ensemble(NamedTuple):
    """A trained model that predicts ``base`` plus one leaf value per tree. Each matrix has one row per tree.

    The RMSE curves have one entry per trained tree, including trees discarded by early stopping.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray
    fit_rmse: np.ndarray
    valid_rmse: np.ndarray


class _SortKeys(NamedTuple):
    """Node, rank and row index packed into one integer, so a plain sort orders a feature by node and then by value.

    ``lines`` has shape (features, rows) and holds rank and row index. Bits from ``node_shift`` up are left for the node.
    """

    lines: np.ndarray
    row_mask: int
    node_shift: int


def boost(weeks: SeriesBatch, settings: BoostingConfig) -> list[Ensemble]:
    """Train one ensemble per series. Each needs a training row; validation rows are only used for early stopping."""
    with np.errstate():  # Restores the buffer size on exit.
        np.setbufsize(_BUFFER_SIZE)
        return _boost(weeks, settings)


def draw(
    settings: BoostingConfig, tree_index: int, feature_count: int, week_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's sampled feature indices and a sampling mask over the first ``week_count`` weeks of a series.

    Sampling depends only on the seed, the tree index and the week's position within its series.
    """
    rng = np.random.default_rng([settings.seed, tree_index])
    features = np.sort(
        rng.permutation(feature_count)[
            : max(1, int(feature_count * settings.sample_share))
        ]
    )
    return features, rng.random(week_count) < settings.sample_share


def _boost(weeks: SeriesBatch, settings: BoostingConfig) -> list[Ensemble]:
    series = weeks.series
    train_mask = ~weeks.validates
    valid_mask = weeks.validates
    series_starts = np.flatnonzero(np.diff(series, prepend=-1))
    week_index = np.arange(len(series)) - series_starts[series]
    keys = _build_sort_keys(weeks.values, series_starts, settings.depth)
    train_averager = _make_series_averager(series, train_mask)
    valid_averager = _make_series_averager(series, valid_mask)

    base = train_averager(weeks.cases)
    residuals = weeks.cases - base[series]
    can_stop_early = (np.bincount(series, valid_mask) > 0) & (
        settings.patience is not None
    )
    best_rmse = np.full(len(base), np.inf)
    best_round = np.zeros(len(base), int)
    last_round = np.zeros(len(base), int)
    active, rounds = np.ones(len(base), bool), []
    while active.any() and len(rounds) < settings.trees:
        features, sample_mask = draw(
            settings, len(rounds), len(weeks.values), week_index.max() + 1
        )
        rows = np.flatnonzero(train_mask & sample_mask[week_index] & active[series])

        trees, predictions = _grow_trees(
            weeks, keys, residuals, rows, features, settings
        )
        residuals -= predictions
        fit_rmse, valid_rmse = (
            np.sqrt(averager(residuals**2))
            for averager in (train_averager, valid_averager)
        )
        rounds.append((*trees, fit_rmse, valid_rmse))

        improved = active & (~can_stop_early | (valid_rmse < best_rmse))
        best_rmse[improved], best_round[improved], last_round[active] = (
            valid_rmse[improved],
            len(rounds),
            len(rounds),
        )
        if settings.patience:
            active = last_round - best_round < settings.patience

    # Release each component once it is stacked to avoid holding two copies of the trees in memory.
    rounds = list(zip(*rounds, strict=True))
    *trees, fit_rmse, valid_rmse = (
        np.stack(rounds.pop(0), axis=1) for _ in range(len(rounds))
    )
    return [
        Ensemble(
            base[s],
            *(part[s, : best_round[s]] for part in trees),
            fit_rmse[s, :count],
            valid_rmse[s, :count],
        )
        for s, count in enumerate(last_round)
    ]


def _make_series_averager(
    series: np.ndarray, mask: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes each series' mean over the rows selected by ``mask``, or 0 if there are none."""
    rows = np.flatnonzero(mask)
    counts = np.maximum(1, np.bincount(series, mask))
    series_ids = series[rows]
    return lambda values: np.bincount(series_ids, values[rows], len(counts)) / counts


def _build_sort_keys(
    values: np.ndarray, series_starts: np.ndarray, depth: int
) -> _SortKeys:
    """Build packed sort keys from the dense rank of each value within its feature and series."""
    blocks = np.split(values, series_starts[1:], axis=1)
    ranks = np.hstack(
        [
            [np.unique(feature, return_inverse=True)[1] for feature in block]
            for block in blocks
        ]
    )
    rank_shift = values.shape[1].bit_length()
    node_shift = rank_shift + int(ranks.max()).bit_length()
    key_dtype = np.int32 if node_shift + depth - 1 <= 31 else np.int64
    return _SortKeys(
        (ranks << rank_shift | np.arange(values.shape[1])).astype(key_dtype),
        (1 << rank_shift) - 1,
        node_shift,
    )


def _grow_trees(
    weeks: SeriesBatch,
    keys: _SortKeys,
    residuals: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    settings: BoostingConfig,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow one tree per series on the given rows and features.

    Return the trees' features, thresholds, gains and leaves, indexed by series, and the leaf value for every batch row.
    """
    series = weeks.series
    values = weeks.values.ravel()
    num_series = int(series[-1]) + 1
    series_ids = series[rows]
    sampled_residuals = residuals[rows]
    scale = (
        np.bincount(series_ids, np.abs(sampled_residuals), num_series) / RESIDUAL_SCALE
        + np.finfo(float).tiny
    )
    quantized = np.zeros(len(series), np.int32)
    quantized[rows] = np.rint(sampled_residuals / scale[series_ids]).astype(np.int32)
    split_finder = _SplitFinder(
        keys, features, rows, quantized, np.bincount(series_ids)
    )

    node_ids = series.astype(np.intp)
    all_rows = np.arange(len(series))
    levels = []
    for level in range(settings.depth):
        split_nodes, feature_positions, boundary_rows, gain = split_finder.best_cuts(
            node_ids[rows], level
        )
        num_nodes = num_series << level
        split_features = features[feature_positions]
        lower, upper = values[split_features * len(series) + boundary_rows].astype(
            float
        )

        feature, threshold, gains = (
            np.zeros(num_nodes, np.intp),
            np.full(num_nodes, np.inf),
            np.zeros(num_nodes),
        )
        feature[split_nodes], threshold[split_nodes] = (
            split_features,
            (lower + upper) / 2,
        )
        gains[split_nodes] = gain * scale[split_nodes >> level] ** 2
        levels.append(
            [
                part.reshape(num_series, -1)
                for part in (feature.astype(np.int16), threshold, gains)
            ]
        )
        goes_right = (
            values[(feature * len(series))[node_ids] + all_rows] > threshold[node_ids]
        )
        node_ids += node_ids
        node_ids += goes_right

    leaf_ids = node_ids[rows]
    leaf_sums = np.bincount(
        leaf_ids, sampled_residuals, minlength=num_series << settings.depth
    )
    leaves = (
        settings.rate
        * leaf_sums
        / (np.bincount(leaf_ids, minlength=len(leaf_sums)) + LEAF_L2_PENALTY)
    )
    return [
        *map(np.hstack, zip(*levels, strict=True)),
        leaves.reshape(num_series, -1),
    ], leaves[node_ids]


def _get_series_views(sort_keys: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return views whose last axis spans a single series. Many short sorts are much faster than one long sort."""
    views, start = [], 0
    for size, group in groupby(sizes[sizes > 0].tolist()):
        end = start + sum(group)
        views.append(sort_keys[:, start:end].reshape(len(sort_keys), -1, size))
        start = end
    return views


class _SplitFinder:
    """Finds the splits of one tree per series, level by level. Features are processed in chunks that reuse small buffers.

    Each feature has a vector of sort keys for the sampled rows, padded to whole blocks. Blocked arrays have three
    axes: (offset within block, feature, block).
    """

    def __init__(
        self,
        keys: _SortKeys,
        features: np.ndarray,
        rows: np.ndarray,
        quantized: np.ndarray,
        sizes: np.ndarray,
    ):
        self.keys = keys
        self.units = quantized
        key_dtype = keys.lines.dtype
        padded_length = (len(rows) // _BLOCK_SIZE + 1) * _BLOCK_SIZE
        self.lines = np.zeros((len(features), padded_length), key_dtype)
        for feature_keys, feature in zip(self.lines, features, strict=True):
            keys.lines[feature].take(rows, out=feature_keys[: len(rows)], mode="wrap")

        flat = np.zeros(self.lines.size + 1, key_dtype)
        self.lined_up = flat[:-1].reshape(self.lines.shape)
        self.stretches = _get_series_views(self.lined_up, sizes)
        # Each block overlaps the next by one key, so every key can be compared with its successor.
        blocked = sliding_window_view(flat, _BLOCK_SIZE + 1)[::_BLOCK_SIZE].T.reshape(
            _BLOCK_SIZE + 1, len(features), -1
        )
        self.distances = np.empty(blocked[1:].shape, np.int32)

        chunk_size = min(len(features), max(1, _SEARCHED_AT_ONCE // padded_length))
        buffers = [
            np.empty(blocked[:, :chunk_size].size, dtype)
            for dtype in (key_dtype, key_dtype, np.intp, np.int32)
        ]
        self.turns = []
        for start in range(0, len(features), chunk_size):
            source = blocked[:, start : start + chunk_size]
            key_buffer, *others = (
                buffer[: source.size].reshape(source.shape) for buffer in buffers
            )
            self.turns.append(
                (
                    source,
                    self.distances[:, start : start + chunk_size],
                    key_buffer,
                    *(a[:-1] for a in others),
                )
            )

    def best_cuts(self, node_ids: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        """Return the node, sampled feature position, two boundary rows and gain of each node's best positive-gain split.

        The gain is ``sum**2 / (count + LEAF_L2_PENALTY)`` summed over both children, minus that of the parent. A node
        occupies the same positions in every feature's sort order, so features differ only in the residual sum left of
        a split, and the gain increases with that sum's distance from a proportional share of the node's total.
        """
        num_rows = len(node_ids)
        row_mask = self.keys.row_mask
        sort_keys = self.lined_up
        padded_node_ids = np.zeros_like(sort_keys[0])
        padded_node_ids[:num_rows] = node_ids
        np.bitwise_or(
            self.lines,
            (padded_node_ids & (2**level - 1)) << self.keys.node_shift,
            out=sort_keys,
        )
        for series_view in self.stretches:
            series_view.sort()

        sizes = np.bincount(node_ids)
        (nodes,) = (sizes > 0).nonzero()
        counts = sizes[nodes]
        last_pos = counts.cumsum() - 1
        first_pos = last_pos + 1 - counts
        weights = counts + 2 * LEAF_L2_PENALTY
        totals = np.add.reduceat(
            self.units.take(sort_keys[0, :num_rows] & row_mask),
            first_pos,
            dtype=np.int32,
        )
        running_totals = totals.cumsum(dtype=np.int32)
        totals = totals.astype(float)
        node_idx = np.arange(len(nodes)).repeat(counts)
        w_right = (last_pos + LEAF_L2_PENALTY)[node_idx] - np.arange(
            num_rows, dtype=float
        )
        w_total = weights[node_idx]
        expected_sums = np.zeros(sort_keys.shape[1], np.int32)
        expected_sums[:num_rows] = running_totals[node_idx] - np.rint(
            w_right * (totals / weights)[node_idx]
        ).astype(np.int32)

        penalty = totals**2 * (1 / (counts + LEAF_L2_PENALTY) - 1 / weights)
        gain = (
            self._farthest(expected_sums)[:num_rows] ** 2
            * w_total
            / (w_right * (w_total - w_right))
            - penalty[node_idx]
        )
        gain[last_pos] = 0
        best_gain = np.maximum.reduceat(gain, first_pos)
        should_split, (best_positions,) = (
            best_gain > 0,
            (gain == best_gain[node_idx]).nonzero(),
        )
        split_pos = best_positions[best_positions.searchsorted(first_pos[should_split])]
        feature_pos = self.distances[
            split_pos % _BLOCK_SIZE, :, split_pos // _BLOCK_SIZE
        ].argmax(axis=1)
        return (
            nodes[should_split],
            feature_pos,
            sort_keys[feature_pos, [split_pos, split_pos + 1]] & row_mask,
            gain[split_pos],
        )

    def _farthest(self, expected_sums: np.ndarray) -> np.ndarray:
        """Fill ``distances``, using 0 between tied values, and return the maximum across features at each position."""
        expected_sums = np.ascontiguousarray(expected_sums.reshape(-1, _BLOCK_SIZE).T)[
            :, None
        ]
        row_mask = self.keys.row_mask
        for source, distances, keys, scratch, rows, sums in self.turns:
            keys[:] = source
            rows[:] = np.bitwise_and(keys[:-1], row_mask, out=scratch)
            _cumsum_in_place(self.units.take(rows, out=sums, mode="wrap"))
            # Both cumulative sums may overflow, but their difference is still correct.
            sums -= expected_sums
            # Sign-extend the difference into a mask that is all ones where the next key has a higher rank.
            np.bitwise_or(keys[:-1], row_mask, out=scratch)
            scratch -= keys[1:]
            scratch >>= 8 * scratch.itemsize - 1
            np.bitwise_and(np.abs(sums, out=sums), scratch, out=distances)
        return self.distances.max(axis=1).T.astype(float, order="C").ravel()


def _cumsum_in_place(blocked: np.ndarray) -> None:
    """Compute each feature's cumulative sum in place, first within blocks and then across them."""
    for previous, current in pairwise(blocked):
        current += previous
    blocked += blocked[-1].cumsum(axis=1, dtype=np.int32) - blocked[-1]
