from dataclasses import replace

import numpy as np
import pytest

from feverline.models.settings import BoostingConfig
from feverline.models.trees import LEAF_L2_PENALTY, SeriesBatch, boost

SETTINGS = BoostingConfig(trees=12, depth=3, rate=0.3)


def make_series(seed, rows=60, validation_rows=0, scale=1.0):
    rng = np.random.default_rng(seed)
    feature_values = np.vstack(
        [rng.normal(size=(3, rows)), rng.integers(0, 4, (2, rows)), np.ones((1, rows))]
    )
    cases = scale * (
        np.exp(feature_values[0]) + 2 * feature_values[3] + rng.random(rows)
    )
    return SeriesBatch(
        np.zeros(rows, int),
        feature_values,
        cases,
        np.arange(rows) >= rows - validation_rows,
    )


def concat_series(*batches):
    series_ids = np.concatenate(
        [batch.series + offset for offset, batch in enumerate(batches)]
    )
    return SeriesBatch(
        series_ids,
        *(np.hstack(columns) for columns in list(zip(*batches, strict=True))[1:]),
    )


def score(residuals):
    return residuals.sum() ** 2 / (len(residuals) + LEAF_L2_PENALTY)


def brute_force_best_split_gain(feature_values, residuals):
    split_masks = [
        feature <= threshold
        for feature in feature_values
        for threshold in np.unique(feature)[:-1]
    ]
    return max(
        [0.0]
        + [
            score(residuals[left_mask])
            + score(residuals[~left_mask])
            - score(residuals)
            for left_mask in split_masks
        ]
    )


@pytest.mark.parametrize("seed", range(4))
def test_splits_maximise_gain_and_leaves_equal_regularised_mean_residual(seed):
    batch = make_series(seed)
    (model,) = boost(batch, SETTINGS)
    residuals = batch.cases - batch.cases.mean()
    num_internal_nodes = 2**SETTINGS.depth - 1
    for tree in range(SETTINGS.trees):
        node_masks = {0: np.ones(len(residuals), bool)}
        for node in range(num_internal_nodes):
            mask = node_masks[node]
            right_mask = (
                batch.values[model.features[tree, node]] > model.thresholds[tree, node]
            )
            node_masks[2 * node + 1], node_masks[2 * node + 2] = (
                mask & ~right_mask,
                mask & right_mask,
            )
            gain = (
                score(residuals[mask & ~right_mask])
                + score(residuals[mask & right_mask])
                - score(residuals[mask])
            )
            best_gain = brute_force_best_split_gain(
                batch.values[:, mask], residuals[mask]
            )
            assert (gain, model.gains[tree, node]) == pytest.approx(
                (best_gain, best_gain), rel=1e-4, abs=1e-4
            )
        for leaf, value in enumerate(model.leaves[tree]):
            mask = node_masks[num_internal_nodes + leaf]
            assert value == pytest.approx(
                SETTINGS.rate * residuals[mask].sum() / (mask.sum() + LEAF_L2_PENALTY)
            )
            residuals[mask] -= value
        assert model.fit_rmse[tree] == pytest.approx(np.sqrt(np.mean(residuals**2)))


@pytest.mark.parametrize(
    "settings",
    [replace(SETTINGS, sample_share=0.8), replace(SETTINGS, trees=60, patience=4)],
)
def test_model_is_bitwise_identical_regardless_of_other_series_in_batch(settings):
    series = make_series(1, validation_rows=10)
    scaled_series = make_series(2, scale=1e12)
    long_series = make_series(3, 30_000, 100)
    single_row_series = make_series(4, rows=1)
    (standalone_model,) = boost(series, settings)
    for batched_model in (
        boost(concat_series(scaled_series, series, single_row_series), settings)[1],
        boost(concat_series(long_series, scaled_series, series), settings)[2],
    ):
        assert all(
            np.array_equal(expected, actual)
            for expected, actual in zip(standalone_model, batched_model, strict=True)
        )


def test_early_stopping_respects_patience_and_truncates_to_best_round():
    (model,) = boost(
        make_series(5, validation_rows=15), replace(SETTINGS, trees=500, patience=7)
    )
    best_round = int(np.argmin(model.valid_rmse)) + 1
    assert (
        len(model.leaves) == best_round
        and len(model.valid_rmse) == best_round + 7 < 500
    )


def test_validation_rows_do_not_leak_into_training():
    batch = make_series(6, validation_rows=15)
    perturbed_batch = batch._replace(
        cases=batch.cases + 100 * batch.validates,
        values=batch.values + 0.3 * batch.validates,
    )
    (model,), (perturbed_model,) = boost(batch, SETTINGS), boost(
        perturbed_batch, SETTINGS
    )
    assert np.array_equal(
        model.thresholds, perturbed_model.thresholds
    ) and np.array_equal(model.leaves, perturbed_model.leaves)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("rows", [1, 2, 30])
def test_constant_series_yields_constant_model_even_with_empty_subsample(rows):
    (model,) = boost(
        make_series(7, rows)._replace(cases=np.full(rows, 3.0)),
        replace(SETTINGS, sample_share=0.3),
    )
    assert (
        model.base == 3 and not model.leaves.any() and np.isinf(model.thresholds).all()
    )


@pytest.mark.parametrize(
    "change",
    [{"trees": 0}, {"depth": 11}, {"rate": 0}, {"sample_share": 2}, {"patience": 0}],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(SETTINGS, **change)
