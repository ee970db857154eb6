"""Entry points for pooled or per-series training and hyperparameter search."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.models.model import TreeModel, require_features
from feverline.models.per_series import fit_per_series
from feverline.models.pooled import TrialResult, fit_pooled, make_trial_evaluator
from feverline.models.settings import BoostingConfig
from feverline.reporting import log

# A single fit mostly waits on many short jobs, so running several concurrently improves cluster utilization.
MAX_CONCURRENT_FITS = 12

# The error has plateaued once the last quarter of the trees reduces it by less than this fraction.
PLATEAU_THRESHOLD = 0.01

_TRIAL_SCHEMA = """
    tree_depth int, sample_percent int, valid_year int, train_rows bigint, valid_rows bigint, mae double,
    is_best boolean
"""


def fit(
    df: DataFrame,
    keys: Keys,
    features: Sequence[str],
    settings: BoostingConfig,
    validates: Column | None = None,
) -> TreeModel:
    """Train a model of ``cases`` on ``features``. Rows where ``validates`` is true are held out for early stopping."""
    require_features(features, df.columns)
    fit_model = fit_pooled if settings.pooled else fit_per_series
    return fit_model(df, keys, features, settings, validates)


def search_settings(
    df: DataFrame,
    keys: Keys,
    features: Sequence[str],
    settings: BoostingConfig,
    depths: Sequence[int],
    sample_percents: Sequence[int],
    years: Sequence[int],
) -> DataFrame:
    """Grid search a pooled model's depth and sampling rate, validating on each year after training on earlier weeks.

    ``is_best`` marks the candidate with the lowest mean error across years; ties go to the simpler one. Years
    without training or validation rows are skipped. Logs a warning for any candidate whose error has not plateaued,
    since more trees might change its rank.
    """
    spark = df.sparkSession
    week_year = F.year("week_end")
    counts = df.agg(
        *[F.array(F.count_if(week_year < y), F.count_if(week_year == y)) for y in years]
    ).first()
    fold_sizes = {
        year: size for year, size in zip(years, counts, strict=True) if all(size)
    }
    folds = {
        y: make_trial_evaluator(
            df.filter(week_year < y), df.filter(week_year == y), keys, features
        )
        for y in fold_sizes
    }

    @inheritable_thread_target(spark)
    def run_trial(trial: tuple[int, int, int]) -> TrialResult:
        depth, sample_percent, year = trial
        return folds[year](
            replace(settings, depth=depth, sample_share=sample_percent / 100)
        )

    candidates = sorted(set(product(depths, sample_percents)))
    trials = [(*candidate, year) for candidate in candidates for year in folds]
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        trial_results = dict(zip(trials, pool.map(run_trial, trials), strict=True))
    mae_by_trial = {trial: result.mae for trial, result in trial_results.items()}
    for candidate in candidates:
        error, late_gain = (
            sum(trial_results[*candidate, year][field_idx] for year in folds)
            for field_idx in (0, 1)
        )
        if late_gain > PLATEAU_THRESHOLD * error:
            log.warning(
                "depth %d on %d%% is still improving after %d trees",
                *candidate,
                settings.trees,
            )
    best_candidate = min(
        candidates,
        key=lambda candidate: sum(mae_by_trial[*candidate, year] for year in folds),
    )
    result_rows = [
        (
            depth,
            sample_percent,
            year,
            *fold_sizes[year],
            error,
            (depth, sample_percent) == best_candidate,
        )
        for (depth, sample_percent, year), error in mae_by_trial.items()
    ]
    return spark.createDataFrame(result_rows, _TRIAL_SCHEMA)
