"""Train a model once and reuse it to score new weeks in later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.columns import REGION_KEYS, Keys
from feverline.models.model import TreeModel
from feverline.models.settings import QUICK_BOOSTING, BoostingConfig
from feverline.models.training import fit
from feverline.operators.delays import (
    correct_for_reporting_delay,
    counts_by_age,
    build_point_in_time_series,
)
from feverline.operators.evaluation import compare_predictions, errors
from feverline.operators.features import (
    HISTORY_FEATURES,
    HISTORY_LAG_CONFIG,
    build_history_feature_table,
)
from feverline.operators.series import before, count_rows, filter_weeks_since
from feverline.plans.inputs import InputTables
from feverline.reporting import JobResult, finish_job
from feverline.season import DEFAULT_SEASON, Season
from feverline.sources.parquet import Source, read_table
from feverline.sources.workspace import new_scratch_path, stage


def store_history_model(
    spark: SparkSession,
    features: Source,
    target: str,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
    settings: BoostingConfig = QUICK_BOOSTING,
) -> JobResult:
    """Train a model on the weeks before the forecast year, save it, and report its feature importances."""
    train_df = before(read_table(spark, features), season.start)
    model = fit(train_df, keys, HISTORY_FEATURES, settings).save(target)
    return finish_job(
        "model training",
        model.importance(len(model.features)),
        model,
        weeks=count_rows(train_df),
    )


def score_weeks(
    spark: SparkSession,
    model: str,
    features: Source,
    keys: Keys = REGION_KEYS,
    season: Season = DEFAULT_SEASON,
) -> JobResult:
    """Load a model and make one-week-ahead predictions from the forecast year onward. Requires no training data."""
    loaded_model = TreeModel.load(spark, model)
    scored_df = loaded_model.predict(
        filter_weeks_since(read_table(spark, features), season.start), keys
    ).select(
        *keys,
        "week_end",
        "cases",
        "prediction",
        (F.col("cases") - F.col("prediction")).alias("residual")
    )
    return finish_job("scoring", scored_df, loaded_model, errors=errors(scored_df, []))


def score_current_weeks(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Train and save a history model, then return actual and predicted cases per region and forecast week."""
    features = stage(
        build_history_feature_table(InputTables(spark, data_dir).series(), REGION_KEYS),
        "history-features",
    )
    model_path = new_scratch_path(spark, "history-model")
    store_history_model(spark, features, model_path, season=season)
    return score_weeks(spark, model_path, features, season=season).table


def late_entry_backtest(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Measure the accuracy lost to reporting delays by comparing predictions from final and point-in-time counts.

    Uses the same model as ``score_current_weeks``, trained on final counts. The ``known_`` columns are the lags and
    means of the cases reported as of the Sunday before each forecast week.
    """
    weeks, model, scored_df = _score_final_counts(spark, data_dir, season)
    known_cols = [
        F.col(name).alias(name.replace("cases", "known"))
        for name in HISTORY_LAG_CONFIG.names
    ]
    scored_df = _score_point_in_time(
        model, scored_df, weeks, "known_prediction"
    ).select(
        *REGION_KEYS,
        "week_end",
        "cases",
        *known_cols,
        "final_prediction",
        "known_prediction"
    )
    comparison_df, overall_errors = compare_predictions(
        scored_df, REGION_KEYS, ("final", "known")
    )
    return finish_job(
        "late entry backtest", comparison_df, model, errors=overall_errors
    ).table


def nowcast_corrected_backtest(
    spark: SparkSession, data_dir: str, season: Season = DEFAULT_SEASON
) -> DataFrame:
    """Measure the accuracy recovered by scaling point-in-time counts for each region's typical reporting delays.

    Adds ``corrected_prediction`` to the two predictions of ``late_entry_backtest``. Delays are estimated from weeks
    that ended at least half a year before the forecast year.
    """
    weeks, model, scored_df = _score_final_counts(spark, data_dir, season)
    corrected_weeks = correct_for_reporting_delay(
        weeks, REGION_KEYS, HISTORY_LAG_CONFIG, season.start
    )
    scored_df = _score_point_in_time(model, scored_df, weeks, "known_prediction")
    scored_df = _score_point_in_time(
        model, scored_df, corrected_weeks, "corrected_prediction"
    ).select(
        *REGION_KEYS,
        "week_end",
        "cases",
        "final_prediction",
        "known_prediction",
        "corrected_prediction"
    )
    comparison_df, overall_errors = compare_predictions(
        scored_df, REGION_KEYS, ("final", "known", "corrected")
    )
    return finish_job(
        "corrected backtest", comparison_df, model, errors=overall_errors
    ).table


def _score_final_counts(
    spark: SparkSession, data_dir: str, season: Season
) -> tuple[DataFrame, TreeModel, DataFrame]:
    """Return ``counts_by_age``, a model trained on final counts, and the forecast weeks with ``final_prediction``."""
    weeks = stage(
        counts_by_age(
            InputTables(spark, data_dir).monitored(), REGION_KEYS, HISTORY_LAG_CONFIG
        ),
        "known-weeks",
    )
    features_df = build_history_feature_table(weeks, REGION_KEYS)
    model = fit(
        before(features_df, season.start), REGION_KEYS, HISTORY_FEATURES, QUICK_BOOSTING
    )
    return (
        weeks,
        model,
        model.predict(
            filter_weeks_since(features_df, season.start),
            REGION_KEYS,
            "final_prediction",
        ),
    )


def _score_point_in_time(
    model: TreeModel, scored_df: DataFrame, weeks: DataFrame, prediction_col: str
) -> DataFrame:
    """Rescore ``scored_df`` using case features built from the point-in-time counts in ``weeks``."""
    point_in_time_df = build_point_in_time_series(
        weeks, REGION_KEYS, HISTORY_LAG_CONFIG
    )
    features_df = scored_df.drop("cases", *HISTORY_LAG_CONFIG.names).join(
        point_in_time_df, [*REGION_KEYS, "week_end"]
    )
    return model.predict(features_df, REGION_KEYS, prediction_col)
