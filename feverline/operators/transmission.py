"""Early outbreak indicators for gap-free weekly series, computed from case counts alone."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.columns import Keys
from feverline.operators.series import ordered_series_window

# Weights by generation interval in weeks. Human and mosquito incubation periods total two to three weeks.
GENERATION_INTERVAL_WEIGHTS = {1: 1, 2: 4, 3: 4, 4: 1}

# The gamma prior of the reproduction number, with mean and standard deviation 5 (Cori et al., 2013).
_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 0.2
# The standard normal quantile that bounds a 95% interval.
_Z_SCORE_95 = 1.96


def detect_case_spikes(
    series: DataFrame,
    keys: Keys,
    baseline_weeks: int,
    guard_weeks: int,
    deviations: int,
) -> DataFrame:
    """Find weeks more than ``deviations`` standard deviations above a rolling baseline (Hutwagner et al., 2003).

    The baseline excludes the preceding ``guard_weeks``, so a gradual onset does not inflate it. Its variance is
    floored at its mean, as for Poisson counts, and at 1, so a single case after zero-case weeks raises no alert.
    """
    if baseline_weeks < 2 or guard_weeks < 0 or deviations < 1:
        raise ValueError(
            "expected at least two baseline weeks, no negative guard, and at least one deviation"
        )
    baseline_window = ordered_series_window(keys).rowsBetween(
        -guard_weeks - baseline_weeks, -guard_weeks - 1
    )
    cases = F.col("cases")
    total = F.col("total")
    n = baseline_weeks
    baseline_aggs = {
        "weeks": F.count("*"),
        "total": F.sum(cases),
        "squares": F.sum(cases * cases),
    }
    # Scale the excess by n and the variance by n (n - 1) to get integers, so rounding cannot affect ties.
    scaled_excess = (n * cases - total).cast("decimal(15)")
    scaled_variance = F.greatest(
        n * F.col("squares") - total * total, (n - 1) * total, F.lit(n * (n - 1))
    ).cast("decimal(19)")
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess * (n - 1) > scaled_variance * (n * deviations**2)
    )
    stddev = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return (
        series.withColumns(
            {name: agg.over(baseline_window) for name, agg in baseline_aggs.items()}
        )
        .filter((F.col("weeks") == n) & is_spike)
        .select(
            *keys,
            "week_end",
            "cases",
            (total / n).alias("baseline"),
            (total / n + deviations * stddev).alias("threshold"),
        )
    )


def reproduction(
    series: DataFrame,
    keys: Keys,
    interval_weights: Mapping[int, float] = GENERATION_INTERVAL_WEIGHTS,
) -> DataFrame:
    """Estimate the weekly reproduction number: posterior mean and 95% credible interval (``lower``, ``upper``).

    ``pressure`` is the mean of earlier weeks' cases, weighted by ``interval_weights``. Weeks with zero pressure
    have no estimate and are omitted, as are the first weeks of a series.
    """
    if min(interval_weights, default=0) < 1 or min(interval_weights.values()) <= 0:
        raise ValueError(
            "expected positive weights for generation times of at least one week"
        )
    weighted_sum = sum(
        weight * F.lag("cases", lag).over(ordered_series_window(keys))
        for lag, weight in interval_weights.items()
    )
    shape = _PRIOR_SHAPE + F.col("cases")
    mean = shape / (_PRIOR_RATE + F.col("pressure"))

    def quantile(z: float) -> Column:
        """Approximate a posterior quantile using the Wilson-Hilferty cube-root transformation."""
        return mean * F.pow(1 - 1 / (9 * shape) + z / (3 * F.sqrt(shape)), 3)

    return (
        series.select(
            *keys,
            "week_end",
            "cases",
            (weighted_sum / sum(interval_weights.values())).alias("pressure"),
        )
        .filter(F.col("pressure") > 0)
        .withColumns(
            {
                "reproduction": mean,
                "lower": quantile(-_Z_SCORE_95),
                "upper": quantile(_Z_SCORE_95),
            }
        )
    )
