"""Quality rules learned as a decision list, by sequential covering with reduced-error pruning (Cohen, 1995).

Every step is a Spark aggregation over all labelled rows, and the result is a single ``CASE`` expression.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import log
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.llm.storage import Scratch, stage
from feverline.llm.text_statistics import FEATURES, text_statistics

# Thresholds lie between log-scale bins, so histogram size does not depend on the row count.
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. Documents that match no rule are kept."""

    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Return the text of the first matching rule, or null if no rule matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule), " and ".join(map(str, rule))
            )
        return case_expr


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return ``text_statistics`` for every row, plus ``base_failed``, ``rejected_by`` and ``kept`` columns.

    Texts that are too short (including null and empty ones) or too repetitive fail the base check. The rest are
    classified by a decision list learned from ``labels`` (``doc_id``, ``quality`` 0 or 1). Null labels and ids are
    excluded from training, an id with both labels counts as bad, and no rules are learned without bad examples.
    Duplicate rows are each classified, other columns are ignored, and empty input returns no rows.
    """
    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = stage(text_statistics(docs), "text-statistics").withColumn(
        "base_failed", too_short | too_repetitive
    )

    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
    )
    rules = learn_decision_list(
        stats_df.filter(~F.col("base_failed")).join(doc_labels, "doc_id"),
        FEATURES,
        "bad",
    )
    classified_df = stats_df.withColumn("rejected_by", rules.rejected_by())
    return classified_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules over non-negative ``features`` that cover the bad rows, where ``label_col`` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. Training stops at the first rule
    that pruning rejects. Identical rows fall in the same split, and ties go to the first feature.
    """
    in_grow_set = F.pmod(F.xxhash64(*features), F.lit(3)) > 0
    rules = []
    with Scratch(examples.sparkSession, "rules") as scratch:
        training_df = examples.select(
            *features, F.col(label_col).alias("_bad"), in_grow_set.alias("_grows")
        )
        uncovered_df = scratch.stage(
            training_df.filter(F.col("_bad").isNotNull()), "examples"
        )
        while len(rules) < max_rules:
            unpruned_rule = _grow_rule(
                uncovered_df.filter("_grows"), features, max_conditions
            )
            if not (rule := unpruned_rule and _prune_rule(uncovered_df, unpruned_rule)):
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Rule) -> Column:
    return F.coalesce(
        reduce(and_, (condition.column() for condition in rule), F.lit(True)),
        F.lit(False),
    )


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    """Greedily add the condition with the highest FOIL gain until the rule covers only bad rows."""
    rule, precision = (), 0.0
    while len(rule) < max_conditions and precision < 1:
        candidates = list(
            _iter_candidate_conditions(df.filter(_matches_rule(rule)), features)
        )
        if not candidates:
            break
        _, precision, condition = max(candidates, key=lambda candidate: candidate[0])
        rule += (condition,)
    return rule


def _iter_candidate_conditions(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[tuple[float, float], float, Condition]]:
    """Yield ``((gain, gap width), precision, condition)`` for each condition that increases the fraction of bad rows."""
    values = df.select(
        "_bad",
        F.posexplode(F.array(*(F.col(name).cast("double") for name in features))),
    )
    bins = (
        values.dropna()
        .groupBy("pos", F.floor(F.log2("col") * _BINS_PER_DOUBLING))
        .agg(F.min("col"), F.max("col"), F.count_if("_bad"), F.count("*"))
    )
    histograms = defaultdict(list)
    for feature_idx, _, *bin_stats in bins.collect():
        histograms[feature_idx].append(bin_stats)

    for feature_idx, histogram in sorted(histograms.items()):
        total_bad, total_rows = (
            sum(bin_stats[stat_idx] for bin_stats in histogram) for stat_idx in (2, 3)
        )
        bad_below = rows_below = 0
        for (_, bin_max, bin_bad, bin_rows), (next_bin_min, *_) in pairwise(
            sorted(histogram)
        ):
            bad_below = bad_below + bin_bad
            rows_below = rows_below + bin_rows
            sides = (False, bad_below, rows_below), (
                True,
                total_bad - bad_below,
                total_rows - rows_below,
            )
            for above, n_bad, n_covered in sides:
                if n_bad * total_rows > total_bad * n_covered:
                    score = (
                        n_bad * log(n_bad * total_rows / (total_bad * n_covered)),
                        1 - bin_max / next_bin_min,
                    )
                    yield score, n_bad / n_covered, Condition(
                        features[feature_idx], above, (bin_max + next_bin_min) / 2
                    )


def _prune_rule(df: DataFrame, rule: Rule) -> Rule:
    """Return the rule prefix that scores best on the pruning set, or an empty rule if that prefix is rejected.

    The prefix must not increase errors on the pruning set, and must remove more errors overall than it has conditions.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_gain = F.when(F.col("_bad"), 1).otherwise(-1)
    in_prune_set = ~F.col("_grows")

    def score_prefix(prefix: Rule) -> Column:
        prune_set_gain = F.sum(
            F.when(_matches_rule(prefix) & in_prune_set, row_gain).otherwise(0)
        )
        score = prune_set_gain / (F.count_if(_matches_rule(prefix) & in_prune_set) + 2)
        return F.struct(
            score.alias("worth"),
            F.sum(F.when(_matches_rule(prefix), row_gain)).alias("profit"),
        )

    best_prefix, metrics = max(
        zip(prefixes, df.agg(*map(score_prefix, prefixes)).first()),
        key=lambda pair: pair[1].worth,
    )
    return (
        best_prefix if metrics.worth >= 0 and metrics.profit > len(best_prefix) else ()
    )
