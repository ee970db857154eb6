"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostingConfig:
    """Settings for squared-error boosting with up to ``trees`` trees of ``depth`` levels and learning rate ``rate``.

    Each tree is trained on a ``sample_share`` fraction of the rows and features. If ``patience`` is set, training
    stops after that many rounds without a lower validation error and keeps the trees up to the best round.
    ``pooled`` trains a single model for all series instead of one per series.
    """

    trees: int
    depth: int
    rate: float
    sample_share: float = 1.0
    patience: int | None = None
    seed: int = 42
    pooled: bool = False

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 10:
            raise ValueError(f"expected at least one tree with 1 to 10 levels: {self}")
        if not (0 < self.rate <= 1 and 0 < self.sample_share <= 1):
            raise ValueError(
                f"rate and sample share must be above 0 and at most 1: {self}"
            )
        if self.patience is not None and self.patience < 1:
            raise ValueError(f"patience must be at least one tree: {self}")


HISTORY_BOOSTING = BoostingConfig(trees=1000, depth=5, rate=0.01, patience=50)
POOLED_HISTORY_BOOSTING = replace(HISTORY_BOOSTING, pooled=True)
CLIMATE_BOOSTING = BoostingConfig(trees=1000, depth=6, rate=0.01, sample_share=0.8)

# For models used only for comparison or one-week-ahead scoring, with no validation set for early stopping.
QUICK_BOOSTING = BoostingConfig(trees=100, depth=4, rate=0.05, sample_share=0.8)

# Pooled models need a distributed pass for every level of every tree, so use fewer trees and a higher learning rate.
POOLED_BOOSTING = BoostingConfig(trees=30, depth=5, rate=0.2, pooled=True)

# For hyperparameter search, with enough trees for the validation error to plateau.
SEARCH_BOOSTING = BoostingConfig(trees=40, depth=5, rate=0.2, pooled=True)
