"""Years and cutoff dates shared by all jobs in a forecasting season."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Season:
    """A forecast year and the history years that precede it.

    Cutoffs are compared with the week-ending Sunday, never with the notification date, so
    the last days of December can belong to the next year.
    """

    year: int = 2024
    first_year: int = 2019

    def __post_init__(self) -> None:
        if self.first_year >= self.year:
            raise ValueError(
                f"history must start before {self.year}, not in {self.first_year}"
            )

    @property
    def history_years(self) -> tuple[int, ...]:
        """Extract years available for model training."""
        return tuple(range(self.first_year, self.year))

    @property
    def history_start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def gap_start(self) -> date:
        """First day of the year that the gap backtest withholds."""
        return date(self.year - 2, 1, 1)

    @property
    def holdout_start(self) -> date:
        """First day of the last history year, on which backtests are evaluated."""
        return date(self.year - 1, 1, 1)

    @property
    def start(self) -> date:
        return date(self.year, 1, 1)

    @property
    def end(self) -> date:
        return date(self.year, 12, 31)


DEFAULT_SEASON = Season()
