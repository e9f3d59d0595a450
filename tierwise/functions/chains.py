"""Chained scoring of hierarchical predictions: levels below an incorrect label get no credit."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING

CORRECT = "correct"
BROKEN_HERE = "broken_here"
BROKEN_EARLIER = "broken_earlier"
NOT_APPLICABLE = "not_applicable"


@dataclass(frozen=True)
class Chain:
    """The levels of a label hierarchy, root first, and their true and predicted label columns.

    A level whose true label is null or `missing` is not applicable and does not affect the score.
    """

    levels: Sequence[str] = LEVELS
    missing: str = MISSING
    truth_suffix: str = "_true"
    prediction_suffix: str = "_pred"

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError("A label chain needs at least one level")

    def truth(self, level: str) -> Column:
        """Return the level's true label column."""
        return F.col(level + self.truth_suffix)

    def prediction(self, level: str) -> Column:
        """Return the level's predicted label column."""
        return F.col(level + self.prediction_suffix)

    def applies(self, level: str) -> Column:
        """Return whether the level has a true label."""
        return F.coalesce(self.truth(level) != self.missing, F.lit(False))

    def is_wrong(self, level: str) -> Column:
        """Return whether the level has a true label that differs from the prediction."""
        return self.applies(level) & ~F.equal_null(
            self.truth(level), self.prediction(level)
        )

    def states(self) -> dict[str, Column]:
        """Return each level's state: correct, first error, below an error or not applicable."""
        states = {}
        has_earlier_error = F.lit(False)
        for level in self.levels:
            is_wrong = self.is_wrong(level)
            states[level] = (
                F.when(~self.applies(level), NOT_APPLICABLE)
                .when(has_earlier_error, BROKEN_EARLIER)
                .when(is_wrong, BROKEN_HERE)
                .otherwise(CORRECT)
            )
            has_earlier_error = has_earlier_error | is_wrong
        return states

    @property
    def full_points(self) -> int:
        """The points for a fully correct chain, chosen so that every score scales to an integer."""
        return math.lcm(*range(1, len(self.levels) + 1))

    def points(self) -> Column:
        """Return a row's score as integer points, so sums do not depend on row order."""
        n_correct = n_applicable = F.lit(0)
        all_correct = F.lit(True)
        for level in self.levels:
            is_applicable = self.applies(level)
            all_correct = all_correct & ~self.is_wrong(level)
            n_correct = n_correct + (is_applicable & all_correct).cast("long")
            n_applicable = n_applicable + is_applicable.cast("long")
        return F.zeroifnull(
            F.try_divide(n_correct * self.full_points, n_applicable)
        ).cast("long")

    def score(self) -> Column:
        """Return the fraction of applicable levels before the first error, or 0 if none apply."""
        return self.points() / self.full_points

    def mean_score(self, total_points: Column, n_rows: Column) -> Column:
        """Return the mean score from `total_points` over `n_rows`, or null if there are no rows."""
        return F.try_divide(total_points, n_rows * self.full_points)


# Compares served predictions with human-assigned labels for the same messages.
SERVED_CHAIN = Chain(truth_suffix="", prediction_suffix="_predicted")
