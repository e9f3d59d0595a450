"""Multinomial logistic regression using preconditioned L-BFGS to minimise passes over the data.

Spark ML's solver divides each feature by its standard deviation even when standardisation is
disabled. Rare terms have near-zero variance, so their penalty dominates the optimisation and TF-IDF
input takes hundreds of passes. Preconditioning with the combined curvature of the loss and penalty
reaches the same optimum in a few dozen. More rows weaken the relative regularisation and would
need more passes, so large tables are warm-started from a fit on a subsample, which also provides
the feature correlation used for whitening. Scoring uses either SQL expressions or Arrow batches,
with identical results.
"""

import logging
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.arrays import normalize_by_sum, literal_array, sparse_entries
from tierwise.functions.strings import evaluate_once
from tierwise.models.blocks import Block, compress
from tierwise.models.classifiers import with_prediction
from tierwise.models.examples import (
    BALANCED,
    MIN_ROWS_PER_TASK,
    UNWEIGHTED,
    LevelExamples,
    validate_weighting,
)
from tierwise.models.softmax_loss import softmax_loss
from tierwise.models.whitening import compute_inverse_correlation
from tierwise.runtime import filesystem
from tierwise.runtime.shipping import ship_library

log = logging.getLogger(__name__)

LBFGS_HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4
BACKTRACKING_FACTOR = 0.3

# Above this row count, warm-start from an approximate fit on a 1-in-`THINNING` subsample.
MAX_COLD_START_ROWS = 100_000
THINNING = 6
WARM_START_TOLERANCE = 1e-4
MAX_WARM_START_ITERATIONS = 40


class _ObjectiveEvaluation(NamedTuple):
    """The objective value and gradient at a point, with an optional inverse Hessian estimate."""

    value: float
    gradient: np.ndarray
    scale: Callable[[np.ndarray], np.ndarray] | None


class _WarmStart(NamedTuple):
    """Initial coefficients and an optional inverse feature correlation estimated from a sample."""

    coefficients: np.ndarray
    whitening: np.ndarray | None = None


class Solution(NamedTuple):
    """Solver result: one coefficient row per class (intercept last) and the objective value."""

    coefficients: np.ndarray
    objective: float
    iterations: int
    converged: bool


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("ij,ij->", left, right))


def _centre_across_classes(by_class: np.ndarray) -> np.ndarray:
    """Subtract the mean across classes, which leaves the softmax probabilities unchanged."""
    return by_class - by_class.mean(axis=0)


def _build_preconditioner(
    feature_sums: np.ndarray,
    square_sums: np.ndarray,
    penalty: float,
    whitening: np.ndarray | None,
) -> Callable:
    """Build an inverse Hessian estimate, diagonal in each class's centred, whitened features."""
    total_weights = feature_sums[:, -1:]
    means = feature_sums[:, :-1] / total_weights
    curvature = square_sums[:, :-1] - total_weights * means**2 + penalty

    def precondition(gradient: np.ndarray) -> np.ndarray:
        slopes = (gradient[:, :-1] - gradient[:, -1:] * means) / curvature
        if whitening is not None:
            scale = np.sqrt(curvature)
            slopes = (slopes * scale).astype(whitening.dtype) @ whitening / scale
        intercepts = gradient[:, -1:] / total_weights - (slopes * means).sum(
            axis=1, keepdims=True
        )
        step = np.hstack([slopes, intercepts])
        return step if whitening is None else _centre_across_classes(step)

    return precondition


def _lbfgs_direction(current: _ObjectiveEvaluation, history: deque) -> np.ndarray:
    """Compute the L-BFGS direction (Nocedal 1980) from recent steps and gradient differences."""
    direction, alphas = -current.gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    direction = current.scale(direction)
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / _dot(grad_diff, current.scale(grad_diff))
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / curvature) * step
    return direction


def _minimize(
    evaluate: Callable[[np.ndarray, bool], _ObjectiveEvaluation],
    point: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> Solution:
    """Run L-BFGS until the expected relative decrease of a full step is within `tolerance`.

    Each iteration is one pass over the data. The curvature is expensive to compute and stabilises
    over time, so it is only refreshed at iterations 1, 2, 4, 8 and so on.
    """
    history: deque = deque(maxlen=LBFGS_HISTORY_SIZE)
    current = evaluate(point, True)
    step_size, iterations = 1.0, 0
    while True:
        direction = _lbfgs_direction(current, history)
        expected_decrease = -_dot(current.gradient, direction)
        converged = expected_decrease <= tolerance * current.value
        if converged or iterations == max_iterations:
            return Solution(point, current.value, iterations, converged)

        # The objective is positive, so cap the step to keep the expected decrease within its value.
        step_size = min(step_size, current.value / expected_decrease)
        step = step_size * direction
        iterations += 1
        trial = evaluate(point + step, iterations.bit_count() == 1)
        if (
            trial.value
            <= current.value - SUFFICIENT_DECREASE * step_size * expected_decrease
        ):
            grad_diff = trial.gradient - current.gradient
            if (curvature := _dot(step, grad_diff)) > 0:
                history.append((step, grad_diff, curvature))
            point = point + step
            current = trial._replace(scale=trial.scale or current.scale)
            step_size = 1.0
        else:
            step_size *= BACKTRACKING_FACTOR


def _subsample_by_weight(rows: DataFrame) -> DataFrame:
    """Sample rows so that the expected loss equals the full loss divided by `THINNING`.

    Sampling probability is proportional to weight, so the few heavily weighted rows of a rare
    class are all included.
    """
    key = F.xxhash64("key")
    sample_rate = F.col("weight") / THINNING
    sample_df = rows.filter(key / 2.0**64 + 0.5 < sample_rate)
    return sample_df.withColumns(
        {"key": key, "weight": F.greatest(sample_rate, F.lit(1.0))}
    )


def _softmax(margins: Column) -> Column:
    def exponentiate_shifted(max_margin: Column) -> Column:
        return F.transform(margins, lambda margin: F.exp(margin - max_margin))

    return evaluate_once(
        evaluate_once(F.array_max(margins), exponentiate_shifted), normalize_by_sum
    )


def _batch_margins(by_feature: np.ndarray) -> Column:
    """Compute the margins of `vector` in an Arrow UDF, summing in the same order as SQL scoring."""

    @F.arrow_udf("array<double>")
    def margins(vectors: pa.Array) -> pa.Array:
        offsets, indices, values = compress(vectors)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        sums = np.tile(by_feature[-1], (len(vectors), 1))
        for position, n_active in enumerate(
            len(vectors) - np.cumsum(np.bincount(lengths))
        ):
            entries = starts[:n_active] + position
            sums[:n_active] += (
                by_feature.take(indices[entries], axis=0) * values[entries, None]
            )
        list_offsets = np.arange(len(vectors) + 1, dtype=np.int32) * sums.shape[1]
        return pa.ListArray.from_arrays(
            list_offsets, sums[np.argsort(longest_first)].ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each dependent level.
    return margins.asNondeterministic()("vector")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: one coefficient row per class (intercept last) and the objective value.

    SQL scoring needs no Python worker, which suits small inputs, but Spark interprets every
    multiplication. A `batched` model scores in Arrow batches, which suits large tables.
    """

    coefficients: np.ndarray
    objective: float
    batched: bool = False

    def by_feature(self) -> Column:
        """Return the coefficients as a literal with one array per feature, intercepts last."""
        return literal_array(self.coefficients.T.tolist(), "array<double>")

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the softmax `probability` of each class and the most likely class as `prediction`."""
        if self.batched:
            ship_library(rows.sparkSession)
            # `explode` keeps nested lambdas out of the UDF call, where Spark cannot plan them.
            input_df = rows.withColumn("vector", F.explode(F.array("features")))
            scored_df = input_df.withColumn(
                "margins", _batch_margins(self.coefficients.T.copy())
            )
            return with_prediction(scored_df, _softmax(F.col("margins"))).drop(
                "vector", "margins"
            )

        def add_entry(margins: Column, entry: Column) -> Column:
            slopes = self.by_feature()[entry["index"]]
            return F.zip_with(
                margins, slopes, lambda acc, slope: acc + slope * entry["value"]
            )

        intercepts = literal_array(self.coefficients[:, -1].tolist(), "double")
        probability = F.aggregate(
            sparse_entries("features"), intercepts, add_entry, _softmax
        )
        return with_prediction(rows, probability)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        payload = {
            "coefficients": self.coefficients.tolist(),
            "objective": self.objective,
        }
        filesystem.write_json(spark, f"{folder}/coefficients.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model from a folder."""
        payload = filesystem.read_json(spark, f"{folder}/coefficients.json")
        return cls(np.array(payload["coefficients"]), payload["objective"])


@dataclass(frozen=True)
class Logistic:
    """Estimator that minimises the weighted log loss plus the L2 penalty `||w||^2 / (2 * c)`.

    `weighting` gives equal weight to every class ('balanced') or to every row ('none').
    """

    name: ClassVar[str] = "logistic_regression"
    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-4
    weighting: str = BALANCED

    def __post_init__(self) -> None:
        validate_weighting(self.weighting, BALANCED, UNWEIGHTED)

    def solve(self, examples: LevelExamples) -> Solution:
        """Solve for the optimal coefficients. Intercepts are unpenalised and sum to 0."""
        balanced = self.weighting == BALANCED
        rows = (
            examples.rows
            if balanced
            else examples.rows.withColumn("weight", F.lit(1.0))
        )
        start = self._starting_point(examples, rows, examples.n_rows)
        solution = self._search(examples.blocks(), balanced, start)
        if not solution.converged:
            log.warning(
                "Level %s has not converged in %d iterations",
                examples.level,
                solution.iterations,
            )
        solution.coefficients[:, -1] -= solution.coefficients[:, -1].mean()
        return solution

    def fit(self, examples: LevelExamples) -> LogisticModel:
        """Fit a model to the training examples."""
        solution = self.solve(examples)
        return LogisticModel(solution.coefficients, solution.objective)

    def _starting_point(
        self, examples: LevelExamples, rows: DataFrame, n_rows: int
    ) -> _WarmStart:
        """Return zeros for small inputs, otherwise an approximate fit on a weighted subsample.

        Sampling is recursive, and all larger samples reuse the whitening matrix of the smallest.
        """
        if n_rows <= MAX_COLD_START_ROWS:
            return _WarmStart(
                np.zeros((len(examples.classes), examples.n_features + 1))
            )
        sample_df = _subsample_by_weight(rows)
        n_sampled = n_rows // THINNING
        if n_sampled > MAX_COLD_START_ROWS:
            # Materialise the sample, or each smaller one would rescan the table with fewer tasks.
            sample_df = examples.kept((self.weighting, n_sampled), sample_df)
        start = self._starting_point(examples, sample_df, n_sampled)
        n_tasks = max(1, n_sampled // MIN_ROWS_PER_TASK)
        blocks = examples.blocks_of(
            (self.weighting, n_sampled), sample_df.coalesce(n_tasks)
        )
        # Duplicate rows without an id share a sampling key, so the sample can be empty.
        if not blocks.count():
            return start
        iterations = min(self.max_iterations, MAX_WARM_START_ITERATIONS)
        coarse_solver = replace(
            self, tolerance=WARM_START_TOLERANCE, max_iterations=iterations
        )
        coefficients = _centre_across_classes(
            coarse_solver._search(blocks, True, start).coefficients
        )
        if n_sampled > MAX_COLD_START_ROWS:
            return _WarmStart(coefficients, start.whitening)
        return _WarmStart(
            coefficients,
            compute_inverse_correlation(
                blocks, coefficients, n_sampled / examples.n_rows / self.c
            ),
        )

    def _search(
        self, blocks: RDD[Block], weighted: bool, start: _WarmStart
    ) -> Solution:
        coefficients, whitening = start
        penalties = np.append(np.full(coefficients.shape[1] - 1, 1 / self.c), 0.0)

        def evaluate(point: np.ndarray, with_curvature: bool) -> _ObjectiveEvaluation:
            loss, gradient, *curvature = softmax_loss(
                blocks, point, weighted, with_curvature
            )
            l2_grad = penalties * point
            scale = (
                _build_preconditioner(*curvature, 1 / self.c, whitening)
                if curvature
                else None
            )
            return _ObjectiveEvaluation(
                float(loss) + _dot(l2_grad, point) / 2, gradient + l2_grad, scale
            )

        return _minimize(evaluate, coefficients, self.tolerance, self.max_iterations)
