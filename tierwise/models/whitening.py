"""Feature whitening, which lets the logistic regression solver take longer steps.

The unigrams and bigrams of a phrase are collinear, so only the L2 penalty distinguishes them. The
more the data outweighs the penalty, the more passes a solver needs if it ignores this correlation.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import RDD

from tierwise.models.blocks import Block
from tierwise.models.softmax_loss import MIN_CURVATURE, softmax_loss

# The matrix grows quadratically with the feature count, so whitening is skipped above this limit.
MAX_WHITENED_FEATURES = 4096
# One matrix estimated from a sample serves all classes, so its smallest eigenvalues are unreliable.
DAMPING = 0.4
DENSE_ROWS = 2048


def _compute_scatter(
    coefficients: np.ndarray, means: np.ndarray, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute the scatter matrix of centred features, weighting each row by its loss curvature."""
    scatter = np.zeros((len(means), len(means)), np.float32)
    for features, _, weights in blocks:
        margins = features.times(coefficients.T)
        probs = np.exp(margins - margins.max(axis=1, keepdims=True))
        probs /= probs.sum(axis=1, keepdims=True)
        curvature = weights * (probs * (1 - probs) + MIN_CURVATURE).mean(axis=1)
        for rows, dense in features.dense_rows(DENSE_ROWS):
            dense -= means.astype(np.float32)
            dense *= np.sqrt(curvature[rows, None]).astype(np.float32)
            scatter += dense.T @ dense
    yield 0, scatter[:-1, :-1]


def _invert_hessian(penalty: float, scatters: Iterable[np.ndarray]) -> np.ndarray:
    hessian = sum(scatter.astype(np.float64) for scatter in scatters)
    scale = np.sqrt(hessian.diagonal() + penalty)
    hessian /= np.outer(scale, scale)
    np.fill_diagonal(hessian, 1 + DAMPING)
    return np.linalg.inv(hessian).astype(np.float32)


def compute_inverse_correlation(
    blocks: RDD[Block], coefficients: np.ndarray, penalty: float
) -> np.ndarray | None:
    """Invert the class-averaged Hessian after scaling it to a unit diagonal and damping it.

    `blocks` is a sample of bounded size. The result affects convergence speed but not the optimum.
    """
    if coefficients.shape[1] > MAX_WHITENED_FEATURES:
        return None
    sums = softmax_loss(blocks, coefficients, True, True)[2].sum(axis=0)
    scatters = blocks.mapPartitions(
        partial(_compute_scatter, coefficients, sums / sums[-1])
    )
    inverse_rdd = scatters.groupByKey(1).values().map(partial(_invert_hessian, penalty))
    (inverse,) = inverse_rdd.collect()
    inverse_rdd.cleanShuffleDependencies()
    return inverse
