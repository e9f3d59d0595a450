"""Weighted softmax loss and its derivatives, aggregated by Spark in a single pass."""

import math
from functools import partial

import numpy as np
from pyspark import RDD

from tierwise.models.blocks import Block

# Maximum number of partial results merged by any one task or process.
MAX_FAN_IN = 64

# Keeps the curvature of a class positive even when its probability is 0 or 1 for every row.
MIN_CURVATURE = 1e-5


def _block_sums(
    coefficients: np.ndarray, balanced: bool, with_curvature: bool, block: Block
) -> list:
    features, labels, weights = block
    weights = weights if balanced else np.sign(weights)
    label_indices = np.arange(len(labels)), labels

    margins = features.times(coefficients.T)
    margins -= margins.max(axis=1, keepdims=True)
    probs = np.exp(margins)
    exp_sums = probs.sum(axis=1)
    probs /= exp_sums[:, None]

    residuals = weights[:, None] * probs
    residuals[label_indices] -= weights
    sums = [features.transposed_times(residuals)]
    if with_curvature:
        curvature = weights[:, None] * (probs * (1 - probs) + MIN_CURVATURE)
        sums += [
            features.transposed_times(curvature),
            features.squared().transposed_times(curvature),
        ]
    loss = np.sum(weights * (np.log(exp_sums) - margins[label_indices]))
    return [loss, *(np.ascontiguousarray(per_feature.T) for per_feature in sums)]


def _add_sums(left: list, right: list) -> list:
    return [a + b for a, b in zip(left, right)]


def softmax_loss(
    blocks: RDD[Block], coefficients: np.ndarray, balanced: bool, with_curvature: bool
) -> list:
    """Compute the loss and its gradient, given one coefficient row per class (intercept last).

    Unless `balanced` is set, every nonzero row weight is treated as 1. `with_curvature` appends two
    matrices: the sums of the features and of their squares, with each row weighted by the loss's
    second derivative for that class.
    """
    depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), MAX_FAN_IN))
    partial_sums = blocks.map(
        partial(_block_sums, coefficients, balanced, with_curvature)
    )
    return partial_sums.treeReduce(_add_sums, depth)
