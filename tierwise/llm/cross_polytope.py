"""Cross-polytope LSH (Andoni et al., 2015): rotate a vector and take the nearest signed axis."""

from dataclasses import dataclass

import numpy as np

# Three sign flips, each followed by a Hadamard transform, approximate a random rotation.
ROTATION_STEPS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    dimension = vectors.shape[1]
    for _ in range(dimension.bit_length() - 1):
        even, odd = vectors[:, 0::2], vectors[:, 1::2]
        vectors = np.hstack([even + odd, even - odd])
    return vectors / np.sqrt(dimension)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables of 2**bits buckets each, for vectors padded to `dimension`, a power of two."""

    dimension: int
    bits: int
    tables: int
    seed: int

    def _axis_counts(self) -> list[int]:
        """Return the axis count of each polytope in a hash; the last uses the remaining bits."""
        n_full, remaining_bits = divmod(self.bits, self.dimension.bit_length())
        return [self.dimension] * n_full + (
            [2 ** (remaining_bits - 1)] if remaining_bits else []
        )

    def rotate(self, vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        """Apply one polytope's pseudo-random rotation to the vectors."""
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice([-1.0, 1.0], (ROTATION_STEPS, self.dimension)):
            vectors = hadamard_transform(vectors * signs)
        return vectors

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Return each vector's top buckets, scored by the sum of its projections on their axes."""
        scores = np.zeros((len(unit_vectors), 1))
        buckets = np.full((len(unit_vectors), 1), table)
        for polytope, n_axes in enumerate(self._axis_counts()):
            rotated = self.rotate(unit_vectors, table, polytope)[:, :n_axes]
            projections = np.hstack([rotated, -rotated])
            axes = _top_k_indices(projections, n_probes)
            sums = (
                scores[:, :, None]
                + np.take_along_axis(projections, axes, 1)[:, None, :]
            )
            candidates = buckets[:, :, None] * (2 * n_axes) + axes[:, None, :]
            sums, candidates = sums.reshape(len(unit_vectors), -1), candidates.reshape(
                len(unit_vectors), -1
            )
            top_k = _top_k_indices(sums, n_probes)
            scores, buckets = (
                np.take_along_axis(arr, top_k, 1) for arr in (sums, candidates)
            )
        return buckets

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the buckets to probe per non-zero vector and table: its own, then the next best.

        Bucket ids are unique across tables.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        per_table = [
            self._probe_table(unit_vectors, table, n_probes)
            for table in range(self.tables)
        ]
        return np.stack(per_table, axis=1)
