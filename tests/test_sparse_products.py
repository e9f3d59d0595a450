"""Test tiled sparse matrix multiplication against dense NumPy results."""

import numpy as np
import pytest

from tierwise.models import sparse_products
from tierwise.models.sparse_products import SparseMatrix


@pytest.mark.parametrize("tile_cells", [1, 50, sparse_products.TILE_CELLS])
@pytest.mark.parametrize("density", [0, 0.05, 1])
def test_sparse_products_match_dense_products(monkeypatch, tile_cells, density):
    monkeypatch.setattr(sparse_products, "TILE_CELLS", tile_cells)
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 270)) * (rng.random((300, 270)) < density)
    dense[[0, 7, -1]], dense[:, [0, 9, -1]] = 0, 0
    offsets = np.append(0, np.cumsum(np.count_nonzero(dense, axis=1)))
    sparse = SparseMatrix.of(offsets, np.nonzero(dense)[1], dense[dense != 0], 270)
    right = rng.normal(size=(270, 5))
    left = rng.normal(size=(300, 5))
    np.testing.assert_allclose(sparse.times(right), dense @ right, atol=1e-12)
    np.testing.assert_allclose(
        sparse.transposed_times(left), dense.T @ left, atol=1e-12
    )
    squared_product = sparse.squared().transposed_times(left)
    np.testing.assert_allclose(squared_product, dense.T**2 @ left, atol=1e-12)
