"""Tiled multiplication of a sparse matrix, or its transpose, by a dense matrix.

Lines (rows or columns) of similar length are padded into small rectangular tiles. Each tile then
needs one gather of whole dense rows and one batched multiplication, both within the CPU cache.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

TILE_CELLS = 4096


def downcast_unsigned(array: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them all."""
    return array.astype(np.min_scalar_type(array.max(initial=0)))


class Tiling(NamedTuple):
    """Line indices sorted by descending length, and the (height, width) of each tile."""

    lines: np.ndarray
    shapes: list[tuple[int, int]]

    @classmethod
    def of(cls, lengths: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return a tiling for these line lengths and each cell's entry index (-1 for padding)."""
        lines = np.argsort(-lengths, kind="stable")
        starts = np.cumsum(lengths) - lengths
        shapes, cells = [], [np.zeros(0, np.int64)]
        remaining = lines[: np.count_nonzero(lengths)]
        while len(remaining):
            positions = np.arange(lengths[remaining[0]])
            tile, remaining = np.split(
                remaining, [max(1, TILE_CELLS // len(positions))]
            )
            shapes.append((len(tile), len(positions)))
            is_filled = positions < lengths[tile, None]
            cells.append(
                np.where(is_filled, starts[tile, None] + positions, -1).ravel()
            )
        return cls(downcast_unsigned(lines), shapes), np.concatenate(cells)

    def multiply(
        self, indices: np.ndarray, values: np.ndarray, dense: np.ndarray
    ) -> np.ndarray:
        """For each line, sum the dense rows at its `indices`, weighted by its `values`."""
        dense = np.ascontiguousarray(dense)
        sums = np.zeros((len(self.lines), 1, dense.shape[1]))
        line = 0
        cell = 0
        buffer = np.empty((max(map(math.prod, self.shapes), default=0), dense.shape[1]))
        for height, width in self.shapes:
            cells = slice(cell, cell + height * width)
            gathered = buffer[: height * width].reshape(height, width, -1)
            dense.take(indices[cells].reshape(height, width), 0, gathered, "clip")
            np.matmul(
                values[cells].reshape(height, 1, width),
                gathered,
                sums[line : line + height],
            )
            line, cell = line + height, cells.stop
        product = np.empty((len(self.lines), dense.shape[1]))
        product[self.lines] = sums[:, 0]
        return product


class SparseMatrix(NamedTuple):
    """A sparse matrix stored in row tiles. Column tiles hold only pointers, to save memory."""

    by_row: Tiling
    columns: np.ndarray
    values: np.ndarray
    by_column: Tiling
    pointers: np.ndarray

    @classmethod
    def of(
        cls, offsets: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ) -> Self:
        """Build a matrix from compressed sparse row (CSR) arrays."""
        columns = downcast_unsigned(columns)
        by_row, row_entries = Tiling.of(np.diff(offsets))
        by_column, column_entries = Tiling.of(np.bincount(columns, minlength=width))
        row_entries = np.append(row_entries, -1)
        entry_to_cell = np.empty(len(values) + 1, np.int64)
        entry_to_cell[row_entries] = np.arange(len(row_entries))
        pointers = entry_to_cell[
            np.append(np.argsort(columns, kind="stable"), -1)[column_entries]
        ]
        padded = (
            downcast_unsigned(np.append(columns, 0)[row_entries]),
            np.append(values, 0.0)[row_entries],
        )
        return cls(by_row, *padded, by_column, downcast_unsigned(pointers))

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A @ dense`, where `A` is this matrix."""
        return self.by_row.multiply(self.columns, self.values, dense)

    def _row_widths(self) -> np.ndarray:
        """Return the padded width of each non-empty row, longest first."""
        heights, widths = np.array(self.by_row.shapes, np.int64).reshape(-1, 2).T
        return np.repeat(widths, heights)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A.T @ dense`, where `A` is this matrix."""
        widths = self._row_widths()
        cell_to_row = np.repeat(self.by_row.lines[: len(widths)], widths)
        pointers = self.pointers.astype(np.intp)
        rows, values = (
            array.take(pointers, mode="clip") for array in (cell_to_row, self.values)
        )
        return self.by_column.multiply(rows, values, dense)

    def dense_rows(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, dense float32 rows)."""
        widths = self._row_widths()
        cells = np.flatnonzero(self.values != 0)
        positions = np.repeat(np.arange(len(widths)), widths)[cells]
        for start in range(0, len(self.by_row.lines), batch_size):
            rows = self.by_row.lines[start : start + batch_size]
            batch = slice(*np.searchsorted(positions, [start, start + batch_size]))
            dense = np.zeros((len(rows), len(self.by_column.lines)), np.float32)
            dense[positions[batch] - start, self.columns[cells[batch]]] = self.values[
                cells[batch]
            ]
            yield rows, dense

    def squared(self) -> Self:
        """Return the element-wise square."""
        return self._replace(values=self.values**2)


class ColumnSubset(NamedTuple):
    """A view of selected columns of a sparse matrix, with the same multiplication interface."""

    whole: SparseMatrix
    chosen: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A @ dense`, where `A` holds the selected columns."""
        padded = np.zeros((len(self.whole.by_column.lines), dense.shape[1]))
        padded[self.chosen] = dense
        return self.whole.times(padded)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Compute `A.T @ dense`, where `A` holds the selected columns."""
        return self.whole.transposed_times(dense)[self.chosen]

    def dense_rows(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, dense float32 rows) for the selected columns."""
        return (
            (rows, dense[:, self.chosen])
            for rows, dense in self.whole.dense_rows(batch_size)
        )

    def squared(self) -> Self:
        """Return the element-wise square."""
        return self._replace(whole=self.whole.squared())
