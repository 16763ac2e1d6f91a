"""Conversions between Arrow columns and NumPy arrays, used on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_transposed_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix of shape (list length, row count)."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(column), -1).T)


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
