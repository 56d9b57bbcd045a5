"""Helpers for the Arrow batches that Python tasks receive and return."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farepick.schema import MISSING_NUMBER

_TRANSPOSE_BLOCK_ROWS = 256


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal keys. Keys must be non-null."""
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[0] = True
    for key in keys:
        column = batch.column(key)
        is_group_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``keys`` so that no group is split across batches.

    Many small groups can share a batch and be processed in one vectorised call. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last_group_start = int(find_group_starts(batch, keys)[-1])
        if last_group_start > 0:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        elif pending and any(
            pending[0].column(key)[0] != batch.column(key)[0] for key in keys
        ):
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch to ``batch_size`` rows, regardless of the session's Arrow batch size. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch) >= (rows_needed := batch_size - sum(map(len, pending))):
            yield pa.concat_batches([*pending, batch.slice(0, rows_needed)])
            pending, batch = [], batch.slice(rows_needed)
        if len(batch):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def to_float_array(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a numeric or boolean column to a float64 array. Nulls become NaN."""
    return (
        batch.column(column)
        .cast(pa.float64(), safe=False)
        .to_numpy(zero_copy_only=False)
    )


def to_matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length arrays of doubles, or binary values packed as ``dtype``, to matrix rows. Nulls become NaN."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_binary(column.type) else np.int32
    )
    start, stop = offsets[[column.offset, column.offset + len(column)]]
    return np.frombuffer(data[start:stop], dtype).reshape(len(column), -1)


def to_matrix_parts(vectors: pa.Array, fill_value: float = np.nan) -> list[np.ndarray]:
    """Convert feature vectors to column blocks, one per field if they are structs. Nulls become ``fill_value``."""
    parts = []
    for field in vectors.flatten() if pa.types.is_struct(vectors.type) else [vectors]:
        if pa.types.is_list(field.type) and (values := field.flatten()).null_count:
            parts.append(
                values.fill_null(fill_value).to_numpy().reshape(len(field), -1)
            )
        else:
            parts.append(to_matrix(field))
    return parts


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose a tall matrix. Copying in blocks keeps both source and destination in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_ROWS):
        transposed[:, start : start + _TRANSPOSE_BLOCK_ROWS] = matrix[
            start : start + _TRANSPOSE_BLOCK_ROWS
        ].T
    return transposed


def decode_missing_values(
    part: np.ndarray, feature_indices: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    """Select and transpose columns of an offer matrix, replacing the missing-value sentinel with NaN."""
    matrix = np.empty((len(feature_indices), len(part)))
    for start in range(0, len(part), _TRANSPOSE_BLOCK_ROWS):
        block = part[start : start + _TRANSPOSE_BLOCK_ROWS].take(
            feature_indices, axis=1
        )
        is_missing = (block >= MISSING_NUMBER - tolerance) & (
            block <= MISSING_NUMBER + tolerance
        )
        matrix[:, start : start + _TRANSPOSE_BLOCK_ROWS] = np.where(
            is_missing, np.nan, block
        ).T
    return matrix


def to_feature_major_matrix(
    vectors: pa.Array, feature_indices: np.ndarray, spare_rows: int = 0
) -> np.ndarray:
    """Convert feature vectors to a matrix with one row per feature, followed by ``spare_rows`` rows of NaN padding.

    Missing values become NaN. Only the features in ``feature_indices`` are read; other feature rows are zero-filled.
    """
    parts = to_matrix_parts(vectors)
    offsets = np.cumsum([0, *(part.shape[1] for part in parts)])
    matrix = np.zeros((offsets[-1] + spare_rows, len(vectors)))
    matrix[offsets[-1] :] = np.nan
    for part, start, stop in zip(parts, offsets, offsets[1:]):
        part_indices = feature_indices[
            (feature_indices >= start) & (feature_indices < stop)
        ]
        matrix[part_indices] = decode_missing_values(part, part_indices - start)
    return matrix


def to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to an Arrow binary array with one value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
