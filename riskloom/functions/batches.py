"""Moving between Arrow batches and numpy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def batch_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Iterable[str | int]
) -> np.ndarray:
    """Numeric columns as a float matrix with one line per column; null becomes NaN."""
    lines = [batch.column(column).to_numpy(zero_copy_only=False) for column in columns]
    return np.array(lines, dtype=np.float64).reshape(len(lines), batch.num_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """The batches joined into tables of at least ``rows`` rows, but for the last."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        if (size := size + batch.num_rows) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def binary_to_array(cell: pa.Scalar, dtype: type) -> np.ndarray:
    """A binary cell as a flat, read-only array, without copying it."""
    return np.frombuffer(cell.as_buffer(), dtype)
