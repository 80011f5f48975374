"""Arrow batches inside Spark's Python workers, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20


def by_bytes(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``column`` (text, or lists of 32-bit
    numbers) holds about ``limit`` bytes at most; a single
    longer value makes a slice of its own. No rows are copied."""
    import numpy as np

    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def texts(column: pa.Array) -> list[str]:
    """The column's strings; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def utf8(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def lists(values, lengths, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from all its values and each row's number of them."""
    import numpy as np

    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values if isinstance(values, pa.Array) else pa.array(values, type=kind))
