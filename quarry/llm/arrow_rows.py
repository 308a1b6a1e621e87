"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Text that one step holds in memory at a time, in bytes.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``limit`` bytes of ``column``.

    A longer text is a run of its own, so texts are never cut.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for row, length in enumerate(lengths):
        if row > start and held + length > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with further columns; a column of the same name is replaced."""
    kept = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
