"""Arrow batching by byte size, which keeps task memory usage independent of text length."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TARGET_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1024


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so ``payload_col`` holds at most 8 MB plus one value in each. The column must have no nulls."""
    for batch in batches:
        batch_ids = (
            np.cumsum(pc.binary_length(batch[payload_col]).to_numpy(), dtype=np.int64)
            // _TARGET_BATCH_BYTES
        )
        for start, end in pairwise(
            [*np.unique(batch_ids, return_index=True)[1], batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about 8 MB, estimating row size as ``payload_col`` length plus a fixed overhead."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row.get(payload_col) or b"") + _ROW_OVERHEAD_BYTES
        if n_bytes >= _TARGET_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def slice_binary(values: np.ndarray, boundaries: np.ndarray) -> pa.BinaryArray:
    """Slice ``values`` at consecutive ``boundaries`` and return each slice's raw bytes in a binary array."""
    offsets = pa.py_buffer((boundaries * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, offsets, pa.py_buffer(values.tobytes())],
    )
