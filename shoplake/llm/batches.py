"""Working through Arrow batches of documents in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text_col: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part take about `size` bytes (one longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        used = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = used[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(used, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
