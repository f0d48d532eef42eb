"""Arrow batches cut to a bounded amount of text, so a worker's memory does not follow the length of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a slice; a longer text has a slice of its own.
BYTES = 1 << 21


def text_slices(batches: Iterator[pa.RecordBatch], column: int | str = 0, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in order, a slice of about ``size`` bytes of ``column`` at a time."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(upto // size)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(batch)]):
            if last > first:
                yield batch.slice(first, last - first)
