"""Arrow batches inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def freeing(batches: Iterator) -> Iterator:
    """The batches, with the memory that each one leaves unused given back to the system.

    Python workers live as long as their executor, so memory kept from one
    task counts against the next one's.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def portions(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of the batches by the length of their ``text``, in portions of
    about ``most`` characters, so memory is bounded however many rows a batch has.

    Texts of like length stay together. A longer text makes a portion of its own.
    """
    for batch in freeing(batches):
        size = pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(size, kind="stable")
        number = np.cumsum(size[order]) // most
        for part in np.split(order, np.flatnonzero(np.diff(number)) + 1) if len(order) else []:
            yield batch.take(pa.array(part))
