"""Arrow batches of a Python worker, read so that the worker stays small between them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def one_by_one(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The batches; after each, what Arrow holds in reserve goes back to the system. Python workers are kept for
    later stages, whose memory they would otherwise take."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
