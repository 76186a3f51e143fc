"""Memory of the Python processes that run tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def returning_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run``, for ``mapInArrow``, but with unused memory handed back to the system at the end of each task.

    Spark keeps its Python processes for later tasks. What one of them has freed, but not handed back, is lacking for the
    tasks beside it.
    """

    def task(batches: Batches) -> Batches:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
                libc.malloc_trim(0)

    return task
