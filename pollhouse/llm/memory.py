"""Limit the memory footprint of reused Python workers.

The NumPy and Arrow allocators each retain freed memory for reuse. A worker that runs several operators would otherwise
hold the peak working set of each on top of the executor heap, even while idle.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release freed memory to the operating system where the allocators allow it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(
    func: Callable[..., Iterator[pa.RecordBatch]], *args: object
) -> BatchFunction:
    """Wrap ``func(*args, batches)`` for ``mapInArrow``, releasing freed memory when the task finishes."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(*args, batches)
        release_memory()

    return wrapper
