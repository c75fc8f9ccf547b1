"""Memory of the Python workers that run tasks."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a function over a task's batches, that gives its memory back when the task ends.

    Spark keeps idle workers for later tasks; without this each would hold on to the most it ever used.
    """

    @functools.wraps(run)
    def released(batches: Iterator) -> Iterator:
        yield from run(batches)
        give_back()

    return released
