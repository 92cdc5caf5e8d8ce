"""Memory of the Python processes that Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def tidy(results: Iterator[T]) -> Iterator[T]:
    """Passes on ``results``; after the last one, gives memory that is free again back to the system.
    Otherwise what one stage has touched stays taken while the next stage's processes grow."""
    yield from results
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
