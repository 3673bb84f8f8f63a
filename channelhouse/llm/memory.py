"""Memory that a Python worker holds between batches and stages."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back_memory() -> None:
    """Return freed memory to the machine, where the C library can (glibc).

    A worker lives on after its task, beside the memory that later stages need.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
