"""Memory of Python workers, which outlive their tasks."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release() -> None:
    """Gives memory that a task has freed back to the system.

    Spark keeps a Python worker for later tasks, and the C library keeps what the
    worker has freed, so each would stay as large as its largest task.  Does
    nothing where the C library can't do this.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
