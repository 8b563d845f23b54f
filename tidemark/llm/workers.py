"""Memory of Python workers, which Spark keeps alive from one operator to the next.

An operator may keep tables in a worker for its next task.  When another operator's task starts there, they are dropped and the
memory goes back to the system, so a chain of operators needs no more than its largest member.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa

_user: list = ["", lambda: None]


def begin(operator: str, forget: Callable[[], None] = lambda: None) -> None:
    """Call at the start of a task; ``forget`` drops what the operator keeps between its tasks."""
    if _user[0] != operator:
        _user[1]()
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of glibc
        if trim:
            trim(0)
    _user[:] = operator, forget
