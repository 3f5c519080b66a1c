"""What a Python worker keeps between tasks.

Building a tokenizer or learning the words of a collection takes a while, so a
worker keeps them for its next task.  It keeps one thing only: a worker that
turns to another operator lets go of what the last one needed, so the memory of
a chain of operators is that of its largest one and not their sum.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def keep(key: Hashable, build: Callable[[], T]) -> T:
    """What ``build`` returned for ``key``, if that was the last thing kept here, or else anew."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Let go of what other operators left; for those that keep nothing."""
    _kept.clear()


@contextmanager
def collector_paused() -> Iterator[None]:
    """Pause the search for reference cycles while a block of rows makes many objects but no cycles."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()
