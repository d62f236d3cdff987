"""What a Python worker keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

Kept = TypeVar("Kept")
_kept: dict[str, object] = {}


def kept_in_worker(key: str, make: Callable[[], Kept]) -> Kept:
    """The object of that key, made by the first task that needs it; whatever else was kept is freed."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def free_kept() -> None:
    """Free what earlier tasks of other jobs left, before a task that needs memory of its own."""
    _kept.clear()
