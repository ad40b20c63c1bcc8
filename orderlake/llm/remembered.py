"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: tuple[Any, Any] = (None, None)


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that ``make`` gives, kept for later tasks that ask for the same ``key``.

    A worker keeps the object of the last key only, so the memories of different
    operators that run one after the other do not add up.
    """
    global _kept
    if _kept[0] != key:
        _kept = (None, None)  # lets the old object go before the new one grows
        _kept = (key, make())
    return _kept[1]
