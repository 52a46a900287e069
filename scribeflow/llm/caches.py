"""A bounded memo for per-word work inside a task."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """``memo[key]`` computes a missing value and keeps the first ``limit`` of them.

    Frequent words come early in any text, so those that are kept serve most reads.
    """

    def __init__(self, compute: Callable, limit: int = 400_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit and len(key) < 200:   # long odd words are not worth their memory
            self[key] = value
        return value
