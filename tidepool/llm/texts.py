"""Helpers shared by the text operators."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np


def folded_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def slices(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Cut consecutive items into runs of at most ``most`` in total size.

    An item larger than ``most`` forms a run of its own.
    """
    start, total = 0, 0
    for position, size in enumerate(sizes):
        if position > start and total + size > most:
            yield slice(start, position)
            start, total = position, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def code_points(text: str) -> np.ndarray:
    """The code points of a text as unsigned 32-bit numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def sums_by_part(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of consecutive parts of ``values``; part i has ``sizes[i]`` items."""
    ends = np.cumsum(sizes)
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[ends] - total[ends - sizes]


class Taken:
    """Stretches of a text that are taken: tells whether another one is clear of all."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def leaves(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end) - 1
        return before < 0 or self.ends[before] <= start
