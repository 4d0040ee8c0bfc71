"""Longest increasing subsequences of short integer lists."""
from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence


def longest_increasing(values: Sequence[int]) -> list[bool]:
    """Which of the distinct ``values`` belong to one longest increasing subsequence."""
    ends, places, before = [], [], []
    for i, value in enumerate(values):
        length = bisect_left(ends, value)
        before.append(places[length - 1] if length else None)
        ends[length : length + 1] = [value]
        places[length : length + 1] = [i]
    kept, at = [False] * len(before), places[-1] if places else None
    while at is not None:
        kept[at], at = True, before[at]
    return kept
