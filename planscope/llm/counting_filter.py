"""Compact exact counters for integer keys: a counting quotient filter.

A key's upper bits, the quotient, say in which run it lies; only the rest, the remainder, is stored. As all of
the remainder is kept, keys can be read back and counts are exact. Keys are in ascending order, so that filters are
merged like sorted lists.
"""
from __future__ import annotations

from typing import NamedTuple

import numpy as np

_LARGE = 255  # stands for a count listed apart


class CountingFilter(NamedTuple):
    bits: int  # of a key
    quotient: int  # bits of a quotient
    runs: bytes  # per quotient a 0 for each key and then a 1, as bits
    remainders: bytes
    counts: bytes
    large: np.ndarray  # counts of 255 and more


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> CountingFilter:
    """A filter of ascending distinct keys below ``2 ** bits`` and their counts."""
    quotient = min(bits, max(len(keys), 1).bit_length())
    rest = bits - quotient
    run = keys >> np.uint64(rest) if rest < 64 else np.zeros(len(keys), np.uint64)
    ends = np.ones(len(keys) + (1 << quotient), bool)
    ends[np.arange(len(keys)) + run.astype(np.int64)] = False
    width = (rest + 7) // 8
    remainders = np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].copy()
    if rest % 8:
        remainders[:, -1] &= (1 << rest % 8) - 1
    large = counts >= _LARGE
    return CountingFilter(bits, quotient, np.packbits(ends).tobytes(), remainders.tobytes(), np.where(large, _LARGE, counts).astype(np.uint8).tobytes(), counts[large].astype(np.int64))


def unpack(packed: CountingFilter) -> tuple[np.ndarray, np.ndarray]:
    """The filter's keys in ascending order, and their counts."""
    counts = np.frombuffer(packed.counts, np.uint8).astype(np.int64)
    counts[counts == _LARGE] = packed.large
    rest = packed.bits - packed.quotient
    ends = np.unpackbits(np.frombuffer(packed.runs, np.uint8), count=len(counts) + (1 << packed.quotient))
    place = np.flatnonzero(ends == 0)
    keys = np.zeros((len(counts), 8), np.uint8)
    width = (rest + 7) // 8
    keys[:, :width] = np.frombuffer(packed.remainders, np.uint8).reshape(len(counts), width)
    run = (place - np.arange(len(place))).astype(np.uint64)
    return keys.view("<u8").ravel() | (run << np.uint64(rest) if rest < 64 else run), counts


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of ascending distinct keys with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")  # finds the sorted parts and merges them
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts
