"""NumPy idioms on 64-bit hashes and on ragged rows, used inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """A hash of each ordered pair of unsigned 64-bit values."""
    mixed = first * GOLDEN_GAMMA + second
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each row starts when rows of these lengths are laid end to end, and where the last one stops."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and where the last one stops."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


class HashGroups(NamedTuple):
    """Equal hashes: the distinct `keys` ascending, the stable `order` that sorts them, and its runs' `bounds`."""

    keys: np.ndarray
    order: np.ndarray
    bounds: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """The position of each key's first occurrence."""
        return self.order[self.bounds[:-1]]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """The total of the integer `values` per key."""
        return np.diff(offsets(values[self.order])[self.bounds])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per key, repeated at each of the key's positions."""
        spread = np.empty(len(self.order), values.dtype)
        spread[self.order] = np.repeat(values, np.diff(self.bounds))
        return spread


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group unsigned 64-bit hashes."""
    # Sorting values that carry their position in the low bits is several times faster than an argsort.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    ordered = hashes[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = hashes[order]
    bounds = find_run_boundaries(ordered)
    return HashGroups(ordered[bounds[:-1]], order, bounds)


class SortedKeys:
    """Ascending 64-bit hashes, with a directory on their top bits that makes a probe take about one step."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys, ~np.uint64(0))
        self._directory = np.searchsorted(
            keys, np.arange(1 << bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, probes: np.ndarray) -> np.ndarray:
        """The position of each probe among the keys, or -1."""
        at = self._directory[(probes >> self._shift).view(np.int64)].astype(np.int64)
        behind = np.flatnonzero(self._keys[at] < probes)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < probes[behind]]
        return np.where((self._keys[at] == probes) & (at < len(self._keys) - 1), at, -1)
