"""Recompression (Jeż, 2015) of a word sequence, used to select an anchor symbol for each window.

Each pass replaces every run of equal symbols with a new symbol, partitions the alphabet into left and right halves,
and replaces every adjacent left-right pair with a new symbol. A new symbol is identified by the hash of what it
replaces, and that hash also determines its half. All tasks therefore agree on symbol ids without a shared dictionary,
and identical passages get identical symbols except near their boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewloom.llm.arrays import combine_hashes, find_run_boundaries

PASSES = 4

_POSITION_MASK = np.uint64(2**32 - 1)
_INT64_MAX = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """A recompressed sequence. Symbol i is fully determined by the words from `starts[i]` to `stops[i]`."""

    names: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def start_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the start of the word span that determines the symbol before each position."""
        return np.concatenate(([-1], self.starts))[positions]

    def stop_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the end of the word span that determines the symbol at each position (up to one past the last)."""
        return np.append(self.stops, _INT64_MAX)[positions]


def compress_runs(symbols: Symbols) -> Symbols:
    """Replace each maximal run with one symbol. Whether a run is maximal depends on both neighbouring symbols."""
    bounds = find_run_boundaries(symbols.names)
    hashes = combine_hashes(symbols.names[bounds[:-1]], np.diff(bounds).view(np.uint64))
    return Symbols(
        hashes, symbols.start_before(bounds[:-1]), symbols.stop_at(bounds[1:])
    )


def compress_pairs(symbols: Symbols) -> Symbols:
    """Merge each left-right pair. The result depends on a left symbol's successor and a right symbol's predecessor."""
    is_left = symbols.names & 1 == 0
    is_pair_end = np.concatenate(([False], is_left[:-1] & ~is_left[1:], [False]))
    heads = np.flatnonzero(~is_pair_end[:-1])
    hashes = symbols.names[heads]
    is_paired = is_pair_end[heads + 1]
    hashes[is_paired] = combine_hashes(
        hashes[is_paired], symbols.names[heads[is_paired] + 1]
    )
    return Symbols(
        hashes,
        symbols.start_before(heads + is_left[heads]),
        symbols.stop_at(heads + is_left[heads]),
    )


def recompress(word_hashes: np.ndarray, passes: int = PASSES) -> list[Symbols]:
    """Return the symbols at each level: the word hashes, followed by the output of each compression pass."""
    positions = np.arange(len(word_hashes))
    levels = [Symbols(word_hashes, positions, positions + 1)]
    for _ in range(passes):
        levels.append(compress_pairs(compress_runs(levels[-1])))
    return levels


def compute_window_anchors(
    word_hashes: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return an anchor hash for each window of `width` words. `window_starts` must be sorted in ascending order.

    The anchor comes from the highest level with a symbol fully determined by the window's words, and combines the
    minimum such symbol with the words that determine it. A single word always qualifies, so every window has an anchor.
    Identical windows always share an anchor, and adjacent windows usually do.
    """
    anchors = np.empty(len(window_starts), np.uint64)
    pending = np.arange(len(window_starts))
    if not len(window_starts):
        return anchors
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_hashes)))
    for level in reversed(recompress(word_hashes)):
        first = np.searchsorted(level.starts, window_starts[pending])
        stop = np.searchsorted(level.stops, window_starts[pending] + width, "right")
        found = first < stop
        if found.any():
            keys = np.append(
                level.names & ~_POSITION_MASK
                | np.arange(len(level.names), dtype=np.uint64),
                _POSITION_MASK,
            )
            min_keys = np.minimum.reduceat(
                keys, np.column_stack((first[found], stop[found])).ravel()
            )[::2]
            idx = (min_keys & _POSITION_MASK).view(np.int64)
            anchors[pending[found]] = combine_hashes(
                level.names[idx], sums[level.stops[idx]] - sums[level.starts[idx]]
            )
            pending = pending[~found]
    return anchors
