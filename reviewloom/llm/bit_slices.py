"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Fingerprints are transposed into bit planes: word b of plane p holds bit p of the 64 fingerprints in block b. One XOR
then compares a probe bit against a whole block, and carry-save adders accumulate the 64 distances, also as bit planes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from reviewloom.llm.arrays import concat_ranges, find_run_boundaries

LANES = 64

_ALL_ONES = ~np.uint64(0)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_SWEEP = 1 << 14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose the fingerprints into 64 bit planes, zero-padding the last block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each probe, return a bitmask of the lanes in its block that are within Hamming distance `radius`.

    Only lanes set in `lane_masks` are considered. The counters are initialised to overflow when the distance exceeds
    the radius, so a block can be pruned early once all its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_ONES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    result, active = np.zeros(len(probes), np.uint64), np.arange(len(probes))
    for plane in range(0, 64, 2):
        low_diff, high_diff = (
            planes[bit][blocks] ^ (probes >> bit & 1) * _ALL_ONES
            for bit in (plane, plane + 1)
        )
        partial_sum = low_diff ^ high_diff
        counters[0], carry = (
            counters[0] ^ partial_sum,
            low_diff & high_diff | counters[0] & partial_sum,
        )
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(lane_masks)
            active, probes, blocks, lane_masks, *counters = (
                a[remaining] for a in (active, probes, blocks, lane_masks, *counters)
            )
            if not len(active):
                break
    result[active] = lane_masks
    return result


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge linked sets with union-find. On entry and exit, each element's root is the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def link_within_buckets(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Two fingerprints are linked if they share a bucket and differ in at most `radius` bits. Consecutive `bounds`
    delimit the buckets. Matches are merged batch by batch, so the full list of pairs is never materialised.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    starts = roots + 1
    stops = np.repeat(bounds[1:], np.diff(bounds))
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch_start, batch_stop in pairwise(
        find_run_boundaries(np.cumsum(block_counts) // _BLOCKS_PER_SWEEP)
    ):
        probe_indices = np.repeat(
            np.arange(batch_start, batch_stop), block_counts[batch_start:batch_stop]
        )
        blocks = concat_ranges(
            starts[batch_start:batch_stop] // LANES,
            block_counts[batch_start:batch_stop],
        )
        skip_low = np.maximum(starts[probe_indices] - blocks * LANES, 0).astype(
            np.uint64
        )
        skip_high = np.maximum((blocks + 1) * LANES - stops[probe_indices], 0).astype(
            np.uint64
        )
        match_masks = find_lanes_within_radius(
            planes,
            fingerprints[probe_indices],
            blocks,
            _ALL_ONES << skip_low & _ALL_ONES >> skip_high,
            radius,
        )
        hits = np.flatnonzero(match_masks)
        hit, lane = np.nonzero(_unpack_bits(match_masks[hits]))
        roots = _union_sets(
            roots, probe_indices[hits[hit]], blocks[hits[hit]] * LANES + lane
        )
    return roots
