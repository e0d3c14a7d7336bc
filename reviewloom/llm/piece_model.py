"""Parse a SentencePiece model file into arrays for vectorised Viterbi search."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reviewloom.llm.arrays import GOLDEN_GAMMA, SortedKeys
from reviewloom.llm.texts import hash_strings

SPACE = "▁"

# Constants defined by the model file format: model types, piece types, and the unknown piece's penalty and text.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "

_CACHE_BITS = 20


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


class _BpeMergeChecker:
    """Checks whether two adjacent pieces are compatible, meaning byte-pair encoding would leave them unchanged.

    A word's BPE encoding is the only segmentation in which all adjacent pairs are compatible (van Antwerpen and
    Neubeck, 2024). Scoring incompatible pairs as -inf therefore makes the best path match the BPE result.
    """

    def __init__(
        self, pieces: list[str], ids: dict[str, int], scores: np.ndarray
    ) -> None:
        self._size = len(pieces)
        # For each merge step within a piece, store the first and last part before the merge, and the merge score.
        shape = (len(pieces), max(map(len, ids), default=1))
        self._first = np.repeat(
            np.arange(len(pieces), dtype=np.int32)[:, None], shape[1], axis=1
        )
        self._last = self._first.copy()
        self._next = np.full(shape, -np.inf, np.float32)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        self.reachable = {
            piece
            for piece in ids
            if set(piece) <= ids.keys() and self._replay(piece, ids, piece_scores)
        }
        splits = [
            (piece[:pos], piece[pos:]) for piece in ids for pos in range(1, len(piece))
        ]
        splits = [
            (ids[a], ids[b], ids[a + b]) for a, b in splits if a in ids and b in ids
        ]
        left, right, merged = np.array(splits, np.int64).reshape(-1, 3).T
        keys = self._key(left, right)
        self._pairs = SortedKeys(np.sort(keys))
        self._scores = np.append(scores[merged[np.argsort(keys)]], -np.inf)
        self._memo: tuple[np.ndarray, np.ndarray] | None = None

    def _replay(
        self, piece: str, ids: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record the BPE merge steps for a piece's characters and return whether they produce the piece."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            merge_scores = [
                piece_scores.get(a + b, -np.inf) for a, b in pairwise(parts)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                return False
            steps.append((ids[parts[0]], ids[parts[-1]], best_score))
            pos = merge_scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        for table, values in zip((self._first, self._last, self._next), zip(*steps)):
            table[ids[piece], : len(steps)] = values
        return True

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) * self._size + right + 1).view(
            np.uint64
        ) * GOLDEN_GAMMA

    def _race(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Simulate each pair's merges (best score first, leftmost on ties) and check that none crosses the boundary."""
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        i, j = np.zeros((2, len(left)), np.int64)
        while len(pending):
            a, b = left[pending], right[pending]
            left_score = self._next[a, i]
            right_score = self._next[b, j]
            cross_score = self._scores[
                self._pairs.find(self._key(self._last[a, i], self._first[b, j]))
            ]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            compatible[pending[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            i = (i + (left_score >= right_score))[active]
            j = (j + (left_score < right_score))[active]
        return compatible

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible, keeping recent results in a fixed-size cache."""
        self._memo = self._memo or (
            np.zeros(1 << _CACHE_BITS, np.uint64),
            np.zeros(1 << _CACHE_BITS, bool),
        )
        cached_keys, cached_results = self._memo
        keys = self._key(left, right)
        slots = (keys >> (64 - _CACHE_BITS)).view(np.int64)
        compatible = cached_results[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(misses):
            compatible[misses] = self._race(left[misses], right[misses])
            cached_keys[slots[misses]] = keys[misses]
            misses = misses[cached_keys[slots[misses]] == keys[misses]]
            cached_results[slots[misses]] = compatible[misses]
        return compatible


class PieceModel:
    """A unigram or BPE model whose pieces do not span words. Models with user-defined or unused pieces are rejected."""

    def __init__(self, serialized: bytes) -> None:
        self.normalizer = SentencePieceProcessor(model_proto=serialized)
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(entry))
            for field_number, entry in fields
            if field_number == 1
        ]
        pieces = [entry[1].decode() for entry in entries]
        piece_types = [entry.get(3, _NORMAL) for entry in entries]
        algorithm = dict(_iter_protobuf_fields(dict(fields).get(2, b""))).get(
            3, _UNIGRAM
        )
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        if algorithm not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("The model has pieces that reach across words")

        self.unknown = piece_types.index(_UNKNOWN)
        self.adds_space = self.normalizer.normalize("a").startswith(SPACE)
        self._scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
            np.float32,
        )
        self._scores[self.unknown] = self._scores.min() - _UNKNOWN_PENALTY
        self._merges = (
            _BpeMergeChecker(pieces, ids, self._scores) if algorithm == _BPE else None
        )

        byte_ids = {
            int(piece[1:-1], 16): idx
            for idx, piece in enumerate(pieces)
            if piece_types[idx] == _BYTE
        }
        self.byte_ids = np.array(
            [byte_ids[value] for value in sorted(byte_ids)], np.int32
        )
        surfaces = {
            piece_id: piece.replace(SPACE, " ").encode()
            for piece, piece_id in ids.items()
        }
        surfaces |= {piece_id: bytes([value]) for value, piece_id in byte_ids.items()}
        surfaces[self.unknown] = _UNKNOWN_SURFACE.encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(pieces))]
        )

        usable_ids = {
            piece: ids[piece]
            for piece in (self._merges.reachable if self._merges else ids)
        }
        suffixes = list(
            {piece[start:] for piece in usable_ids for start in range(len(piece))}
        )
        keys = hash_strings(suffixes)
        self.endings = SortedKeys(np.sort(keys))
        self.ending_ids = np.array(
            [usable_ids.get(suffix, -1) for suffix in suffixes], np.int32
        )[np.argsort(keys)]
        self.neighbours = SortedKeys(
            np.sort(hash_strings(list({a + b for p in ids for a, b in pairwise(p)})))
        )

    def step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score of each piece given the previous piece on the path."""
        if self._merges is None:
            return self._scores[pieces]
        return np.where(self._merges.stay_apart(previous, pieces), 0.0, -np.inf)
