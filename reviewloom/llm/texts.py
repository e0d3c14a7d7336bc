"""Convert Arrow text batches to NumPy arrays of words and characters in size-bounded chunks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reviewloom.llm.arrays import GOLDEN_GAMMA, offsets, find_run_boundaries

BYTES_PER_CHUNK = 2_500_000
_BYTES_PER_ROW = 64


def _chunk_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    byte_offsets = offsets(sizes)
    chunk_ids = (
        byte_offsets[:-1] * -(-byte_offsets[-1] // limit) // max(byte_offsets[-1], 1)
    )
    return (
        slice(start, stop) for start, stop in pairwise(find_run_boundaries(chunk_ids))
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = BYTES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `limit` bytes of `text`, not counting the last row."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in _chunk_slices(batch["text"], limit)
    )


def map_chunks(texts: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply `func` to `texts` one chunk at a time to limit memory usage."""
    return pa.concat_arrays(
        [
            func(texts[chunk_slice])
            for chunk_slice in _chunk_slices(texts, BYTES_PER_CHUNK)
        ]
        or [func(texts)]
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty.

    Use `bytes.split` to get their words. Note that `bytes.lower` only affects ASCII letters.
    """
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts, treating nulls as empty and substituting replacement characters for invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def hash_words(documents: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all documents and the word count of each document."""
    lengths = np.fromiter(map(len, documents), np.int64, len(documents))
    return (
        np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(documents)),
            np.uint64,
            lengths.sum(),
        ),
        lengths,
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SubstringHashes:
    """Constant-time polynomial hashing of any substring of a given string."""

    def __init__(self, codes: np.ndarray) -> None:
        self._sums = np.full(len(codes) + 1, GOLDEN_GAMMA)
        np.cumprod(self._sums, out=self._sums)
        self._sums[0] = 0
        self._sums[1:] *= codes + 1
        np.cumsum(self._sums, out=self._sums)
        self._inverses = np.full(
            len(codes) + 1, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64
        )
        np.cumprod(self._inverses, out=self._inverses)

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums[stops] - self._sums[starts]) * self._inverses[starts]


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Return the position-independent `SubstringHashes` hash of each string."""
    bounds = offsets([len(string) for string in strings])
    return SubstringHashes(code_points("".join(strings)))(bounds[:-1], bounds[1:])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that preserves letters and combining marks and maps all other characters to a space."""
    is_word_char = [
        unicodedata.category(chr(code))[0] in "LM" for code in range(sys.maxunicode + 1)
    ]
    return np.where(is_word_char, np.arange(len(is_word_char)), ord(" ")).astype(
        np.uint32
    )


class TokenizedTexts:
    """A batch of texts tokenized into lowercase runs of letters and combining marks.

    `codes` holds the code points of the texts, with a newline before and after each. Word i spans `starts[i]` to
    `stops[i]` and belongs to the text at index `owners[i]`. `hashes` treats every non-word character as a space.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        lowercased = [text.lower() for text in texts]
        self.codes = code_points("\n".join(["", *lowercased, ""]))
        normalized_codes = _build_letter_table()[self.codes]
        word_bounds = np.flatnonzero(np.diff(normalized_codes == ord(" "))) + 1
        self.starts = word_bounds[::2]
        self.stops = word_bounds[1::2]
        self.counts = np.diff(
            np.searchsorted(
                self.starts, offsets([len(text) + 1 for text in lowercased])
            )
        )
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = SubstringHashes(normalized_codes)
