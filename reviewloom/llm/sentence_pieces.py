"""SentencePiece encoding with batched Viterbi search, and decoding.

The distinct words in each chunk of texts are batched by length, and each batch is processed one character position at
a time. Substring hashes are looked up in the sorted piece keys, and a vectorised argmax selects the best piece ending
at each character and stores it as the backpointer. No shuffle is required.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import (
    combine_hashes,
    group_hashes,
    offsets,
    concat_ranges,
    find_run_boundaries,
)
from reviewloom.llm.piece_model import SPACE, PieceModel
from reviewloom.llm.tables import evaluate_once, limit_arrow_batch_size
from reviewloom.llm.texts import SubstringHashes, as_strings, code_points, map_chunks

_LONG_WORD_LENGTH = 48
_CHARACTERS_PER_SEARCH = 1 << 17
_ROWS_PER_DECODE = 256

# The smallest code points that require two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

_parse_model = lru_cache(2)(PieceModel)


def load_model(path: str) -> PieceModel:
    """Load a `.model` file. Only the driver needs the file, since the model is broadcast to the executors."""
    return _parse_model(Path(path).read_bytes())


def _find_word_boundaries(
    model: PieceModel,
    codes: np.ndarray,
    hashes: SubstringHashes,
    text_bounds: np.ndarray,
) -> np.ndarray:
    """Split before each run of spaces, and within long words between characters that are not adjacent in any piece."""
    is_space = codes == ord(SPACE)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bounds] = True
    bounds = np.flatnonzero(is_boundary)
    long_words = np.flatnonzero(np.diff(bounds) > _LONG_WORD_LENGTH)
    inner_positions = concat_ranges(
        bounds[long_words] + 1, bounds[long_words + 1] - bounds[long_words] - 1
    )
    is_boundary[inner_positions] = (
        model.neighbours.find(hashes(inner_positions - 1, inner_positions + 1)) < 0
    )
    return np.flatnonzero(is_boundary)


def _build_lattice(
    model: PieceModel, hashes: SubstringHashes, starts: np.ndarray, length: int
) -> np.ndarray:
    """Build a lattice of piece ids indexed by (last character, word, piece length - 1), with -1 for no match."""
    stops = (starts + np.arange(1, length + 1)[:, None]).ravel()
    active, layers = np.arange(len(stops)), []
    while len(active):
        size = len(layers) + 1
        suffix_idx = model.endings.find(hashes(stops[active] - size, stops[active]))
        active = active[suffix_idx >= 0]
        suffix_idx = suffix_idx[suffix_idx >= 0]
        layers.append(np.full(len(stops), -1, np.int32))
        layers[-1][active] = model.ending_ids[suffix_idx]
        active = active[np.searchsorted(active, size * len(starts)) :]
    layers[0][layers[0] < 0] = model.unknown
    return np.stack(layers, axis=1).reshape(length, len(starts), -1)


def _viterbi_search(model: PieceModel, lattice: np.ndarray) -> np.ndarray:
    """Return best-path piece ids indexed by (last character, word), or -1 if none ends there. Longer pieces win ties."""
    length, n_words, max_len = lattice.shape
    words = np.arange(n_words)
    best = np.zeros((length + 1, n_words))
    last_ids = np.full((length + 1, n_words), model.unknown, np.int32)
    backptr = np.zeros((length + 1, n_words), np.int64)
    for stop, pieces in enumerate(lattice, start=1):
        word, len_idx = np.divmod(np.flatnonzero(pieces >= 0), max_len)
        start = stop - 1 - len_idx
        scores = np.full((n_words, max_len), -np.inf)
        scores[word, ~len_idx] = best[start, word] + model.step_scores(
            last_ids[start, word], pieces[word, len_idx]
        )
        choice = scores.argmax(axis=1)
        best[stop], last_ids[stop], backptr[stop] = (
            scores[words, choice],
            pieces[words, ~choice],
            stop - max_len + choice,
        )
    path = np.full((length, n_words), -1, np.int32)
    stops = np.full(n_words, length)
    while len(words):
        path[stops - 1, words] = last_ids[stops, words]
        stops = backptr[stops, words]
        words, stops = words[stops > 0], stops[stops > 0]
    return path


def _segment(
    model: PieceModel, codes: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the id of the piece ending at each character, or -1. Words are deduplicated before the search."""
    hashes = SubstringHashes(codes)
    bounds = _find_word_boundaries(model, codes, hashes, text_bounds)
    starts, lengths = bounds[:-1], np.diff(bounds)
    # Long strings can be crafted to collide under a polynomial hash, so long words are not deduplicated.
    groups = group_hashes(
        np.where(
            lengths > _LONG_WORD_LENGTH,
            combine_hashes(starts.view(np.uint64), 1),
            hashes(starts, bounds[1:]),
        )
    )
    distinct = np.sort(groups.firsts)
    distinct = distinct[np.argsort(lengths[distinct], kind="stable")]
    piece_ids = np.empty(len(codes), np.int32)
    for first, stop in pairwise(
        find_run_boundaries(
            lengths[distinct], np.cumsum(lengths[distinct]) // _CHARACTERS_PER_SEARCH
        )
    ):
        batch = starts[distinct[first:stop]]
        length = lengths[distinct[first]]
        piece_ids[batch + np.arange(length)[:, None]] = _viterbi_search(
            model, _build_lattice(model, hashes, batch, length)
        )
    return piece_ids[concat_ranges(groups.spread(starts[groups.firsts]), lengths)]


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as a list of piece ids."""
    normalized = [model.normalizer.normalize(text) for text in as_strings(texts)]
    codes = code_points("".join(normalized))
    text_bounds = offsets([len(text) for text in normalized])
    ids_by_position = _segment(model, codes, text_bounds)
    positions = np.flatnonzero(ids_by_position >= 0)
    ids = ids_by_position[positions]
    widths = np.ones(len(positions), np.int64)
    piece_bounds = np.searchsorted(positions, text_bounds)
    unknown_idx = np.flatnonzero(ids == model.unknown)
    if len(model.byte_ids):
        unknown_codes = codes[positions[unknown_idx]]
        widths[unknown_idx] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, unknown_codes, "right"
        )
        ids = np.repeat(ids, widths)
        utf8_bytes = unknown_codes.tobytes().decode("utf-32-le").encode()
        ids[ids == model.unknown] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    else:
        widths[
            np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], piece_bounds)
        ] = 0
        ids = np.repeat(ids, widths)
    return pa.ListArray.from_arrays(
        offsets(widths)[piece_bounds].astype(np.int32), ids, mask=texts.is_null()
    )


def decode_ids(model: PieceModel, ids: pa.Array) -> pa.Array:
    """Decode each list of piece ids to text."""
    texts = []
    for start in range(0, len(ids), _ROWS_PER_DECODE):
        batch = ids.slice(start, _ROWS_PER_DECODE)
        flat = batch.flatten().fill_null(-1).to_numpy()
        surfaces = model.surfaces.take(
            np.where((flat >= 0) & (flat < len(model.surfaces)), flat, model.unknown)
        )
        bounds = offsets(batch.value_lengths().fill_null(0).to_numpy()).astype(np.int32)
        texts += as_strings(
            pc.binary_join(pa.ListArray.from_arrays(bounds, surfaces), b"")
        )
    dummy_prefix = " " if model.adds_space else ""
    null_mask = ids.is_null().to_numpy(zero_copy_only=False)
    return pa.array(
        [text.removeprefix(dummy_prefix) for text in texts], pa.string(), mask=null_mask
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, into: str = "piece_ids"
) -> DataFrame:
    """Add a column with the piece ids of each full `text`, without BOS or EOS tokens.

    The ids match SentencePiece's own output. Out-of-vocabulary characters fall back to byte pieces, or to the unknown
    piece if the model has no byte fallback. Null text returns null and empty text returns an empty array. Rows are
    encoded independently, so duplicate rows get the same ids. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return map_chunks(
            texts, lambda chunk: encode_texts(broadcast_model.value, chunk)
        )

    return docs.withColumn(into, evaluate_once(encode("text")))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids", into: str = "text"
) -> DataFrame:
    """Add a column with the text decoded from the piece ids in `ids_col`.

    For a model with byte fallback and no normalisation, this reproduces the original text, except that U+2581 (the
    SentencePiece space marker) decodes to a space. Null returns null and an empty array returns an empty string.
    Control pieces are skipped, null and invalid ids decode as the unknown piece, and malformed bytes become U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return decode_ids(broadcast_model.value, piece_ids)

    return df.withColumn(into, decode(ids_col))
