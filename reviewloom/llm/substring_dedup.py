"""Substring deduplication: remove passages that already appear in an earlier document.

Recompression assigns each word window an anchor symbol, shared by identical windows. Consecutive windows with the same
anchor are merged into a span, and only these spans are shuffled: about one row per fifteen words. An anchor found in
multiple documents marks a candidate duplicate. Most candidates are verified by comparing the whole span with the
anchor's earliest span; the rest, near the ends of a repeated passage, are verified window by window. Both checks
compare 128-bit fingerprints. There are no false negatives, and pairs of occurrences are never generated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reviewloom.llm.arrays import offsets, concat_ranges, find_run_boundaries
from reviewloom.llm.recompression import compute_window_anchors
from reviewloom.llm.tables import (
    unused_column_name,
    stored,
    limit_arrow_batch_size,
    with_derived_columns,
    with_lookup_columns,
)
from reviewloom.llm.texts import as_bytes, iter_chunks, hash_words
from reviewloom.operators.joins import salted_join

WINDOW_WORDS = 50

# Ids are not necessarily unique, so a text is keyed by both its id and its hash.
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_FINGERPRINT_COLUMNS = ["high", "low"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, stop int, high long, low long"
_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")


class _HashedCorpus:
    """The concatenated word hashes of a batch of documents."""

    def __init__(self, docs: pa.RecordBatch) -> None:
        self.docs = docs
        self.words, self.lengths = hash_words(
            [text.split() for text in as_bytes(docs["text"])]
        )
        self.starts = offsets(self.lengths)[:-1]

    def spans(
        self, doc_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.RecordBatch:
        """Return one row per word range, with its document-relative offsets and its fingerprint."""
        span_views = map(
            memoryview(self.words).__getitem__,
            map(slice, starts.tolist(), stops.tolist()),
        )
        fingerprints = np.frombuffer(
            b"".join(map(xxh3_128_digest, span_views)), np.int64
        )
        return pa.record_batch(
            {
                **{
                    name: self.docs[name].take(doc_indices)
                    for name in _TEXT_KEY_COLUMNS
                },
                "start": (starts - self.starts[doc_indices]).astype(np.int32),
                "stop": (stops - self.starts[doc_indices]).astype(np.int32),
                "high": fingerprints[::2],
                "low": fingerprints[1::2],
            }
        )


def _extract_anchor_spans(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for corpus in map(_HashedCorpus, iter_chunks(batches)):
        window_counts = np.maximum(corpus.lengths - window_size + 1, 0)
        window_starts = concat_ranges(corpus.starts, window_counts)
        doc_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        anchors = compute_window_anchors(corpus.words, window_starts, window_size)
        bounds = find_run_boundaries(anchors, doc_indices)
        first, last = bounds[:-1], bounds[1:] - 1
        anchor_spans = corpus.spans(
            doc_indices[first], window_starts[first], window_starts[last] + window_size
        )
        yield anchor_spans.append_column(
            "anchor", pa.array(anchors[first].view(np.int64))
        )


def _fingerprint_windows(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    for corpus in map(_HashedCorpus, iter_chunks(batches)):
        span_lists = corpus.docs["spans"]
        doc_indices = np.repeat(np.arange(len(span_lists)), span_lists.value_lengths())
        starts, stops = (field.to_numpy() for field in span_lists.flatten().flatten())
        window_counts = stops - starts - window_size + 1
        window_starts = concat_ranges(
            corpus.starts[doc_indices] + starts, window_counts
        )
        yield corpus.spans(
            np.repeat(doc_indices, window_counts),
            window_starts,
            window_starts + window_size,
        )


def _collect_spans_per_text(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    )


def _find_shared_spans(
    spans: DataFrame, key_cols: list[str], *extra_aggs: str
) -> DataFrame:
    """Return spans whose key occurs in multiple documents, with the minimum id (`first_id`) and `extra_aggs` per key."""
    agg_exprs = ["min(doc_id) AS first_id", "max(doc_id) AS last_id", *extra_aggs]
    shared_keys_df = (
        spans.groupBy(*key_cols)
        .agg(*map(F.expr, agg_exprs))
        .where("first_id < last_id")
        .drop("last_id")
    )
    return salted_join(spans, stored(shared_keys_df), key_cols)


def find_repeated_spans(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Find spans covered by `window_size`-word windows that also appear in a document with a smaller id.

    Returns `doc_id`, `text_hash` (the text's xxhash64) and `spans` for each text with at least one repeated span. Each
    span has 0-based word offsets `start` (inclusive) and `stop` (exclusive). Spans are sorted and may overlap.
    """
    if window_size < 1:
        raise ValueError("window must be at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    ).dropna()
    anchor_spans_df = stored(
        texts.mapInArrow(
            lambda batches: _extract_anchor_spans(batches, window_size),
            f"{_SPAN_SCHEMA}, anchor long",
        )
    )
    first_span_aggs = [
        f"min_by({name}, doc_id) AS first_{name}" for name in _FINGERPRINT_COLUMNS
    ]
    candidates_df = _find_shared_spans(
        anchor_spans_df,
        ["anchor"],
        *first_span_aggs,
        "min(high) < max(high) OR min(low) < max(low) AS varies",
    )
    is_duplicate_expr = (
        "doc_id > first_id AND high = first_high AND low = first_low AS copied"
    )
    candidates_df = stored(
        candidates_df.selectExpr(
            *_TEXT_KEY_COLUMNS, "start", "stop", "varies", is_duplicate_expr
        ).where("copied OR varies")
    )

    unverified_df = texts.join(
        stored(_collect_spans_per_text(candidates_df.where("NOT copied"))),
        _TEXT_KEY_COLUMNS,
    )
    windows_df = stored(
        unverified_df.mapInArrow(
            lambda batches: _fingerprint_windows(batches, window_size), _SPAN_SCHEMA
        )
    )
    duplicates_df = (
        _find_shared_spans(windows_df, _FINGERPRINT_COLUMNS)
        .where("doc_id > first_id")
        .select(*_TEXT_KEY_COLUMNS, "start", "stop")
    )
    return stored(
        _collect_spans_per_text(
            duplicates_df.union(
                candidates_df.where("copied").select(*duplicates_df.columns)
            )
        )
    )


def _remove_spans(text: bytes, spans: pa.StructArray | None) -> tuple[bytes, int, int]:
    if spans is None:
        return text, len(text.split()), 0
    tokens = _WORD_WITH_TRAILING_SPACE.findall(text)
    start_counts, stop_counts = (
        np.bincount(field, minlength=len(tokens) + 1) for field in spans.flatten()
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    return (
        b"".join(compress(tokens, keep_mask.tolist())).rstrip(),
        len(tokens),
        len(tokens) - int(keep_mask.sum()),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(text, text_spans.values)
        for text, text_spans in zip(as_bytes(texts), spans)
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )


def remove_repeated_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the `find_repeated_spans` matches from `text`, and add `n_words` (before removal) and `n_removed`.

    Windows are matched against the original input. Texts without repeated spans are unchanged; in the others, every
    remaining word except the last keeps its trailing whitespace. Rows are kept even if all their words are removed,
    and texts are searched in full regardless of length.

    A null text stays null and has zero words. Spans are not deduplicated within a text or between rows with the same
    id, including duplicate rows. Rows with a null id are excluded from matching. Empty input returns no rows.
    """
    spans = unused_column_name(docs, "spans")
    join_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64("text"),
    }
    joined_df = with_lookup_columns(
        docs,
        find_repeated_spans(docs, window_size),
        join_keys,
        lambda row: {spans: row["spans"]},
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "text binary, n_words long, n_removed long"
    )
    return with_derived_columns(
        joined_df,
        remove_spans_udf("text", spans),
        lambda result: {
            "text": F.when(F.col("text").isNotNull(), result["text"].cast("string")),
            "n_words": result["n_words"],
            "n_removed": result["n_removed"],
        },
    ).drop(spans)
