"""Tests for substring deduplication, checked against a brute-force index of all sliding windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewloom.llm.arrays import combine_hashes
from reviewloom.llm.recompression import compute_window_anchors, recompress
from reviewloom.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    generate_text,
    split,
    with_colliding_columns,
)


def brute_force_dedup(texts, width):
    def sliding_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in texts:
        for window in sliding_windows(split(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = Counter()
    for doc_id, text in texts:
        words = split(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        results[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(w for i, w in enumerate(words) if i not in removed_indices),
        ] += 1
    return results


def summarize_results(rows):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split(row.text))) for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=9), st.integers(1, 12)),
        max_size=8,
    ),
    st.integers(1, 50),
)
def test_equal_windows_get_equal_anchors(phrases, width):
    words = [word for phrase, repeats in phrases for word in phrase * repeats]
    words = [*words, 7, *words[3:], 8, 9, *words[:-2]]
    starts = np.arange(max(len(words) - width + 1, 0))
    anchors = compute_window_anchors(
        combine_hashes(np.array(words, np.uint64), 1), starts, width
    )
    anchor_by_window = {}
    assert all(
        anchor_by_window.setdefault(tuple(words[i : i + width]), anchor) == anchor
        for i, anchor in enumerate(anchors)
    )


def test_recompression_shortens_text_and_adjacent_windows_share_anchors():
    word_hashes = combine_hashes(np.arange(20_000, dtype=np.uint64), 1)
    assert len(recompress(word_hashes)[-1].names) < 0.35 * len(word_hashes)
    assert len(
        set(
            compute_window_anchors(
                word_hashes, np.arange(len(word_hashes) - 49), 50
            ).tolist()
        )
    ) < 0.1 * len(word_hashes)


@pytest.mark.parametrize("width", [3, 50])
def test_span_removal_matches_brute_force(spark, as_if_large, width):
    rng = random.Random(width)
    passages = [generate_text(rng, n).split() for n in (49, 50, 51, 120, 300)] + [
        ["ha"] * 90,
        ["tick", "tock"] * 70,
    ]

    def sample_span():
        words = rng.choice(passages)
        start = rng.choice([0, 0, rng.randrange(len(words))])
        return " ".join(words[start : rng.choice([None, start + 50, start + 75])])

    texts = [
        (
            rng.randrange(-50, 400),
            "\n".join(
                rng.choice([sample_span(), generate_text(rng, 30)])
                for _ in range(rng.randrange(5))
            ),
        )
        for _ in range(200)
    ]
    assert summarize_results(
        remove_repeated_spans(make_corpus(spark, texts), width).collect()
    ) == brute_force_dedup(texts, width)


def test_edge_case_rows_and_whitespace(spark):
    passage = generate_text(random.Random(5), 50)
    texts = [
        *edge_case_texts(),
        (10, f"  {passage}\n"),
        (11, f"one\n\ntwo {passage.replace(' ', '  ')}\tthree four "),
    ]
    rows = remove_repeated_spans(
        with_colliding_columns(make_corpus(spark, texts))
    ).collect()
    assert summarize_results(rows) == brute_force_dedup(texts, 50)
    text_by_id = {row.doc_id: row.text for row in rows}
    assert [text_by_id[doc_id] for doc_id in (1, 2, 10, 11)] == [
        None,
        "",
        f"  {passage}\n",
        "one\n\ntwo three four",
    ]
    assert_colliding_columns_preserved(rows)


def test_empty_corpus(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).collect() == []
