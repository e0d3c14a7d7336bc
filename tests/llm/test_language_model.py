"""Test the distributed language model against a reference implementation built on Python counters."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewloom.llm.language_model import score_documents
from tests.llm.corpora import (
    ascii_lower,
    make_corpus,
    edge_case_texts,
    split,
    with_colliding_columns,
)


def extract_ngram_events(text):
    """Return each token's (context, n-gram) pairs for orders 1 to 3."""
    tokens = [0, 0, *split(ascii_lower(text)), 1]
    return [
        [
            (("context", *tokens[i - n : i]), ("ngram", *tokens[i - n : i + 1]))
            for n in range(3)
        ]
        for i in range(2, len(tokens))
    ]


def tally(text):
    return Counter(
        key for event in extract_ngram_events(text) for pair in event for key in pair
    )


def train_reference_model(training_texts):
    """Fit a deleted interpolation model with exact expectation-maximisation and return a text scoring function."""
    counts = sum(map(tally, training_texts), Counter())
    vocab_size = sum(key[0] == "ngram" and len(key) == 2 for key in counts)

    def estimate_probs(event, excluded_counts):
        pairs = [
            (
                counts[context] - excluded_counts[context],
                counts[ngram] - excluded_counts[ngram],
            )
            for context, ngram in event
        ]
        pairs = [
            (context_count, ngram_count)
            for context_count, ngram_count in pairs
            if context_count
        ]
        bucket = (len(pairs), pairs[-1][0].bit_length() if pairs else 0)
        return bucket, (
            1 / (vocab_size + 1),
            *(ngram_count / context_count for context_count, ngram_count in pairs),
        )

    held_out = defaultdict(Counter)
    bucket_weights = {}
    for text in training_texts:
        doc_counts = tally(text)
        for bucket, probs in (
            estimate_probs(event, doc_counts) for event in extract_ngram_events(text)
        ):
            held_out[bucket][probs] += 1
    for bucket, observations in held_out.items():
        weights = [1.0] * (bucket[0] + 1)
        for _ in range(150):
            expected_counts = [1.0] * len(weights)
            for probs, frequency in observations.items():
                total = sum(w * p for w, p in zip(weights, probs))
                expected_counts = [
                    e + frequency * w * p / total
                    for e, w, p in zip(expected_counts, weights, probs)
                ]
            weights = [e / sum(expected_counts) for e in expected_counts]
        bucket_weights[bucket] = weights

    def score(text):
        unigram_counts = [counts[event[0][1]] for event in extract_ngram_events(text)]
        base_score = sum(
            math.log10((c + 0.5) / (counts["context",] + 0.5 * (vocab_size + 1)))
            for c in unigram_counts
        )
        interpolated_score = 0.0
        for bucket, probs in (
            estimate_probs(event, Counter()) for event in extract_ngram_events(text)
        ):
            weights = bucket_weights.get(bucket, [1 / len(probs)] * len(probs))
            interpolated_score += math.log10(sum(w * p for w, p in zip(weights, probs)))
        return (
            len(unigram_counts),
            sum(c > 0 for c in unigram_counts),
            counts["context",],
            base_score,
            interpolated_score,
        )

    return score


def generate_markov_text(rng):
    """Generate text from a second-order Markov chain in which most words are determined by the previous two."""
    words = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(5, 60)):
        words.append(
            (words[-1] + 3 * words[-2]) % 12
            if rng.random() < 0.8
            else rng.randrange(40)
        )
    return " ".join(f"W{word}" for word in words)


def test_scores_match_reference_model_and_beat_unigram_baseline(spark, as_if_large):
    rng = random.Random(1)
    texts = [generate_markov_text(rng) for _ in range(150)]
    reference_model = train_reference_model(
        [text for doc_id, text in enumerate(texts) if doc_id % 5]
    )
    scored_rows = score_documents(
        make_corpus(spark, enumerate(texts)),
        F.col("doc_id") % 5 == 0,
        bytes_per_chunk=2000,
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        *counts, base_score, interpolated_score = reference_model(texts[row.doc_id])
        assert [row.n_tokens, row.n_known, row.train_tokens] == counts
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(interpolated_score, rel=0.02)
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_scores_every_edge_case_row(spark):
    texts = edge_case_texts()
    reference_model = train_reference_model(
        [text for doc_id, text in texts if doc_id is None or doc_id < 5]
    )
    scored_rows = score_documents(
        with_colliding_columns(make_corpus(spark, texts)), F.col("doc_id") >= 5
    ).collect()
    assert Counter((row.doc_id, *row[2:5]) for row in scored_rows) == Counter(
        (n, *reference_model(text)[:3]) for n, text in texts
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_handles_empty_training_set_and_empty_corpus(spark):
    (row,) = score_documents(
        make_corpus(spark, [(1, "a b")]), F.lit(True), order=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert (
        score_documents(make_corpus(spark, []), F.lit(False), order=2).collect() == []
    )
