"""Score documents using an n-gram language model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each order. The
weights are bucketed by the longest context seen in training and the log2 of its count. They are fitted by
expectation-maximisation on leave-one-out counts, excluding each training document in turn.

The n-gram table is as large as the corpus, so it is never collected or broadcast. The corpus is split into chunks; each
chunk sends its distinct n-grams and their counts up an aggregation tree and receives the corpus-wide totals. This
limits skew: no task sees more than a few thousand entries for one n-gram, however frequent it is. N-grams are keyed by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.arrays import (
    HashGroups,
    combine_hashes,
    group_hashes,
    offsets,
    find_run_boundaries,
)
from reviewloom.llm.key_totals import read_totals, aggregate_key_counts
from reviewloom.llm.tables import stored
from reviewloom.llm.texts import as_bytes, iter_chunks, hash_words
from reviewloom.operators.layout import shuffle_partitions

MAX_ORDER = 3
BYTES_PER_CHUNK = 4 << 20
TOKENS_PER_SHARD = 1 << 20

_END_TOKEN = b""
_QUANTIZATION_LEVELS = 64
_EM_TOLERANCE = 1e-7

_CHUNK_SCHEMA = "ids array<long>, trained array<boolean>, lengths array<long>, vocabulary binary, codes binary, learned long"
_CELL_SCHEMA = "cell long, bucket long, tokens long, shares array<double>"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _TrainingTotals:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


def _encode_chunks(
    batches: Iterable[pa.RecordBatch], bytes_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, with its tokens dictionary-encoded, byte-shuffled and compressed."""
    for docs in iter_chunks(batches, bytes_per_chunk):
        tokens, lengths = hash_words(
            [[*text.lower().split(), _END_TOKEN] for text in as_bytes(docs["text"])]
        )
        train_mask = docs["trained"].to_numpy(zero_copy_only=False)
        groups = group_hashes(tokens)
        frequency_order = np.argsort(-np.diff(groups.bounds), kind="stable")
        byte_planes = (
            groups.spread(np.argsort(frequency_order).astype(np.uint32))
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        yield pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "trained": [train_mask],
                "lengths": [lengths],
                "vocabulary": [groups.keys[frequency_order].tobytes()],
                "codes": [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)],
                "learned": [lengths[train_mask].sum()],
            }
        )


class _TokenChunk:
    """A decoded chunk, holding the concatenated tokens of its documents."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.ids = row["ids"][0].values
        self.trained = row["trained"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = offsets(self.lengths)[:-1]
        self.in_training = np.repeat(self.trained, self.lengths)
        byte_planes = np.frombuffer(
            pa.decompress(row["codes"][0].as_buffer(), 4 * self.lengths.sum(), "zstd"),
            np.uint8,
        )
        codes = byte_planes.reshape(4, -1).T.ravel().view(np.uint32)
        self.tokens = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)[codes]

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> HashGroups:
        """Return the n-grams ending at each token, grouped by hash."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = combine_hashes(self.preceding(keys, 0), self.tokens)
        return group_hashes(keys)

    def counts(
        self, replies: pa.Table, totals: _TrainingTotals, leave_one_out: bool
    ) -> list[np.ndarray]:
        """Return each token's n-gram training count per order, excluding its own document if `leave_one_out`."""
        counts = []
        for order in range(1, pc.max(replies["order"]).as_py() + 1):
            groups = self.ngrams(order)
            ngram_totals = read_totals(
                replies.filter(pc.field("order") == order),
                np.min_scalar_type(totals.tokens),
            )
            ngram_counts = groups.spread(ngram_totals.astype(np.int64))
            if leave_one_out:
                doc_offsets = np.repeat(self.starts, self.lengths)[groups.order]
                run_lengths = np.diff(
                    find_run_boundaries(
                        np.repeat(groups.keys, np.diff(groups.bounds)), doc_offsets
                    )
                )
                ngram_counts[groups.order] -= (
                    np.repeat(run_lengths, run_lengths) * self.in_training[groups.order]
                )
            counts.append(ngram_counts)
        return counts

    def estimates(
        self, counts: list[np.ndarray], totals: _TrainingTotals, leave_one_out: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and probabilities, with one row for the uniform distribution and one per order."""
        context_counts = totals.tokens - np.repeat(
            self.lengths * (self.trained & leave_one_out), self.lengths
        )
        buckets = np.zeros(len(context_counts), np.int64)
        estimates = np.full(
            (len(counts) + 1, len(context_counts)), 1 / (totals.vocabulary + 1)
        )
        for order, ngram_counts in enumerate(counts, start=1):
            estimates[order] = ngram_counts / np.maximum(context_counts, 1)
            buckets = np.where(
                context_counts > 0,
                order * _QUANTIZATION_LEVELS + np.frexp(context_counts)[1] - 1,
                buckets,
            )
            context_counts = self.preceding(
                ngram_counts, totals.documents - leave_one_out
            )
        return buckets, estimates


def _count_ngrams(
    chunks: DataFrame, order: int, num_shards: int, count_type: np.dtype
) -> DataFrame:
    """For each chunk and shard, return the training counts of the chunk's distinct n-grams in key order."""

    def count_keys(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        chunk = _TokenChunk(row)
        groups = chunk.ngrams(order)
        return groups.keys, groups.sum(chunk.in_training)

    return aggregate_key_counts(chunks, count_keys, num_shards, count_type).withColumn(
        "order", F.lit(order)
    )


def _aggregate_held_out_cells(
    row: pa.Table, replies: pa.Table, totals: _TrainingTotals
) -> pa.Table:
    """Aggregate training tokens into cells keyed by bucket and the quantized log2 of each leave-one-out estimate."""
    chunk = _TokenChunk(row)
    buckets, estimates = chunk.estimates(
        chunk.counts(replies, totals, True), totals, True
    )
    buckets, estimates = buckets[chunk.in_training], estimates[:, chunk.in_training]
    cell_keys = buckets
    for estimate in estimates[1:]:
        cell_keys = cell_keys * 2 * _QUANTIZATION_LEVELS + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    groups = group_hashes(combine_hashes(cell_keys.view(np.uint64), 0))
    group_ids = groups.spread(np.arange(len(groups.keys)))
    estimates /= estimates.sum(axis=0)
    shares = np.column_stack([np.bincount(group_ids, share) for share in estimates])
    return pa.table(
        {
            "cell": cell_keys[groups.firsts],
            "bucket": buckets[groups.firsts],
            "tokens": np.diff(groups.bounds),
            "shares": pa.array(list(shares), pa.list_(pa.float64())),
        }
    )


def fit_mixture_weights(
    buckets: np.ndarray, token_counts: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, returning a row per component and a column per bucket.

    Column i of `estimates` represents `token_counts[i]` tokens and may be scaled by any factor. Each component whose
    context was seen gets a pseudocount of one, so its weight is never zero and an empty bucket has uniform weights.
    """
    num_components = len(estimates)
    active_mask = (
        np.arange(num_components)[:, None]
        <= np.arange(num_components * _QUANTIZATION_LEVELS) // _QUANTIZATION_LEVELS
    )
    weights = active_mask / active_mask.sum(axis=0)
    previous_objective = -np.inf
    while True:
        joint = weights[:, buckets] * estimates
        marginal = joint.sum(axis=0)
        objective = token_counts @ np.log(marginal) + np.log(weights[active_mask]).sum()
        if objective - previous_objective <= _EM_TOLERANCE * (token_counts.sum() + 1):
            return weights
        expected_counts = active_mask + np.array(
            [
                np.bincount(
                    buckets, row * token_counts / marginal, active_mask.shape[1]
                )
                for row in joint
            ]
        )
        weights = expected_counts / expected_counts.sum(axis=0)
        previous_objective = objective


def _fit_interpolation_weights(cells: DataFrame, order: int) -> np.ndarray:
    """Fit the weights on the driver. With at most 64 levels per estimate and bucket, the cell count is bounded."""
    share_sums = [
        F.sum(F.col("shares")[index]).alias(f"share_{index}")
        for index in range(order + 1)
    ]
    cell_totals = stored(
        cells.groupBy("cell", "bucket").agg(
            F.sum("tokens").alias("tokens"), *share_sums
        )
    )
    _, buckets, token_counts, *estimates = (
        column.to_numpy() for column in cell_totals.toArrow().sort_by("cell").columns
    )
    return fit_mixture_weights(buckets, token_counts, np.array(estimates))


def _score_chunk(
    row: pa.Table, replies: pa.Table, totals: _TrainingTotals, weights: np.ndarray
) -> pa.Table:
    chunk = _TokenChunk(row)
    counts = chunk.counts(replies, totals, False)
    buckets, estimates = chunk.estimates(counts, totals, False)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    unigram_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    return pa.table(
        {
            "doc_id": chunk.ids,
            "held_out": ~chunk.trained,
            "n_tokens": chunk.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, chunk.starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_probs), chunk.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), chunk.starts),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    bytes_per_chunk: int = BYTES_PER_CHUNK,
) -> DataFrame:
    """Train a model on the documents that are not `held_out`, and use it to score every document.

    Tokens are a text's words, with ASCII letters lowercased, plus an end token. Returns a row per input row: `doc_id`,
    `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability under
    an add-half smoothed unigram model), `score` (log10 probability under the interpolated model) and `perplexity`.
    All out-of-vocabulary words share one vocabulary entry.

    A null or empty text contains only the end token, and texts are never truncated. Null `held_out` means false.
    Ids are passed through, so they may be null or non-unique; duplicate rows are each counted and scored.
    Other columns are ignored. Without training data both scores are 0, and empty input produces no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        (~held_out.eqNullSafe(True)).alias("trained"),
    )
    chunks = texts.mapInArrow(
        lambda batches: _encode_chunks(batches, bytes_per_chunk), _CHUNK_SCHEMA
    )
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    size_exprs = [
        "size(filter(trained, flag -> flag))",
        "learned",
        "aggregate(lengths, 0L, (sum, n) -> sum + n)",
    ]
    num_train_docs, num_train_tokens, total_tokens = chunks.selectExpr(
        *(f"coalesce(sum({size}), 0)" for size in size_exprs)
    ).first()

    num_shards = max(shuffle_partitions(docs), -(-total_tokens // TOKENS_PER_SHARD))
    replies_by_order = [
        _count_ngrams(chunks, n, num_shards, np.min_scalar_type(num_train_tokens))
        for n in range(1, order + 1)
    ]
    totals = _TrainingTotals(
        num_train_docs,
        num_train_tokens,
        replies_by_order[0].agg(F.sum("distinct_keys")).first()[0] or 0,
    )

    cogrouped = chunks.groupBy("chunk").cogroup(
        reduce(DataFrame.union, replies_by_order).groupBy("sender")
    )
    weights = _fit_interpolation_weights(
        cogrouped.applyInArrow(
            lambda row, replies: _aggregate_held_out_cells(row, replies, totals),
            _CELL_SCHEMA,
        ),
        order,
    )
    return cogrouped.applyInArrow(
        lambda row, replies: _score_chunk(row, replies, totals, weights), _SCORE_SCHEMA
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(num_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
