"""Topic modelling of reviews with latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Every pass of variational inference reads all reviews. Each task computes expected topic counts for its tokens
with NumPy, and Spark aggregates those counts per term. MLlib's LDA processes one review at a time, which makes a
full pass several times more expensive on texts this short.

Terms are hashed into a fixed number of buckets, so no term is dropped, no vocabulary is collected, and the
model size is bounded regardless of the corpus.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.ranking import top_k
from reviewloom.plans.analysis import get_terms_column
from reviewloom.schemas import DOUBLE, INT, LONG, schema_of
from reviewloom.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

# The `topic_id` assigned to reviews with no terms.
NO_TOPIC = 0

NUM_HASH_BUCKETS = 2**18

# Terms in more than this fraction of the reviews are down-weighted, to almost zero if they occur in every review.
COMMON_TERM_FRACTION = 0.1

# The Dirichlet prior on a review's topic distribution. Values below 1 favour reviews with few topics.
DOC_TOPIC_PRIOR = 0.25

# A review's topic distribution is updated until no topic's proportion changes by more than this.
DOC_TOPIC_TOLERANCE = 0.01


@dataclass(frozen=True)
class _TopicModel:
    """LDA parameters. `rows` maps each hash bucket to its row in the term `weights` and term-topic `counts`."""

    rows: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def share_out(
        self, buckets: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Run the E-step on a batch of reviews, soft-assigning each token to topics.

        Returns each token's row and weighted topic assignments, each review's topic counts, and the log likelihood.
        """
        rows = self.rows[buckets.flatten().to_numpy()]
        lengths = buckets.value_lengths().to_numpy()
        term_probs = self.counts[rows] / (self.counts.sum(axis=0) + 1e-12) + 1e-12
        weights = self.weights[rows]
        doc_indices = np.repeat(np.arange(len(buckets)), lengths)
        assignments = np.empty_like(term_probs)
        topic_counts = np.zeros((len(buckets), term_probs.shape[1]), np.float32)
        active = lengths > 0
        while active.any():
            token_indices = np.flatnonzero(active[doc_indices])
            active_lengths = lengths[active]
            gamma = topic_counts[active] + DOC_TOPIC_PRIOR
            # A fast, close approximation of exp(digamma(gamma)).
            phi = term_probs[token_indices] * np.repeat(
                (gamma + 0.56) * np.exp(-1 / gamma), active_lengths, axis=0
            )
            phi *= (weights[token_indices] / np.einsum("ij->i", phi))[:, None]
            assignments[token_indices], topic_counts[active] = phi, np.add.reduceat(
                phi, np.cumsum(active_lengths) - active_lengths
            )
            active[active] = (
                np.abs(topic_counts[active] + DOC_TOPIC_PRIOR - gamma).max(axis=1)
                > DOC_TOPIC_TOLERANCE * active_lengths
            )
        topic_probs = (topic_counts + DOC_TOPIC_PRIOR) / (
            topic_counts + DOC_TOPIC_PRIOR
        ).sum(axis=1, keepdims=True)
        return (
            rows,
            assignments,
            topic_counts,
            weights
            @ np.log(
                np.einsum("ij,ij->i", term_probs, topic_probs[doc_indices]), dtype=float
            ),
        )


def _hash_bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), NUM_HASH_BUCKETS).cast("int")


def review_topics(
    docs: DataFrame,
    k: int = 12,
    terms_per_topic: int = 10,
    tolerance: float = 0.005,
    seed: int = 7,
) -> DataFrame:
    """Fit `k` topics and return each topic's top terms, review count and rating statistics.

    Every review is counted once, under its dominant topic. Reviews with no terms get a separate row with `topic_id` 0.
    Training stops when a pass improves the per-token log likelihood by less than both `tolerance` and the previous
    pass's improvement.
    """
    spark = docs.sparkSession
    analysed = docs.select(
        "rating", "is_recommended", get_terms_column(docs, "review_text").alias("terms")
    )
    analysed = materialize_to_parquet(
        analysed.withColumn("slots", F.transform("terms", _hash_bucket))
    )
    model_bc = _fit_topics(analysed.select("slots"), k, tolerance, seed)

    @F.arrow_udf(INT)
    def get_dominant_topic(buckets: pa.Array) -> pa.Array:
        _, _, topic_counts, _ = model_bc.value.share_out(buckets)
        return pa.array(
            np.where(
                buckets.value_lengths(), topic_counts.argmax(axis=1) + 1, NO_TOPIC
            ),
            pa.int32(),
        )

    topic_stats = analysed.groupBy(get_dominant_topic("slots").alias("topic_id")).agg(
        F.count("*").alias("doc_count"),
        F.avg("rating").alias("mean_rating"),
        F.avg("is_recommended").alias("recommendation_rate"),
    )
    return (
        _top_topic_terms(analysed, model_bc, terms_per_topic)
        .join(topic_stats, "topic_id", "full")
        .fillna({"doc_count": 0})
    )


def _fit_topics(
    reviews: DataFrame, k: int, tolerance: float, seed: int
) -> Broadcast[_TopicModel]:
    bucket_counts = (
        reviews.select(F.explode(F.array_distinct("slots")).alias("slot"))
        .groupBy("slot")
        .count()
    )
    buckets, doc_freqs = (
        column.to_numpy() for column in bucket_counts.toArrow().sort_by("slot").columns
    )
    rows = np.zeros(NUM_HASH_BUCKETS, np.int32)
    rows[buckets] = np.arange(len(buckets))
    weights = (
        np.minimum(
            np.log(doc_freqs / (reviews.count() + 1)) / math.log(COMMON_TERM_FRACTION),
            1,
        )
        ** 2
    )
    counts = np.random.default_rng(seed).gamma(1.0, size=(len(buckets), k))
    model = _TopicModel(rows, weights.astype(np.float32), counts.astype(np.float32))

    broadcast = reviews.sparkSession.sparkContext.broadcast
    history = []
    while len(buckets) and (
        len(history) < 4
        or history[-1] - history[-2] > max(min(tolerance, history[-2] - history[-3]), 0)
    ):
        model_bc = broadcast(model)
        counts, log_likelihood = _compute_expected_counts(reviews, model_bc, k)
        model_bc.destroy()
        model = replace(model, counts=counts)
        history = [*history, log_likelihood]
    log.info("Themes settled after %d passes", len(history))
    return broadcast(model)


def _compute_expected_counts(
    reviews: DataFrame, model_bc: Broadcast[_TopicModel], k: int
) -> tuple[np.ndarray, float]:
    """Run one pass over the reviews and return the expected term-topic counts and the per-token log likelihood."""
    schema = schema_of(row=LONG, fit=DOUBLE, **{f"topic_{i}": DOUBLE for i in range(k)})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals, log_likelihood = np.zeros(model_bc.value.counts.shape[::-1]), 0.0
        for batch in batches:
            rows, assignments, _, batch_log_likelihood = model_bc.value.share_out(
                batch["slots"]
            )
            totals += [
                np.bincount(rows, topic_weights, totals.shape[1])
                for topic_weights in assignments.T
            ]
            log_likelihood += batch_log_likelihood
        (nonzero_rows,) = totals.any(axis=0).nonzero()
        yield pa.record_batch(
            [
                nonzero_rows,
                log_likelihood * (np.arange(len(nonzero_rows)) == 0),
                *totals[:, nonzero_rows],
            ],
            schema.names,
        )

    aggregated = (
        reviews.mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*schema.names[1:])
        .toArrow()
        .sort_by("row")
    )
    counts = np.column_stack(aggregated.columns[2:])
    return counts.astype(np.float32), aggregated[1].to_numpy().sum() / counts.sum()


def _top_topic_terms(
    analysed: DataFrame, model_bc: Broadcast[_TopicModel], terms_per_topic: int
) -> DataFrame:
    """Label each topic with its top terms, ranked by frequency and exclusivity to the topic."""

    @F.arrow_udf("array<float>")
    def compute_exclusivity(buckets: pa.Array) -> pa.Array:
        rows = model_bc.value.rows[buckets.to_numpy()]
        counts = model_bc.value.counts[rows]
        topic_probs = counts / (counts.sum(axis=1, keepdims=True) + 1e-12)
        return pa.array(
            list(topic_probs**2 * model_bc.value.weights[rows, None]),
            pa.list_(pa.float32()),
        )

    term_counts = (
        analysed.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    scored = term_counts.select(
        "term",
        "count",
        F.posexplode_outer(compute_exclusivity(_hash_bucket(F.col("term")))),
    )
    top_terms = top_k(
        scored,
        [F.desc(F.col("count") * F.col("col")), "term"],
        terms_per_topic,
        ["pos"],
    )
    topic_label = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], " "
    )
    return top_terms.groupBy((F.col("pos") + 1).alias("topic_id")).agg(
        topic_label.alias("leading_terms")
    )
