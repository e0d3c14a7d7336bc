"""Term vectors built from co-occurrence counts, used to expand the hand-written cohort queries.

A term's vector is its positive pointwise mutual information (PPMI) with its context terms, which finds much the same
neighbours as word2vec (Levy, Goldberg and Dagan, 2015). Unlike word2vec it is count-based, so it is deterministic
and loses no accuracy when run on many partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.scores import score_desc
from reviewloom.functions.text import ENGLISH, stem_tokens
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.ranking import top_k
from reviewloom.plans.cohorts import COHORT_FIELD, SKIN_CONCERNS, cohort_terms
from reviewloom.schemas import TEXT, schema_of
from reviewloom.scratch import materialize_to_parquet, checkpoint
from reviewloom.session import literal_table

# Raising context counts to this power reduces PMI's bias toward rare contexts.
CONTEXT_SMOOTHING = 0.75


def build_term_vectors(
    texts: DataFrame, vocabulary: DataFrame, window_size: int
) -> DataFrame:
    """Build sparse, L2-normalised PPMI vectors for the `vocabulary` terms from the `terms` arrays in `texts`.

    Returns `term`, `context` and `weight`.
    """
    offsets = [offset for offset in range(-window_size, window_size + 1) if offset]
    pairs = (
        texts.select("terms", F.posexplode("terms").alias("place", "term"))
        .withColumn("offset", F.explode(F.lit(offsets)))
        .groupBy(
            "term", F.get("terms", F.col("place") + F.col("offset")).alias("context")
        )
        .count()
    )
    term_counts = checkpoint_and_measure(vocabulary.select("term", "occurrences"))
    pairs = lookup_join(pairs, term_counts, ["term"])
    pairs = lookup_join(
        pairs,
        term_counts.select("term AS context", "occurrences AS context_occurrences"),
        ["context"],
    )
    context_total = term_counts.frame.agg(
        F.sum(F.pow("occurrences", CONTEXT_SMOOTHING))
    ).scalar()
    expected_count = (
        len(offsets)
        * F.col("occurrences")
        * F.pow("context_occurrences", CONTEXT_SMOOTHING)
        / context_total
    )
    pmi = pairs.select(
        "term", "context", F.log(F.col("count") / expected_count).alias("weight")
    )
    vectors = checkpoint(pmi.where(F.col("weight") > 0))
    norms = vectors.groupBy("term").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    return lookup_join(vectors, norms, ["term"]).selectExpr(
        "term", "context", "weight / length AS weight"
    )


def _cohort_lifts(texts: DataFrame, queries: Mapping[str, list[str]]) -> DataFrame:
    """Compute `lift` per `cohort` and `term`: the smoothed ratio of observed to expected cohort reviews with the term."""
    membership = [
        F.arrays_overlap("terms", F.lit(terms).cast("array<string>")).cast("int")
        for terms in queries.values()
    ]
    flagged = texts.select(
        F.array_distinct("terms").alias("terms"), F.array(*membership).alias("joins")
    )
    base_rates = flagged.agg(
        *(F.avg(F.col("joins")[i]) for i in range(len(queries)))
    ).first()
    lifts = [
        (F.sum(F.col("joins")[i]) + 1) / (F.count("*") * base_rate + 1)
        for i, base_rate in enumerate(base_rates)
    ]
    per_term = (
        flagged.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(F.array(*lifts).alias("lifts"))
    )
    return per_term.select(
        "term",
        F.explode(F.map_from_arrays(F.lit(list(queries)), "lifts")).alias(
            "cohort", "lift"
        ),
    )


def suggest_cohort_terms(
    docs: DataFrame,
    cohorts: Mapping[str, str] = SKIN_CONCERNS,
    size: int = 10,
    window_size: int = 2,
    min_occurrences: int = 5,
) -> DataFrame:
    """Suggest up to `size` terms per cohort that are semantically close to its query rather than another cohort's.

    All skin concerns appear in similar contexts, so similarity alone cannot distinguish them. It is multiplied
    by the term's `lift` in the cohort's reviews when that is above 1. Existing query terms are excluded, and each
    term is suggested for at most one cohort, since shared terms would merge the cohorts.

    Returns `cohort`, `term`, its most frequent surface form `word`, the query's `nearest_term`, their cosine
    `similarity`, `lift`, the `margin` of the combined score over the next best cohort, `occurrences`, and `rank`
    by margin.
    """
    spark = docs.sparkSession
    words = docs.select(ENGLISH.words(F.col(COHORT_FIELD)).alias("words"))
    texts = materialize_to_parquet(
        words.withColumn("terms", stem_tokens(F.col("words")))
    )
    most_frequent_word = F.min_by("word", F.struct(-F.col("count"), "word")).alias(
        "word"
    )
    vocabulary = checkpoint(
        texts.select(F.inline(F.arrays_zip("words", "terms")).alias("word", "term"))
        .groupBy("term", "word")
        .count()
        .groupBy("term")
        .agg(most_frequent_word, F.sum("count").alias("occurrences"))
        .where(F.col("occurrences") >= min_occurrences)
    )
    vectors = build_term_vectors(texts, vocabulary, window_size)

    terms_by_cohort = cohort_terms(spark, cohorts)
    query_rows = sorted(
        {(cohort, term) for cohort, terms in terms_by_cohort.items() for term in terms}
    )
    queries = F.broadcast(
        literal_table(spark, query_rows, schema_of(cohort=TEXT, term=TEXT))
    )
    seeds = vectors.join(queries, "term").selectExpr(
        "cohort", "term AS seed", "context", "weight AS seed_weight"
    )
    relevance = F.col("similarity") * F.greatest("lift", F.lit(1.0))
    relevance_window = Window.partitionBy("term").orderBy(relevance.desc())
    candidates = (
        lookup_join(vectors, seeds, ["context"])
        .groupBy("cohort", "term", "seed")
        .agg(F.sum(F.col("weight") * F.col("seed_weight")).alias("cosine"))
        .groupBy("cohort", "term")
        .agg(
            F.max_by("seed", F.struct("cosine", "seed")).alias("nearest_term"),
            F.max("cosine").alias("similarity"),
        )
        .join(queries, "term", "anti")
        .join(_cohort_lifts(texts, terms_by_cohort), ["cohort", "term"])
        .withColumn(
            "margin", relevance - F.lead(relevance, 1, 0.0).over(relevance_window)
        )
        .withColumn("is_nearest", F.row_number().over(relevance_window) == 1)
        .where("is_nearest AND margin > 0")
        .join(vocabulary, "term")
        .select(
            "cohort",
            "term",
            "word",
            "nearest_term",
            "similarity",
            "lift",
            "margin",
            "occurrences",
        )
    )
    return top_k(candidates, [score_desc("margin"), "term"], size, ["cohort"])
