"""Full-text search with BM25 ranking, for a single query or a table of saved searches."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.predicates import in_range
from reviewloom.functions.scores import (
    score_desc,
    inverse_document_frequency,
    bm25_term_frequency,
)
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.ranking import (
    window_group_limit_threshold,
    rank_large_groups,
    top_k,
)
from reviewloom.plans.analysis import (
    ANALYZERS,
    SEARCH_FIELDS,
    explode_field_terms,
    get_terms_column,
)
from reviewloom.plans.sums import (
    roll_up_sums,
    mean_rating,
    recommendation_rate,
    review_sums,
)
from reviewloom.plans.text_index import (
    FIELD_TERM_KEYS,
    TextIndex,
    count_terms,
    index_documents,
)
from reviewloom.scratch import checkpoint_with_metrics

# The report's default search: query text, result size and the fields displayed for each hit.
DEFAULT_QUERY = "sensitive skin irritation"
DEFAULT_SIZE = 10
DISPLAY_FIELDS = (
    "product_name",
    "brand_name",
    "rating",
    "skin_type",
    "review_title",
    "review_text",
)

# Maximum number of query terms to inline in the plan as a filter that is pushed down to the scan.
MAX_FILTER_TERMS = 1000


def best_matches(
    docs: DataFrame, query: str, field: str = "review_text", k: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the `review_id`, `rank` and `score` of the top `k` documents for a query, without using an index.

    A single pass reduces each document to its length and query term frequencies. No shuffle is needed.
    """
    (query_terms,) = ANALYZERS[field].query_terms(docs.sparkSession, [query])
    query_term_counts = Counter(query_terms)
    freq_columns = [f"freq_{i}" for i in range(len(query_term_counts))]
    doc_length = F.size("terms")
    has_terms = F.col("length") > 0
    term_counts, corpus_stats = checkpoint_with_metrics(
        docs.select("review_id", get_terms_column(docs, field).alias("terms")).select(
            "review_id",
            doc_length.alias("length"),
            *(
                (doc_length - F.size(F.array_remove("terms", term))).alias(name)
                for name, term in zip(freq_columns, query_term_counts)
            ),
        ),
        doc_count=F.count_if(has_terms),
        mean_length=F.avg(F.when(has_terms, F.col("length"))),
        **{name: F.count_if(F.col(name) > 0) for name in freq_columns},
    )
    doc_count, mean_length, *doc_freqs = (
        F.lit(corpus_stats[name])
        for name in ("doc_count", "mean_length", *freq_columns)
    )

    score = F.lit(0.0)
    for name, query_freq, doc_freq in zip(
        freq_columns, query_term_counts.values(), doc_freqs
    ):
        weight = query_freq * inverse_document_frequency(doc_freq, doc_count)
        score += weight * bm25_term_frequency(F.col(name), F.col("length"), mean_length)
    hits = (
        term_counts.where(has_terms)
        .select("review_id", score.alias("score"))
        .where(F.col("score") > 0)
    )
    return top_k(hits, [score_desc("score"), "review_id"], k).select(
        "review_id", "rank", "score"
    )


def with_document_fields(
    top_hits: DataFrame, docs: DataFrame, display_fields: Sequence[str] = DISPLAY_FIELDS
) -> DataFrame:
    """Join document fields onto the top-k hits, broadcasting the hits to avoid shuffling the text."""
    joined = docs.select("review_id", *display_fields).join(
        F.broadcast(top_hits), "review_id"
    )
    return joined.select(*top_hits.columns, *display_fields)


def ranked_search(
    docs: DataFrame,
    query: str = DEFAULT_QUERY,
    field: str = "review_text",
    k: int = DEFAULT_SIZE,
    display_fields: Sequence[str] = DISPLAY_FIELDS,
) -> DataFrame:
    """Return the top `k` documents for a query, with their `rank`, `score` and `display_fields`."""
    return with_document_fields(
        best_matches(docs, query, field, k), docs, display_fields
    )


def _within_rating_bounds() -> Column:
    return in_range(F.col("rating"), F.col("min_rating"), F.col("max_rating"))


class SavedSearches:
    """A table of search requests, analysed once so that it can be run against documents, an index or a stream.

    A request with an unknown field, or whose query has no terms, matches nothing.
    """

    def __init__(self, requests: DataFrame) -> None:
        self.requests = requests
        term_exprs = [
            F.when(F.col("search_field") == field, analyzer.terms(F.col("query_text")))
            for field, analyzer in ANALYZERS.items()
        ]
        with_defaults = requests.fillna({"result_size": DEFAULT_SIZE})
        request_columns = [
            "request_id",
            "search_field",
            "result_size",
            "min_rating",
            "max_rating",
        ]
        terms = count_terms(
            with_defaults.withColumn("terms", F.sort_array(F.coalesce(*term_exprs))),
            request_columns,
        )
        self.terms = checkpoint_and_measure(
            terms.withColumnRenamed("term_freq", "repeats")
        )

    def matches(self, docs: DataFrame, doc_columns: Sequence[str]) -> DataFrame:
        """Return `request_id` and `doc_columns` for each hit, once per matching term.

        `doc_columns` must include `rating`.
        """
        doc_terms = explode_field_terms(docs, SEARCH_FIELDS, doc_columns).select(
            *doc_columns,
            "search_field",
            F.explode(F.array_distinct("terms")).alias("term"),
        )
        return (
            lookup_join(doc_terms, self.terms, FIELD_TERM_KEYS)
            .where(_within_rating_bounds())
            .select("request_id", *doc_columns)
        )

    def search(self, docs: DataFrame) -> DataFrame:
        """Index `docs` on the query terms only and return each request's top hits, as in `search_index`."""
        return self._rank(index_documents(docs, vocabulary=self._vocabulary()))

    def search_index(self, index: TextIndex) -> DataFrame:
        """Return each request's top hits within its rating bounds: `request_id`, `review_id`, `rank` and `score`."""
        vocabulary = self._vocabulary()
        return self._rank(
            index if vocabulary is None else index.restricted_to(vocabulary)
        )

    def stats(self, docs: DataFrame) -> DataFrame:
        """Return the count, mean rating, recommendation rate and top category of all hits for each request."""
        hits = self.matches(
            docs, ["review_id", "rating", "is_recommended", "secondary_category"]
        ).distinct()
        sort_key = F.struct(
            (-F.col("review_count")).alias("minus_count"), "secondary_category"
        )
        top_category = F.min(
            F.when(F.col("secondary_category").isNotNull(), sort_key)
        ).alias("leader")
        totals = roll_up_sums(
            review_sums(hits, "request_id", "secondary_category"),
            ["request_id"],
            top_category,
        )
        return self.requests.join(totals, "request_id", "left").select(
            "request_id",
            F.coalesce("review_count", F.lit(0)).alias("doc_count"),
            mean_rating("avg_rating"),
            recommendation_rate(),
            F.col("leader.secondary_category").alias("top_category"),
            F.coalesce(-F.col("leader.minus_count"), F.lit(0)).alias(
                "top_category_count"
            ),
        )

    def _vocabulary(self) -> list[str] | None:
        if self.terms.row_count > MAX_FILTER_TERMS:
            return None
        return sorted({row.term for row in self.terms.frame.select("term").collect()})

    def _rank(self, index: TextIndex) -> DataFrame:
        field_stats = (
            index.lengths.where(F.col("doc_length") > 0)
            .groupBy("search_field")
            .agg(
                F.count("*").alias("doc_count"),
                F.avg("doc_length").alias("mean_length"),
            )
        )
        weights = (
            self.terms.frame.where(F.col("result_size") > 0)
            .join(index.frequencies, FIELD_TERM_KEYS)
            .join(F.broadcast(field_stats), "search_field")
            .withColumn(
                "weight",
                F.col("repeats")
                * inverse_document_frequency(F.col("doc_freq"), F.col("doc_count")),
            )
        )
        bm25_tf = bm25_term_frequency(
            F.col("term_freq"), F.col("doc_length"), F.col("mean_length")
        )
        weights = checkpoint_and_measure(weights)

        def score_hits(request_filter: Column) -> DataFrame:
            return (
                lookup_join(
                    index.postings, weights.where(request_filter), FIELD_TERM_KEYS
                )
                .where(_within_rating_bounds())
                .groupBy("request_id", "result_size", "review_id")
                .agg(F.sum(F.col("weight") * bm25_tf).alias("score"))
            )

        # Rank very large requests separately with a parallel sort, so the window group limit still prunes the rest.
        result_size = F.col("result_size")
        order_by = [score_desc("score"), "review_id"]
        exceeds_threshold = result_size > window_group_limit_threshold(index.postings)
        group_limit, has_large_requests = weights.frame.agg(
            F.max(F.when(~exceeds_threshold, result_size)), F.bool_or(exceeds_threshold)
        ).first()
        ranked = top_k(
            score_hits(~exceeds_threshold), order_by, group_limit or 1, ["request_id"]
        )
        if has_large_requests:
            ranked = ranked.unionByName(
                rank_large_groups(
                    score_hits(exceeds_threshold), ["request_id"], order_by
                )
            )
        return ranked.where(F.col("rank") <= result_size).select(
            "request_id", "review_id", "rank", "score"
        )
