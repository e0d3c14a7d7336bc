"""Significant terms in positive and negative reviews, and detection of the boilerplate that would distort them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.passages import RUN_LENGTH, mask_repeats
from reviewloom.operators.significance import distinctive_terms
from reviewloom.plans.analysis import materialize_terms
from reviewloom.plans.facets import RATING_BUCKETS, Buckets, explode_rating_buckets
from reviewloom.plans.sums import LOW_RATING


def repeated_passages(
    docs: DataFrame,
    field: str = "review_text",
    buckets: Buckets = RATING_BUCKETS,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Mask duplicate passages per rating bucket, returning each document's masked term count and remaining terms."""
    bucketed_docs = materialize_terms(
        explode_rating_buckets(docs, buckets), field, ["review_id", "bucket"]
    ).where(F.size("terms") > 0)
    return mask_repeats(bucketed_docs, "review_id", ["bucket"], run_length).select(
        "review_id",
        "bucket",
        F.size("terms").alias("term_count"),
        (F.size("terms") - F.size("kept")).alias("masked_count"),
        F.array_join("kept", " ").alias("kept_terms"),
    )


def significant_terms(
    docs: DataFrame,
    field: str = "review_text",
    buckets: Buckets = RATING_BUCKETS,
    size: int = 20,
    ignore_repeats: bool = True,
    ratings: DataFrame | None = None,
) -> DataFrame:
    """Return the `size` most significant terms for each rating bucket, relative to the whole collection.

    With `ignore_repeats`, only the first occurrence of a duplicate passage counts in each bucket. Pass document
    counts pre-aggregated by rating as `ratings` to avoid recomputing the collection and bucket sizes.
    """
    analysed = materialize_terms(docs, field, ["review_id", "rating"])
    bucketed_docs = explode_rating_buckets(analysed, buckets)
    deduplicated_terms = None
    if ignore_repeats:
        deduplicated_terms = mask_repeats(
            bucketed_docs, "review_id", ["bucket"]
        ).selectExpr("bucket", "kept AS terms")
    doc_counts = (
        None if ratings is None else (explode_rating_buckets(ratings, buckets), ratings)
    )
    return distinctive_terms(
        bucketed_docs,
        analysed,
        "bucket",
        size,
        evidence=deduplicated_terms,
        tallies=doc_counts,
    )


def brand_complaint_terms(
    docs: DataFrame, max_rating: int = LOW_RATING, size: int = 20
) -> DataFrame:
    """Return the `size` most significant terms in each brand's low-rated reviews, relative to all low-rated reviews."""
    complaints = materialize_terms(
        docs.where(F.col("rating") <= max_rating), "review_text", ["brand_name"]
    )
    return distinctive_terms(
        complaints.where(F.col("brand_name").isNotNull()),
        complaints,
        "brand_name",
        size,
    )
