"""Facets and statistics over the structured fields of the document collection.

Each function accepts either the documents or the output of `preaggregate_counts` for the fields it reads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.predicates import in_range
from reviewloom.functions.text import MAX_KEYWORD_LENGTH, keyword_value
from reviewloom.operators.facets import (
    field_stats,
    label_rows,
    stack_metrics,
    terms_facet,
)
from reviewloom.operators.tallies import count_of, count_rows, mean_of

Buckets = Mapping[str, tuple[int | None, int | None]]

# Named rating ranges as inclusive (min, max) bounds; None means unbounded.
RATING_BUCKETS: Buckets = {
    "low_rating_reviews": (None, 2),
    "high_rating_reviews": (5, None),
}


def _bucket_conditions(buckets: Buckets) -> dict[str, Column]:
    return {
        name: in_range(F.col("rating"), *bounds) for name, bounds in buckets.items()
    }


def explode_rating_buckets(
    docs: DataFrame, buckets: Buckets = RATING_BUCKETS
) -> DataFrame:
    """Return one row per document and matching rating `bucket`."""
    return label_rows(docs, "bucket", _bucket_conditions(buckets))


def rating_buckets(docs: DataFrame, buckets: Buckets = RATING_BUCKETS) -> DataFrame:
    """Count the documents in each named rating range."""
    conditions = _bucket_conditions(buckets).items()
    counts = {
        name: [count_rows(docs, condition).alias("doc_count")]
        for name, condition in conditions
    }
    return stack_metrics(docs, "bucket", counts)


def rating_stats(docs: DataFrame) -> DataFrame:
    """Return one row with the count, min, max, mean and sum of the ratings."""
    return docs.agg(*field_stats(F.col("rating"), "rating", docs))


def rating_facet(docs: DataFrame, size: int = 5) -> DataFrame:
    """Count the documents for each of the `size` lowest ratings."""
    return terms_facet(docs, "rating", size, order=["rating"]).drop("rank")


def brand_facet(docs: DataFrame, size: int = 15) -> DataFrame:
    """Return the `size` most reviewed brands with their average rating."""
    return terms_facet(
        docs,
        "brand_name",
        size,
        [mean_of(docs, F.col("rating")).alias("average_rating")],
    )


def skin_type_facet(docs: DataFrame, size: int = 10) -> DataFrame:
    """Return the `size` most common skin types with their average rating and recommendation rate."""
    metrics = [
        mean_of(docs, F.col("rating")).alias("average_rating"),
        mean_of(docs, F.col("is_recommended")).alias("recommendation_rate"),
    ]
    return terms_facet(docs, "skin_type", size, metrics)


def product_name_facet(
    docs: DataFrame, size: int = 10, max_length: int = MAX_KEYWORD_LENGTH
) -> DataFrame:
    """Return the `size` most reviewed exact product names and the count of documents ignored for overlong names."""
    keyword = keyword_value(F.col("product_name"), max_length)
    ignored_count = docs.agg(
        count_of(docs, F.col("product_name")) - count_of(docs, keyword)
    )
    facet = terms_facet(docs.withColumn("product_name", keyword), "product_name", size)
    return facet.withColumn("ignored_doc_count", ignored_count.scalar())
