"""Facets over the structured fields of the document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.plans import facets
from reviewloom.queries.common import read_documents


def facet_sql(
    rows: str,
    field: str,
    size: int,
    metrics: str = "",
    order: str = "doc_count DESC",
    by: str = "",
) -> str:
    """Build SQL for the top `size` values of a field, with their rank and the row count of the remaining values."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""
SELECT *, coalesce(sum(doc_count) FILTER (rank > {size}) OVER ({partition_clause}), 0)::BIGINT AS sum_other_doc_count
FROM (
    SELECT *, row_number() OVER ({partition_clause} ORDER BY {order}, {field})::INT AS rank
    FROM (
        SELECT {by and by + ","} {field}, count(*) AS doc_count, {metrics}
        FROM {rows} WHERE {field} IS NOT NULL GROUP BY ALL))
QUALIFY rank <= {size}
"""


RATING_METRICS_SQL = """
count(rating) AS rating_count, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating,
coalesce(sum(rating), 0)::BIGINT AS sum_rating
"""


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and sum of the collection's ratings."""
    return facets.rating_stats(read_documents(spark, data_dir))


RATING_STATS_SQL = f"SELECT {RATING_METRICS_SQL} FROM review_docs"


def rating_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents for each of the five lowest rating values."""
    return facets.rating_facet(read_documents(spark, data_dir))


RATING_FACET_SQL = f"SELECT * EXCLUDE (rank) FROM ({facet_sql('review_docs', 'rating', 5, order='rating')})"


def brand_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 most reviewed brands with their average rating."""
    return facets.brand_facet(read_documents(spark, data_dir))


BRAND_FACET_SQL = facet_sql(
    "review_docs", "brand_name", 15, "avg(rating) AS average_rating"
)


def skin_type_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most common skin types with their average rating and recommendation rate."""
    return facets.skin_type_facet(read_documents(spark, data_dir))


SKIN_TYPE_FACET_SQL = facet_sql(
    "review_docs",
    "skin_type",
    10,
    "avg(rating) AS average_rating, avg(is_recommended) AS recommendation_rate",
)


def product_name_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most reviewed exact product names, excluding names over the keyword length limit."""
    return facets.product_name_facet(read_documents(spark, data_dir))


PRODUCT_NAME_FACET_SQL = f"""
SELECT *, (SELECT count(*) FROM review_docs WHERE length(product_name) > 256) AS ignored_doc_count
FROM ({facet_sql("(FROM review_docs WHERE length(product_name) <= 256)", "product_name", 10)})
"""


def rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the low and high rating buckets."""
    return facets.rating_buckets(read_documents(spark, data_dir))


RATING_BUCKETS_SQL = """
SELECT 'low_rating_reviews' AS bucket, count(*) AS doc_count FROM review_docs WHERE rating <= 2
UNION ALL SELECT 'high_rating_reviews', count(*) FROM review_docs WHERE rating >= 5
"""
