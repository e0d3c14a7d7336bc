"""Data profiling queries and rating statistics by segment, product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.plans import cleaning, products, profile, segments
from reviewloom.queries.common import (
    read_documents,
    read_ingredient_mentions,
    read_products,
    read_reviews,
)
from reviewloom.queries.tables import CLEANED_TABLES_SQL
from reviewloom.sources.inputs import read_table

OUTCOMES_SQL = "count(*) AS review_count, avg(rating) AS mean_rating, avg(is_recommended) AS recommendation_rate"
RELIABILITY_SQL = "avg(rating) * log10(count(*) + 1) AS reliability_score"


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, products, brands and missing ingredient lists, and report the review date range."""
    return profile.dataset_profile(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


DATASET_PROFILE_SQL = f"""{CLEANED_TABLES_SQL}, skincare AS (FROM products WHERE primary_category = 'Skincare')
SELECT count(*) AS review_rows, count(DISTINCT product_id) AS reviewed_products,
    (SELECT count(*) FROM products) AS catalogue_product_rows,
    (SELECT count(*) FROM skincare) AS catalogue_skincare_product_rows,
    (SELECT count(DISTINCT product_id) FROM reviews JOIN skincare USING (product_id)) AS reviewed_skincare_products,
    (SELECT count(DISTINCT brand_name) FROM products) AS brand_count,
    min(submission_time) AS first_review_date, max(submission_time) AS last_review_date,
    CASE WHEN EXISTS (FROM products) THEN (SELECT count(*) FROM skincare WHERE ingredients IS NULL) END
        AS skincare_products_missing_ingredients
FROM reviews
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per star rating."""
    return profile.rating_distribution(read_reviews(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""{CLEANED_TABLES_SQL}
SELECT rating, count(*) AS review_count, row_number() OVER (ORDER BY rating NULLS FIRST)::INT AS rank
FROM reviews GROUP BY 1
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ratings, plus the recommendation rate and mean feedback count."""
    return profile.rating_summary(read_reviews(spark, data_dir))


RATING_SUMMARY_SQL = f"""{CLEANED_TABLES_SQL}, steps AS (
    SELECT rating::DOUBLE AS value, count(*) AS n, lag(rating) OVER (ORDER BY rating) AS previous,
        sum(count(*)) OVER (ORDER BY rating) AS running, sum(count(*)) OVER () / 2 AS half
    FROM reviews WHERE rating IS NOT NULL GROUP BY rating
)
SELECT count(*) AS review_count, avg(rating) AS mean_rating,
    (SELECT coalesce(previous + (half - running + n) * (value - previous) / n, value)
     FROM steps WHERE running >= half ORDER BY value LIMIT 1) AS median_rating,
    stddev_pop(rating) AS rating_stddev, var_pop(rating) AS rating_variance,
    avg(is_recommended) AS recommendation_rate, avg(total_feedback_count) AS mean_feedback_count
FROM reviews
"""


def skin_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per skin type, largest group first."""
    return profile.skin_type_distribution(read_reviews(spark, data_dir))


SKIN_TYPE_DISTRIBUTION_SQL = f"""{CLEANED_TABLES_SQL}
SELECT skin_type, count(*) AS review_count, row_number() OVER (ORDER BY count(*) DESC, skin_type)::INT AS rank
FROM reviews GROUP BY 1
"""


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating, helpfulness and feedback count for each skin type."""
    return profile.approx_quantiles(read_reviews(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product and text counts per source file and overall, to profile a large load cheaply."""
    reviews = cleaning.typed_reviews(
        read_table(spark, data_dir, "raw_reviews"), ["source_file"]
    )
    return profile.approx_distinct_profile(reviews)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating, recommendation and feedback metrics by skin type and product category."""
    return segments.segment_profile(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


SEGMENT_METRICS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT skin_type, secondary_category, {OUTCOMES_SQL},
    sum(total_pos_feedback_count) / nullif(sum(total_feedback_count), 0) AS positive_feedback_ratio
FROM reviews JOIN products USING (product_id) GROUP BY ALL HAVING review_count >= 100
"""
SEGMENT_PROFILE_SQL = f"""
SELECT *, row_number() OVER (
    PARTITION BY skin_type ORDER BY mean_rating DESC NULLS LAST, secondary_category NULLS FIRST)::INT AS rank
FROM ({SEGMENT_METRICS_SQL})
"""


def rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot segment recommendation rates to one row per category and one column per skin type."""
    return segments.rate_matrix(segment_profile(spark, data_dir))


RATE_MATRIX_SQL = f"""
SELECT secondary_category,
    max(recommendation_rate) FILTER (skin_type = 'combination') AS rate_combination,
    max(recommendation_rate) FILTER (skin_type = 'dry') AS rate_dry,
    max(recommendation_rate) FILTER (skin_type = 'normal') AS rate_normal,
    max(recommendation_rate) FILTER (skin_type = 'oily') AS rate_oily,
    max(recommendation_rate) FILTER (skin_type = 'unknown') AS rate_unknown,
    count(recommendation_rate) FILTER (skin_type IN {segments.SKIN_TYPES})::INT AS cell_count
FROM ({SEGMENT_METRICS_SQL}) WHERE secondary_category IS NOT NULL GROUP BY 1
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products, ranked by mean rating weighted by log review count."""
    return products.top_products(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


TOP_PRODUCTS_SQL = f"""{CLEANED_TABLES_SQL}, scored AS (
    SELECT product_id, product_name, brand_name, secondary_category, {OUTCOMES_SQL}, {RELIABILITY_SQL}
    FROM reviews JOIN products USING (product_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(reliability_score, 6) DESC NULLS LAST, product_id,
    product_name NULLS FIRST, brand_name NULLS FIRST, secondary_category NULLS FIRST)::INT AS rank, *
FROM scored WHERE review_count >= 50 QUALIFY rank <= 25
"""


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by reliability score for each skin type and category."""
    return segments.top_products_by_segment(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


TOP_PRODUCTS_BY_SEGMENT_SQL = f"""{CLEANED_TABLES_SQL}, scored AS (
    SELECT skin_type, secondary_category, product_id, {OUTCOMES_SQL}, {RELIABILITY_SQL}
    FROM reviews JOIN products USING (product_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY skin_type, secondary_category
    ORDER BY round(reliability_score, 6) DESC NULLS LAST, product_id)::INT AS rank
FROM scored WHERE review_count >= 20 QUALIFY rank <= 5
"""


def highlight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review metrics by skin type and product highlight tag, such as 'For Dry Skin'."""
    tags = cleaning.highlight_tags(read_products(spark, data_dir))
    return segments.outcomes_by_skin_type(
        tags, "highlight", read_reviews(spark, data_dir)
    )


HIGHLIGHT_OUTCOMES_SQL = f"""{CLEANED_TABLES_SQL}, tags AS (
    SELECT DISTINCT product_id, unnest(regexp_extract_all(highlights, '''.*?''|".*?"'))[2:-2] AS highlight FROM products
)
SELECT highlight, skin_type, count(DISTINCT product_id) AS product_count, {OUTCOMES_SQL},
    any_value(overall) AS skin_type_mean_rating
FROM tags JOIN (SELECT *, avg(rating) OVER (PARTITION BY skin_type) AS overall FROM reviews) USING (product_id)
GROUP BY 1, 2 HAVING review_count >= 100
"""


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review metrics and ingredient counts for each catalogue row, alongside the retailer's own metrics."""
    tables = (
        read_reviews(spark, data_dir),
        read_products(spark, data_dir),
        read_ingredient_mentions(spark, data_dir),
    )
    return products.product_scorecard(*tables)


PRODUCT_SCORECARD_SQL = f"""{CLEANED_TABLES_SQL}, figures AS (
    SELECT product_id, {OUTCOMES_SQL}, {RELIABILITY_SQL},
        count(*) FILTER (rating >= 4 AND is_recommended = 0 OR rating <= 2 AND is_recommended = 1) AS contradictory
    FROM reviews GROUP BY 1
)
SELECT product_id, product_name, brand_name, product_rating, product_review_count,
    coalesce(review_count, 0) AS review_count, mean_rating, recommendation_rate, reliability_score,
    coalesce(contradictory, 0) AS contradictory_reviews,
    (SELECT count(*) FROM contents WHERE contents.product_id = products.product_id) AS ingredient_count
FROM products LEFT JOIN figures USING (product_id)
"""


def price_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate likes and ratings by product category and price band."""
    return products.price_popularity(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


PRICE_POPULARITY_SQL = f"""{CLEANED_TABLES_SQL}, figures AS (
    SELECT product_id, count(*) AS n, sum(rating) AS stars, count(rating) AS rated FROM reviews GROUP BY 1
)
SELECT secondary_category, floor(price_usd / 25) * 25 AS price_band, count(*) AS product_rows,
    median(loves_count::DOUBLE) AS median_loves, coalesce(sum(n), 0)::BIGINT AS review_count,
    sum(stars) / nullif(sum(rated), 0) AS mean_rating
FROM products LEFT JOIN figures USING (product_id) GROUP BY 1, 2
"""


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up document counts and ratings across the three category levels."""
    return products.category_rollup(read_documents(spark, data_dir))


CATEGORY_ROLLUP_SQL = """
SELECT (3 - bit_count(grouping(primary_category, secondary_category, tertiary_category)))::INT AS depth,
    primary_category, secondary_category, tertiary_category, count(*) AS doc_count,
    count(DISTINCT product_id) AS product_count, avg(rating) AS mean_rating,
    avg(is_recommended) AS recommendation_rate
FROM review_docs GROUP BY ROLLUP (primary_category, secondary_category, tertiary_category) HAVING doc_count > 0
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly mean rating and cumulative reliability score."""
    return products.monthly_rating_trend(read_documents(spark, data_dir))


MONTHLY_RATING_TREND_SQL = """
SELECT DISTINCT product_id, month_start,
    count(*) OVER this_month AS doc_count, avg(rating) OVER this_month AS mean_rating,
    count(*) OVER so_far AS running_doc_count, avg(rating) OVER so_far AS running_mean_rating,
    running_mean_rating * log10(running_doc_count + 1) AS reliability_score
FROM (SELECT *, date_trunc('month', submission_time)::DATE AS month_start FROM review_docs)
WHERE product_id IS NOT NULL AND month_start IS NOT NULL
WINDOW this_month AS (PARTITION BY product_id, month_start), so_far AS (PARTITION BY product_id ORDER BY month_start)
"""


def helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's most helpful favourable and critical review, ranked by the Wilson score lower bound."""
    return products.helpful_reviews(read_documents(spark, data_dir))


HELPFUL_REVIEWS_SQL = """
SELECT product_id, side, count(*) OVER (PARTITION BY product_id, side) AS candidate_count, review_id,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS score,
    rating, total_feedback_count, total_pos_feedback_count, review_title, review_text
FROM (
    SELECT *, CASE WHEN rating >= 4 THEN 'favourable' WHEN rating <= 2 THEN 'critical' END AS side,
        total_feedback_count::DOUBLE AS n, total_pos_feedback_count / n AS p, 1.96::DOUBLE AS z
    FROM review_docs WHERE total_pos_feedback_count BETWEEN 1 AND total_feedback_count)
WHERE side IS NOT NULL AND product_id IS NOT NULL AND review_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, side ORDER BY round(score, 6) DESC, review_id) = 1
"""
