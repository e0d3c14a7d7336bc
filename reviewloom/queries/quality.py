"""Data quality checks: duplicates, missing values, inconsistencies, and rows dropped by cleaning or joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.plans import quality
from reviewloom.plans.cleaning import staged_name
from reviewloom.plans.staging import stage_reviews
from reviewloom.queries.common import read_products, read_reviews
from reviewloom.queries.tables import (
    CLEANED_TABLES_SQL,
    DELIVERED_RECORDS_SQL,
    NUMBERED_REVIEWS_SQL,
    REVIEW_RECORDS_SQL,
    integer_sql,
    number_sql,
    trimmed_sql,
)
from reviewloom.schemas import DOUBLE, INT, PRODUCTS, REVIEWS
from reviewloom.sources.inputs import read_table


def valid_date_sql(text: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd date, returning NULL if it is invalid."""
    matches_format = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d')"
    return f"CASE WHEN {matches_format} AND {text} > '0001' THEN TRY_CAST({text} AS DATE) END"


def duplicate_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate reviews, excluding the first occurrence of each."""
    return quality.duplicate_review_count(read_reviews(spark, data_dir))


DUPLICATE_REVIEW_COUNT_SQL = f"""{CLEANED_TABLES_SQL}
SELECT (SELECT count(*) FROM reviews) - count(*) AS exact_duplicate_review_rows
FROM (SELECT DISTINCT * EXCLUDE (source_file, source_row_number) FROM reviews)
"""


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate reviews, distinguishing records ingested twice from reviews posted twice."""
    return quality.duplicate_review_groups(read_table(spark, data_dir, "raw_reviews"))


DUPLICATE_REVIEW_GROUPS_SQL = f"""
SELECT min(review_id) AS first_review_id, max(review_id) AS last_review_id, product_id, count(*) AS copies,
    count(DISTINCT (source_file, source_row_number)) AS source_records
FROM ({NUMBERED_REVIEWS_SQL}) GROUP BY {", ".join(REVIEWS.names[1:])} HAVING copies > 1
"""


def rating_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rating inflation, and count the ratings that contradict their recommendation flag."""
    return quality.rating_noise(read_reviews(spark, data_dir))


RATING_NOISE_SQL = f"""{CLEANED_TABLES_SQL}
SELECT count(*) AS review_count,
    sum((rating = 5) IS TRUE)::BIGINT AS five_star_reviews,
    sum((rating >= 4) IS TRUE)::BIGINT AS four_or_five_star_reviews,
    sum((rating <= 2) IS TRUE)::BIGINT AS one_or_two_star_reviews,
    sum((rating >= 4 AND is_recommended = 0) IS TRUE)::BIGINT AS high_rating_not_recommended_rows,
    sum((rating <= 2 AND is_recommended = 1) IS TRUE)::BIGINT AS low_rating_recommended_rows
FROM reviews
"""


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values of the optional review fields."""
    return quality.missingness(read_reviews(spark, data_dir))


MISSINGNESS_SQL = CLEANED_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{field}' AS field_name, sum({field} IS NULL)::BIGINT AS missing_count, count(*) AS total_rows"
    " FROM (SELECT * REPLACE (nullif(skin_type, 'unknown') AS skin_type) FROM reviews)"
    for field in quality.OPTIONAL_FIELDS
)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values dropped, nulled or truncated during cleaning, per numeric field."""
    return quality.cleaning_losses(
        *(read_table(spark, data_dir, name) for name in ("raw_reviews", "raw_products"))
    )


def _losses_sql(table: str, column: str, cleaned_expr: str) -> str:
    count_exprs = ", ".join(
        f"count(*) FILTER (fate = '{outcome}') AS {outcome}"
        for outcome in quality.CLEANING_OUTCOMES
    )
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {count_exprs} FROM (
    SELECT CASE
        WHEN {trimmed_sql("product_id_raw")} IS NULL THEN 'dropped_rows'
        WHEN {trimmed_sql(column)} IS NULL THEN 'missing_values'
        WHEN {cleaned_expr} IS NULL THEN 'unreadable_values'
        WHEN {cleaned_expr} <> {number_sql(column)} THEN 'truncated_values'
        ELSE 'intact_values' END AS fate
    FROM {table})
"""


CLEANING_LOSSES_SQL = " UNION ALL ".join(
    _losses_sql(table, staged_name(field.name), cast_sql(staged_name(field.name)))
    for table, schema in [("raw_reviews", REVIEWS), ("raw_products", PRODUCTS)]
    for data_type, cast_sql in [(INT, integer_sql), (DOUBLE, number_sql)]
    for field in schema
    if field.dataType == data_type
)


def join_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product IDs for which joining reviews to the catalogue drops or duplicates rows."""
    return quality.join_integrity(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


JOIN_INTEGRITY_SQL = f"""{CLEANED_TABLES_SQL}, sides AS (
    SELECT product_id, count(*) FILTER (is_review) AS review_rows, count(*) FILTER (NOT is_review) AS catalogue_rows
    FROM (SELECT product_id, true AS is_review FROM reviews UNION ALL SELECT product_id, false FROM products)
    GROUP BY 1
)
SELECT product_id, CASE catalogue_rows WHEN 0 THEN 'orphan' WHEN 1 THEN 'unreviewed' ELSE 'repeated' END AS problem,
    review_rows, catalogue_rows, review_rows * catalogue_rows AS joined_rows
FROM sides WHERE catalogue_rows <> 1 OR review_rows = 0
"""


def rating_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per rating between the review table and a collection loaded from it."""
    return quality.rating_reconciliation(
        read_reviews(spark, data_dir), read_products(spark, data_dir)
    )


RATING_RECONCILIATION_SQL = rf"""{CLEANED_TABLES_SQL}, judged AS (
    SELECT rating, (SELECT count(*) FROM products WHERE products.product_id = reviews.product_id) AS listings,
        coalesce(submission_time, '\N') = '\N' OR {valid_date_sql("submission_time")} IS NOT NULL AS loads
    FROM reviews
)
SELECT rating, count(*) AS review_count, count(*) FILTER (listings = 0) AS orphan_count,
    count(*) FILTER (listings > 0 AND NOT loads) AS rejected_count,
    count(*) FILTER (listings > 0 AND loads) AS document_count, sum(listings)::BIGINT AS exported_rows
FROM judged GROUP BY 1
"""


def catalogue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products whose reviews have a name, brand or price that does not match the catalogue."""
    return quality.catalogue_mismatches(
        read_table(spark, data_dir, "raw_reviews"), read_products(spark, data_dir)
    )


CATALOGUE_MISMATCHES_SQL = f"""{CLEANED_TABLES_SQL}, listed AS (
    SELECT product_id, list(product_name) AS names, list(brand_name) AS brands, list(price_usd) AS prices
    FROM products GROUP BY 1
)
SELECT product_id, count(*) AS review_count,
    count(*) FILTER (NOT list_contains(names, {trimmed_sql("product_name_raw")})) AS name_mismatches,
    count(*) FILTER (NOT list_contains(brands, {trimmed_sql("brand_name_raw")})) AS brand_mismatches,
    count(*) FILTER (NOT list_contains(prices, {number_sql("price_usd_raw")})) AS price_mismatches
FROM raw_reviews JOIN listed ON trim(product_id_raw, ' ') = product_id
GROUP BY 1 HAVING name_mismatches + brand_mismatches + price_mismatches > 0
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming review file with stored reviews: missing rates, unseen values and distribution drift."""
    staged = stage_reviews(read_table(spark, data_dir, "review_csv_lines"))
    return quality.delivery_drift(staged, read_reviews(spark, data_dir))


def _value_shares_sql(reviews: str, by: str) -> str:
    value_exprs = ", ".join(f"{name}::VARCHAR" for name in quality.DRIFT_FIELDS)
    return f"""
SELECT {by}, value, value IS NULL OR (field_name = 'skin_type' AND value = 'unknown') AS missing, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY {by}) AS share
FROM (SELECT *, unnest({list(quality.DRIFT_FIELDS)}) AS field_name, unnest([{value_exprs}]) AS value FROM ({reviews}))
GROUP BY {by}, value
"""


DELIVERY_DRIFT_SQL = f"""
WITH delivered AS ({_value_shares_sql(DELIVERED_RECORDS_SQL, "source_file, field_name")}),
stored AS ({_value_shares_sql(REVIEW_RECORDS_SQL, "field_name")}),
sides AS (
    SELECT source_file, field_name, value, missing, sum(reviews) AS reviews, sum(ours) AS ours, sum(theirs) AS theirs
    FROM (SELECT * EXCLUDE (share), share AS ours, 0 AS theirs FROM delivered UNION ALL BY NAME
        SELECT * EXCLUDE (share, reviews), 0 AS reviews, 0 AS ours, share AS theirs
        FROM stored JOIN (SELECT DISTINCT source_file, field_name FROM delivered) USING (field_name))
    GROUP BY ALL)
SELECT source_file, field_name, sum(reviews)::BIGINT AS review_count, sum(ours * missing::INT) AS missing_rate,
    CASE WHEN sum(theirs) > 0 THEN sum(theirs * missing::INT) END AS stored_missing_rate,
    sum(reviews * (theirs = 0)::INT)::BIGINT AS unseen_count,
    CASE WHEN sum(theirs) > 0 THEN sum(abs(ours - theirs)) / 2 END AS distance
FROM sides GROUP BY ALL
"""
