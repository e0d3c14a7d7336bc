"""Ingredient queries: frequency, co-occurrence and review outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.plans import ingredients
from reviewloom.queries.common import read_ingredient_mentions, read_reviews
from reviewloom.queries.statistics import OUTCOMES_SQL
from reviewloom.queries.tables import CLEANED_TABLES_SQL


def top_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30 ingredients used in the most skincare products."""
    return ingredients.top_ingredients(read_ingredient_mentions(spark, data_dir))


TOP_INGREDIENTS_SQL = f"""{CLEANED_TABLES_SQL}
SELECT ingredient, count(*) AS product_count, row_number() OVER (ORDER BY count(*) DESC, ingredient)::INT AS rank
FROM contents GROUP BY 1 QUALIFY rank <= 30
"""


def ingredient_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings and recommendations for the top 30 ingredients by review count."""
    return ingredients.ingredient_outcomes(
        read_ingredient_mentions(spark, data_dir), read_reviews(spark, data_dir)
    )


INGREDIENT_OUTCOMES_SQL = f"""{CLEANED_TABLES_SQL}
SELECT ingredient, count(DISTINCT product_id) AS reviewed_product_count, count(*) AS review_count,
    avg(rating) AS mean_review_rating, avg(is_recommended) AS recommendation_rate,
    count(*) FILTER (rating >= 4) AS high_rating_review_count,
    count(*) FILTER (rating <= 2) AS low_rating_review_count,
    row_number() OVER (ORDER BY count(*) DESC, ingredient)::INT AS rank
FROM mentions JOIN reviews USING (product_id) GROUP BY 1 HAVING review_count >= 100 QUALIFY rank <= 30
"""


def ingredient_outcomes_by_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review outcomes by ingredient and skin type."""
    return ingredients.ingredient_outcomes_by_skin_type(
        read_ingredient_mentions(spark, data_dir), read_reviews(spark, data_dir)
    )


INGREDIENT_OUTCOMES_BY_SKIN_TYPE_SQL = f"""{CLEANED_TABLES_SQL}
SELECT ingredient, skin_type, count(DISTINCT product_id) AS product_count, {OUTCOMES_SQL},
    any_value(overall) AS skin_type_mean_rating
FROM contents JOIN (SELECT *, avg(rating) OVER (PARTITION BY skin_type) AS overall FROM reviews) USING (product_id)
GROUP BY 1, 2 HAVING review_count >= 100
"""


def ingredient_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings for ingredient pairs that co-occur in reviewed products."""
    return ingredients.ingredient_pair_outcomes(
        read_ingredient_mentions(spark, data_dir), read_reviews(spark, data_dir)
    )


INGREDIENT_PAIR_OUTCOMES_SQL = f"""{CLEANED_TABLES_SQL}
SELECT a.ingredient AS ingredient_a, b.ingredient AS ingredient_b, count(DISTINCT product_id) AS product_count,
    {OUTCOMES_SQL}
FROM contents a JOIN contents b USING (product_id) JOIN reviews USING (product_id)
WHERE a.ingredient < b.ingredient GROUP BY 1, 2 HAVING product_count >= 5 AND review_count >= 100
"""


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four ingredients across skincare products."""
    return ingredients.frequent_ingredient_sets(
        read_ingredient_mentions(spark, data_dir)
    )


FREQUENT_INGREDIENT_SETS_SQL = f"""{CLEANED_TABLES_SQL}, total AS (
    SELECT count(DISTINCT product_id) AS n, greatest(5, n / 20) AS needed FROM contents
), singles AS (
    SELECT ingredient, list(product_id) AS holders FROM contents GROUP BY 1
    HAVING count(*) >= (SELECT needed FROM total)
)
SELECT ingredient_set, set_size, len(holders) AS product_count, len(holders) / (SELECT n FROM total) AS support
FROM (
    WITH RECURSIVE grown AS (
        SELECT ingredient AS ingredient_set, 1 AS set_size, ingredient AS greatest_member, holders FROM singles
        UNION ALL
        SELECT ingredient_set || ',' || ingredient, set_size + 1, ingredient,
            list_intersect(grown.holders, singles.holders) AS common
        FROM grown JOIN singles ON ingredient > greatest_member
        WHERE set_size < 4 AND len(common) >= (SELECT needed FROM total)
    ) FROM grown
) WHERE set_size >= 2
"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of substitute skincare products by the Jaccard similarity of their ingredients."""
    return ingredients.similar_products(read_ingredient_mentions(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""{CLEANED_TABLES_SQL}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM contents
)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*)::INT AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (ingredient) WHERE a.product_id < b.product_id
GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""


def formula_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each brand's size variants and reformulations into families, and aggregate reviews per family."""
    return ingredients.formula_families(
        read_ingredient_mentions(spark, data_dir), read_reviews(spark, data_dir)
    )


FORMULA_FAMILIES_SQL = f"""{CLEANED_TABLES_SQL}, brands AS (
    SELECT DISTINCT product_id, brand_name FROM mentions
), links AS (
    SELECT unnest([product_id_a, product_id_b]) AS here, unnest([product_id_b, product_id_a]) AS there
    FROM ({SIMILAR_PRODUCTS_SQL})
    JOIN brands a ON a.product_id = product_id_a JOIN brands b ON b.product_id = product_id_b
    WHERE a.brand_name = b.brand_name
), members AS (
    WITH RECURSIVE reach AS (
        SELECT product_id, product_id AS reached FROM brands
        UNION SELECT product_id, there FROM reach JOIN links ON reached = here
    ) SELECT product_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY 1
), pooled AS (
    SELECT family_id, count(*) AS n, avg(rating) AS family_mean_rating
    FROM members JOIN reviews USING (product_id) GROUP BY 1
)
SELECT members.*, coalesce(n, 0) AS family_review_count, family_mean_rating
FROM members LEFT JOIN pooled USING (family_id)
"""
