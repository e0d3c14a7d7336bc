"""Ingredient frequency, co-occurrence and review metrics.

`terms` is the table of ingredient mentions produced by `cleaning.ingredient_terms`.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.itemsets import (
    frequent_itemsets,
    explode_and_repartition_items,
    explode_items,
)
from reviewloom.operators.joins import (
    lookup_join,
    checkpoint_and_measure,
    disable_broadcast,
)
from reviewloom.operators.ranking import top_k
from reviewloom.operators.similarity import similar_pairs, similarity_clusters
from reviewloom.plans.segments import outcomes_by_skin_type
from reviewloom.plans.sums import (
    roll_up_sums,
    mean_rating,
    outcome_metrics,
    recommendation_rate,
    review_sums,
    roll_up_product_sums,
    aggregate_or_roll_up_sums,
)
from reviewloom.scratch import checkpoint

EXTREME_RATING_SUMS = ("high_count", "low_count")
MIN_INGREDIENT_REVIEWS = 100
SIMILARITY_THRESHOLD = 0.8


def distinct_product_ingredients(terms: DataFrame) -> DataFrame:
    """Return the distinct (`product_id`, `ingredient`) pairs."""
    return terms.select("product_id", "ingredient").distinct()


def ingredient_baskets(terms: DataFrame) -> DataFrame:
    """Build one basket per product, with its `id` and its distinct ingredients as sorted `items`."""
    items = F.sort_array(F.collect_set("ingredient")).alias("items")
    return terms.groupBy(F.col("product_id").alias("id")).agg(items)


def top_ingredients(terms: DataFrame, k: int = 30) -> DataFrame:
    """Return the top `k` ingredients by product count, including products without reviews."""
    counts = terms.groupBy("ingredient").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    return top_k(counts, [F.desc("product_count"), "ingredient"], k)


def ingredient_outcomes(
    terms: DataFrame,
    reviews: DataFrame,
    min_reviews: int = MIN_INGREDIENT_REVIEWS,
    k: int = 30,
) -> DataFrame:
    """Compute rating and recommendation metrics for the top `k` ingredients by review count.

    Reviews are counted once per mention. Pass `distinct_product_ingredients(terms)` to count them once per product.
    """
    product_count = F.count("*").alias("reviewed_product_count")
    product_sums = aggregate_or_roll_up_sums(
        reviews, "product_id", also=EXTREME_RATING_SUMS
    )
    metrics = roll_up_product_sums(
        product_sums, disable_broadcast(terms), ["ingredient"], product_count
    ).select(
        "ingredient",
        "reviewed_product_count",
        "review_count",
        mean_rating("mean_review_rating"),
        recommendation_rate(),
        F.col("high_count").alias("high_rating_review_count"),
        F.col("low_count").alias("low_rating_review_count"),
    )
    return top_k(
        metrics.where(F.col("review_count") >= min_reviews),
        [F.desc("review_count"), "ingredient"],
        k,
    )


def ingredient_outcomes_by_skin_type(
    terms: DataFrame, reviews: DataFrame, min_reviews: int = MIN_INGREDIENT_REVIEWS
) -> DataFrame:
    """Compute review metrics per ingredient and skin type, alongside the skin type's overall mean rating."""
    return outcomes_by_skin_type(
        distinct_product_ingredients(terms), "ingredient", reviews, min_reviews
    )


def ingredient_pair_outcomes(
    terms: DataFrame,
    reviews: DataFrame,
    min_products: int = 5,
    min_reviews: int = MIN_INGREDIENT_REVIEWS,
) -> DataFrame:
    """Compute rating and recommendation metrics for ingredient pairs that meet `min_products` and `min_reviews`.

    An ingredient below the thresholds cannot meet them in a pair, so it is pruned first. Pairs are then generated
    from each reviewed product's basket and aggregated within the same task.
    """
    pair_cols = ["ingredient_a", "ingredient_b"]
    product_count = F.count("*").alias("product_count")
    meets_thresholds = (F.col("product_count") >= min_products) & (
        F.col("review_count") >= min_reviews
    )

    product_sums = checkpoint(review_sums(reviews, "product_id"))
    product_ingredients = distinct_product_ingredients(terms)
    frequent_ingredients = roll_up_sums(
        disable_broadcast(product_ingredients).join(product_sums, "product_id"),
        ["ingredient"],
        product_count,
    ).where(meets_thresholds)
    baskets = ingredient_baskets(
        lookup_join(
            product_ingredients,
            frequent_ingredients.select("ingredient"),
            ["ingredient"],
            "semi",
        )
    )
    reviewed_baskets = (
        disable_broadcast(baskets)
        .withColumnRenamed("id", "product_id")
        .join(product_sums, "product_id")
    )
    pairs = explode_items(
        explode_and_repartition_items(reviewed_baskets, pair_cols[0]), pair_cols[1]
    )
    return (
        roll_up_sums(pairs, pair_cols, product_count)
        .where(meets_thresholds)
        .select(*pair_cols, "product_count", *outcome_metrics())
    )


def frequent_ingredient_sets(
    terms: DataFrame,
    min_products: int = 5,
    min_support: float = 0.05,
    max_size: int = 4,
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` ingredients that meet both `min_products` and `min_support`."""
    baskets = checkpoint_and_measure(ingredient_baskets(terms))
    min_count = max(
        min_products, math.ceil(Fraction(str(min_support)) * baskets.row_count)
    )
    return frequent_itemsets(baskets.frame, min_count, max_size).select(
        F.array_join("itemset", ",").alias("ingredient_set"),
        F.size("itemset").alias("set_size"),
        F.col("count").alias("product_count"),
        F.try_divide("count", F.lit(baskets.row_count)).alias("support"),
    )


def similar_products(
    terms: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find product pairs, regardless of brand, whose ingredients have a Jaccard similarity of at least `threshold`."""
    pairs = similar_pairs(ingredient_baskets(terms), threshold)
    return pairs.withColumnsRenamed({"id_a": "product_id_a", "id_b": "product_id_b"})


def formula_families(
    terms: DataFrame, reviews: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign each product to a family: a connected component of same-brand products with similar formulas.

    Sizes and reformulations are listed as separate products, so pooling their reviews gives more stable metrics.
    """
    baskets = checkpoint(ingredient_baskets(terms))
    brands = (
        terms.selectExpr("product_id AS id", "brand_name AS scope").dropna().distinct()
    )
    clusters = similarity_clusters(brands.join(baskets, "id"), threshold).toDF(
        "product_id", "family_id"
    )
    members = baskets.selectExpr("id AS product_id").join(
        clusters, "product_id", "left"
    )
    members = members.withColumn("family_id", F.coalesce("family_id", "product_id"))
    member_sums = members.join(review_sums(reviews, "product_id"), "product_id", "left")
    families = roll_up_sums(
        member_sums, ["family_id"], F.count("*").alias("family_size")
    ).select(
        "family_id",
        "family_size",
        F.coalesce("review_count", F.lit(0)).alias("family_review_count"),
        mean_rating("family_mean_rating"),
    )
    return lookup_join(members, families, ["family_id"]).select(
        "product_id", *families.columns
    )
