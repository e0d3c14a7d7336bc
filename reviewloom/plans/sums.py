"""Additive review aggregates that can be rolled up to a coarser grain.

Reviews far outnumber products and are heavily skewed: one product may account for a third of them. Every analysis
therefore pre-aggregates reviews to sums per product before joining, and derives means only in the final step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.scores import reliability_score

HIGH_RATING = 4
LOW_RATING = 2

SUM_EXPRESSIONS = {
    "review_count": "count(1)",
    "rating_sum": "sum(rating)",
    "rating_count": "count(rating)",
    "recommended_sum": "sum(is_recommended)",
    "recommended_count": "count(is_recommended)",
    "feedback_sum": "sum(total_feedback_count)",
    "positive_feedback_sum": "sum(total_pos_feedback_count)",
    "high_count": f"count_if(rating >= {HIGH_RATING})",
    "low_count": f"count_if(rating <= {LOW_RATING})",
    "contradictory_count": (
        f"count_if(rating >= {HIGH_RATING} AND is_recommended = 0 OR rating <= {LOW_RATING} AND is_recommended = 1)"
    ),
}

# The sums required by `outcome_metrics`.
OUTCOME_SUMS = (
    "review_count",
    "rating_sum",
    "rating_count",
    "recommended_sum",
    "recommended_count",
)


def review_sums(reviews: DataFrame, *keys: str, also: Sequence[str] = ()) -> DataFrame:
    """Aggregate reviews by `keys` into the sums required by `outcome_metrics`, plus any named in `also`."""
    return reviews.groupBy(*keys).agg(
        *(
            F.expr(f"{SUM_EXPRESSIONS[name]} AS {name}")
            for name in (*OUTCOME_SUMS, *also)
        )
    )


def roll_up_sums(
    sums: DataFrame, keys: Sequence[str], *extra_aggs: Column, times: str = "1"
) -> DataFrame:
    """Roll up sums to the coarser grain `keys`, weighting each row by the column named in `times`."""
    totals = [
        F.expr(f"sum({name} * {times}) AS {name}")
        for name in SUM_EXPRESSIONS
        if name in sums.columns
    ]
    return sums.groupBy(*keys).agg(*totals, *extra_aggs)


def aggregate_or_roll_up_sums(
    reviews: DataFrame, *keys: str, also: Sequence[str] = ()
) -> DataFrame:
    """Compute `review_sums` from either review rows or finer-grained sums, so that analyses can share one scan."""
    if set(OUTCOME_SUMS) <= set(reviews.columns):
        return roll_up_sums(reviews.select(*keys, *OUTCOME_SUMS, *also), keys)
    return review_sums(reviews, *keys, also=also)


def count_listings(products: DataFrame, *columns: str) -> DataFrame:
    """Count catalogue rows per `product_id` and `columns`, as `listings`."""
    return products.groupBy("product_id", *columns).agg(F.count("*").alias("listings"))


def roll_up_product_sums(
    product_sums: DataFrame,
    products: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Roll up per-product sums, equivalent to inner-joining reviews to `products` and grouping by `keys`.

    As in that join, reviews of unknown products are dropped, and reviews count once per matching product row.
    """
    listing_counts = count_listings(
        products, *(key for key in keys if key not in product_sums.columns)
    )
    return roll_up_sums(
        product_sums.join(listing_counts, "product_id"),
        keys,
        *extra_aggs,
        times="listings",
    )


def mean_rating(name: str = "mean_rating") -> Column:
    """Return the mean of the non-null ratings."""
    return F.try_divide("rating_sum", "rating_count").alias(name)


def recommendation_rate() -> Column:
    """Return the mean of the non-null recommendation flags."""
    return F.try_divide("recommended_sum", "recommended_count").alias(
        "recommendation_rate"
    )


def outcome_metrics() -> list[Column]:
    """Return the review count, mean rating and recommendation rate columns."""
    return [F.col("review_count"), mean_rating(), recommendation_rate()]


def reliability() -> Column:
    """Return the reliability score: the mean rating weighted by review volume, including unrated reviews."""
    return reliability_score(mean_rating(), F.col("review_count")).alias(
        "reliability_score"
    )
