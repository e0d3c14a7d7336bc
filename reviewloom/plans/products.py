"""Review metrics and rankings by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.scores import (
    RANKING_DECIMALS,
    score_desc,
    reliability_score,
    wilson_lower_bound,
)
from reviewloom.operators.joins import lookup_join, salted_join
from reviewloom.operators.quantiles import exact_medians
from reviewloom.operators.ranking import top_k
from reviewloom.plans.sums import (
    HIGH_RATING,
    LOW_RATING,
    roll_up_sums,
    count_listings,
    mean_rating,
    outcome_metrics,
    reliability,
    review_sums,
    roll_up_product_sums,
    aggregate_or_roll_up_sums,
)

PRODUCT_COLUMNS = ["product_id", "product_name", "brand_name", "secondary_category"]
CATEGORY_LEVELS = ["primary_category", "secondary_category", "tertiary_category"]
MIN_PRODUCT_REVIEWS = 50
LEADERBOARD_SIZE = 25


def leaderboard(
    sums: DataFrame, min_reviews: int = MIN_PRODUCT_REVIEWS, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top `k` products by reliability score, given the review sums of each catalogue product."""
    scored = sums.select(*PRODUCT_COLUMNS, *outcome_metrics(), reliability())
    ranked = top_k(
        scored.where(F.col("review_count") >= min_reviews),
        [score_desc("reliability_score"), *PRODUCT_COLUMNS],
        k,
    )
    return ranked.select("rank", *scored.columns)


def top_products(
    reviews: DataFrame,
    products: DataFrame,
    min_reviews: int = MIN_PRODUCT_REVIEWS,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top `k` products by mean rating * log10(reviews + 1), which penalises low review counts."""
    return leaderboard(
        roll_up_product_sums(
            aggregate_or_roll_up_sums(reviews, "product_id"), products, PRODUCT_COLUMNS
        ),
        min_reviews,
        k,
    )


def helpful_reviews(docs: DataFrame) -> DataFrame:
    """Return each product's most helpful 'favourable' and 'critical' review, by the Wilson lower bound of its votes.

    Candidates need review text and a positive vote count between 1 and their total vote count. Ties are broken by the
    lowest id. The top reviews are selected without their text, which is joined back afterwards.
    """
    total_votes = F.col("total_feedback_count")
    positive_votes = F.col("total_pos_feedback_count")
    sentiment = F.when(F.col("rating") >= HIGH_RATING, "favourable").when(
        F.col("rating") <= LOW_RATING, "critical"
    )
    candidates = docs.where(
        positive_votes.between(1, total_votes) & sentiment.isNotNull()
    ).dropna(subset=["product_id", "review_text"])
    candidates = candidates.withColumns(
        {"side": sentiment, "score": wilson_lower_bound(positive_votes, total_votes)}
    )
    top_reviews = candidates.groupBy("product_id", "side").agg(
        F.min_by(
            "review_id", F.struct(-F.round("score", RANKING_DECIMALS), "review_id")
        ).alias("review_id"),
        F.count("*").alias("candidate_count"),
    )
    display_columns = [
        "review_id",
        "score",
        "rating",
        total_votes,
        positive_votes,
        "review_title",
        "review_text",
    ]
    joined = lookup_join(
        candidates, top_reviews.select("review_id", "candidate_count"), ["review_id"]
    )
    return joined.select("product_id", "side", "candidate_count", *display_columns)


def product_scorecard(
    reviews: DataFrame, products: DataFrame, ingredient_terms: DataFrame
) -> DataFrame:
    """Return every catalogue row with its retailer-reported metrics, review metrics and ingredient count."""
    catalogue_columns = [
        "product_id",
        "product_name",
        "brand_name",
        "product_rating",
        "product_review_count",
    ]
    ingredient_counts = ingredient_terms.groupBy("product_id").agg(
        F.count_distinct("ingredient").alias("ingredient_count")
    )
    metrics = review_sums(reviews, "product_id", also=["contradictory_count"]).select(
        "product_id",
        *outcome_metrics(),
        reliability(),
        F.col("contradictory_count").alias("contradictory_reviews"),
    )
    scorecards = salted_join(
        products.select(*catalogue_columns),
        metrics.join(ingredient_counts, "product_id", "full"),
        ["product_id"],
        "left",
    )
    return scorecards.fillna(
        0, ["review_count", "contradictory_reviews", "ingredient_count"]
    )


def price_popularity(
    reviews: DataFrame, products: DataFrame, band_width: float = 25.0
) -> DataFrame:
    """Return the listing count, median `loves_count`, review count and mean rating per category and price band."""
    remainder = F.col("price_usd") % band_width
    price_band = (
        F.col("price_usd") - remainder - F.when(remainder < 0, band_width).otherwise(0)
    )
    # A struct join key keeps the joins below null-safe when the category or price band is null.
    group_key = F.struct("secondary_category", price_band.alias("price_band"))
    banded = products.select("product_id", "loves_count", group_key.alias("group"))
    product_sums = count_listings(banded, "group").join(
        review_sums(reviews, "product_id"), "product_id", "left"
    )
    totals = roll_up_sums(
        product_sums,
        ["group"],
        F.sum("listings").alias("product_rows"),
        times="listings",
    )
    return totals.join(
        exact_medians(banded, "loves_count", "group"), "group", "left"
    ).select(
        "group.*",
        "product_rows",
        F.col("median").alias("median_loves"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        mean_rating(),
    )


def category_rollup(docs: DataFrame) -> DataFrame:
    """Roll up document counts, product counts and ratings by category, from `depth` 0 (grand total) to 3 (leaves)."""
    product_sums = review_sums(docs, *CATEGORY_LEVELS, "product_id")
    rolled_up = product_sums.rollup(*CATEGORY_LEVELS).agg(
        (len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("review_count").alias("doc_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        F.try_divide(F.sum("recommended_sum"), F.sum("recommended_count")).alias(
            "recommendation_rate"
        ),
    )
    return rolled_up.select(
        "depth",
        *CATEGORY_LEVELS,
        "doc_count",
        "product_count",
        "mean_rating",
        "recommendation_rate",
    )


def monthly_rating_trend(docs: DataFrame) -> DataFrame:
    """Return monthly and cumulative metrics per product, for each month in which it has documents."""
    dated = docs.dropna(subset=["product_id", "submission_time"])
    dated = dated.withColumn("month_start", F.trunc("submission_time", "month"))
    monthly_sums = review_sums(dated, "product_id", "month_start")
    # With one row per month, window partitions stay small even for the most reviewed product.
    running_window = Window.partitionBy("product_id").orderBy("month_start")
    running_count = F.sum("review_count").over(running_window)
    running_mean = F.try_divide(
        F.sum("rating_sum").over(running_window),
        F.sum("rating_count").over(running_window),
    )
    return monthly_sums.select(
        "product_id",
        "month_start",
        F.col("review_count").alias("doc_count"),
        mean_rating(),
        running_count.alias("running_doc_count"),
        running_mean.alias("running_mean_rating"),
    ).withColumn(
        "reliability_score",
        reliability_score(F.col("running_mean_rating"), F.col("running_doc_count")),
    )
