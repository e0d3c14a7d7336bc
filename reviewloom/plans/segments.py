"""Metrics by customer segment (skin type and product category), and the recommendation rate heatmap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.scores import score_desc, percent_label
from reviewloom.operators import matrix
from reviewloom.operators.joins import lookup_join, disable_broadcast
from reviewloom.operators.ranking import rank_within_groups, top_k
from reviewloom.plans.sums import (
    roll_up_sums,
    mean_rating,
    outcome_metrics,
    reliability,
    review_sums,
    roll_up_product_sums,
    aggregate_or_roll_up_sums,
)
from reviewloom.scratch import checkpoint

SEGMENT_KEYS = ["skin_type", "secondary_category"]
FEEDBACK_SUMS = ("feedback_sum", "positive_feedback_sum")
MIN_SEGMENT_REVIEWS = 100
SKIN_TYPES = ("combination", "dry", "normal", "oily", "unknown")

# Short chart labels for long category names, and the order of the chart's rows.
CATEGORY_LABELS = {
    "Lip Balms & Treatments": "Lip Balms",
    "Value & Gift Sets": "Gift Sets",
}
CATEGORY_ORDER = (
    "Cleansers",
    "Eye Care",
    "Lip Balms",
    "Masks",
    "Mini Size",
    "Moisturizers",
    "Treatments",
    "Gift Sets",
)


def segment_sums(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate review sums per segment. The results are additive across batches of reviews."""
    return roll_up_product_sums(
        aggregate_or_roll_up_sums(
            reviews, "product_id", "skin_type", also=FEEDBACK_SUMS
        ),
        products,
        SEGMENT_KEYS,
    )


def segment_metrics(
    sums: DataFrame, min_reviews: int = MIN_SEGMENT_REVIEWS
) -> DataFrame:
    """Return the mean rating, recommendation rate and positive feedback ratio of each segment with enough reviews."""
    feedback_ratio = F.try_divide("positive_feedback_sum", "feedback_sum").alias(
        "positive_feedback_ratio"
    )
    return sums.where(F.col("review_count") >= min_reviews).select(
        *SEGMENT_KEYS, *outcome_metrics(), feedback_ratio
    )


def segment_profile(
    reviews: DataFrame, products: DataFrame, min_reviews: int = MIN_SEGMENT_REVIEWS
) -> DataFrame:
    """Return segment metrics, with categories ranked by mean rating within each skin type."""
    metrics = segment_metrics(segment_sums(reviews, products), min_reviews)
    return rank_within_groups(
        metrics, ["skin_type"], [F.desc_nulls_last("mean_rating"), "secondary_category"]
    )


def top_products_by_segment(
    reviews: DataFrame, products: DataFrame, min_reviews: int = 20, k: int = 5
) -> DataFrame:
    """Return each segment's top `k` products by reliability score, among those with enough reviews in the segment."""
    keys = [*SEGMENT_KEYS, "product_id"]
    sums = roll_up_product_sums(
        review_sums(reviews, "product_id", "skin_type"), products, keys
    )
    eligible = sums.where(F.col("review_count") >= min_reviews).select(
        *keys, *outcome_metrics(), reliability()
    )
    return top_k(
        eligible, [score_desc("reliability_score"), "product_id"], k, SEGMENT_KEYS
    )


def outcomes_by_skin_type(
    product_attributes: DataFrame,
    attribute_column: str,
    reviews: DataFrame,
    min_reviews: int = MIN_SEGMENT_REVIEWS,
) -> DataFrame:
    """Return review metrics per product attribute value and skin type, with the skin type's overall mean rating.

    `product_attributes` must be unique on `product_id` and `attribute_column`.
    """
    keys = [attribute_column, "skin_type"]
    sums = checkpoint(review_sums(reviews, "product_id", "skin_type"))
    metrics = roll_up_sums(
        sums.join(disable_broadcast(product_attributes), "product_id"),
        keys,
        F.count("*").alias("product_count"),
    )
    metrics = metrics.where(F.col("review_count") >= min_reviews).select(
        *keys, "product_count", *outcome_metrics()
    )
    skin_type_means = roll_up_sums(sums, ["skin_type"]).select(
        "skin_type", mean_rating("skin_type_mean_rating")
    )
    return lookup_join(metrics, skin_type_means, ["skin_type"]).select(
        *metrics.columns, "skin_type_mean_rating"
    )


def rate_matrix(
    profile: DataFrame, skin_types: Sequence[str] = SKIN_TYPES
) -> DataFrame:
    """Pivot a segment profile's recommendation rates to one row per category and one column per skin type."""
    column_names = {skin_type: f"rate_{skin_type}" for skin_type in skin_types}
    pivoted = matrix.pivot_cells(
        profile, "secondary_category", "skin_type", "recommendation_rate", column_names
    )
    return pivoted.withColumn(
        "cell_count",
        F.size(
            F.array_compact(F.array(*(f"`{name}`" for name in column_names.values())))
        ),
    )


def heatmap_cells(
    profile: DataFrame,
    min_cells: int = 4,
    labels: Mapping[str, str] = CATEGORY_LABELS,
    row_order: Sequence[str] = CATEGORY_ORDER,
) -> DataFrame:
    """Return all heatmap cells, including empty ones, for categories with rates for at least `min_cells` skin types."""
    row_key = "secondary_category"
    rate_column = "recommendation_rate"
    rates = checkpoint(profile.select(row_key, "skin_type", rate_column))
    scaled_rates = matrix.min_max_scale_cells(
        matrix.filter_by_coverage(rates, row_key, rate_column, min_cells),
        rate_column,
        "scaled_rate",
    )
    label = matrix.relabel(F.col(row_key), labels)
    return matrix.fill_missing_cells(
        scaled_rates, row_key, rates.select("skin_type")
    ).select(
        row_key,
        "skin_type",
        label.alias("category_label"),
        matrix.position_in(label, row_order).alias("row_position"),
        rate_column,
        "scaled_rate",
        percent_label(F.col(rate_column)).alias("cell_label"),
    )


def heatmap_legend(cells: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum of the heatmap's colour scale and their labels."""
    min_rate = F.min("recommendation_rate")
    max_rate = F.max("recommendation_rate")
    return cells.agg(
        min_rate.alias("lowest_rate"),
        max_rate.alias("highest_rate"),
        percent_label(min_rate).alias("lowest_label"),
        percent_label(max_rate).alias("highest_label"),
    )
