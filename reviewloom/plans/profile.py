"""Profiling of the cleaned data: row counts, distributions and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.quantiles import interpolated_quantile
from reviewloom.operators.ranking import rank_globally
from reviewloom.operators.tallies import count_rows
from reviewloom.plans.cleaning import SKINCARE, in_category

QUANTILE_FIELDS = ("rating", "helpfulness", "total_feedback_count")
PERCENTILES = (25, 50, 75, 90, 99)


def dataset_profile(
    reviews: DataFrame,
    products: DataFrame,
    category: str = SKINCARE,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Return one row with counts of reviews, products, brands and missing ingredient lists, and the date range as text.

    Pass `sums`, the `review_sums` at product grain or finer, to avoid recounting each product's reviews.
    """
    count_source, count_expr = (
        (reviews, F.count("*")) if sums is None else (sums, F.sum("review_count"))
    )
    review_counts = count_source.groupBy("product_id").agg(count_expr.alias("reviews"))
    listing_counts = products.groupBy("product_id").agg(
        F.count("*").alias("listings"),
        F.count_if(in_category(category)).alias("in_category"),
        F.count_if(in_category(category) & F.col("ingredients").isNull()).alias(
            "without_ingredients"
        ),
    )
    # min() over strings cannot use hash aggregation, so computing it per product would sort all reviews.
    date_range = reviews.agg(
        F.struct(
            F.min("submission_time").alias("first"),
            F.max("submission_time").alias("last"),
        )
    )
    totals = review_counts.join(listing_counts, "product_id", "full").selectExpr(
        "coalesce(sum(reviews), 0) AS review_rows",
        "count(reviews) AS reviewed_products",
        "coalesce(sum(listings), 0) AS catalogue_product_rows",
        "coalesce(sum(in_category), 0) AS catalogue_skincare_product_rows",
        "count_if(reviews > 0 AND in_category > 0) AS reviewed_skincare_products",
        "sum(without_ingredients) AS skincare_products_missing_ingredients",
    )
    return totals.withColumn("dates", date_range.scalar()).select(
        *totals.columns[:-1],
        products.agg(F.count_distinct("brand_name")).scalar().alias("brand_count"),
        F.col("dates.first").alias("first_review_date"),
        F.col("dates.last").alias("last_review_date"),
        totals.columns[-1],
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per rating, ranked by ascending rating with nulls first. `reviews` may be pre-aggregated counts."""
    counts = reviews.groupBy("rating").agg(count_rows(reviews).alias("review_count"))
    return rank_globally(counts, [F.asc_nulls_first("rating")])


def skin_type_distribution(reviews: DataFrame) -> DataFrame:
    """Count reviews per skin type, ranked by descending count. `reviews` may be pre-aggregated counts."""
    counts = reviews.groupBy("skin_type").agg(count_rows(reviews).alias("review_count"))
    return rank_globally(counts, [F.desc("review_count"), "skin_type"])


def rating_summary(
    reviews: DataFrame, rating_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row of rating statistics, with the recommendation rate and mean feedback count.

    The median is interpolated; the standard deviation and variance are population statistics.
    Pass `rating_counts`, the review counts per rating, to avoid a second scan for the median.
    """
    summary = reviews.selectExpr(
        "count(1) AS review_count",
        "avg(rating) AS mean_rating",
        "stddev_pop(rating) AS rating_stddev",
        "var_pop(rating) AS rating_variance",
        "avg(is_recommended) AS recommendation_rate",
        "avg(total_feedback_count) AS mean_feedback_count",
    )
    median = (
        interpolated_quantile(
            reviews if rating_counts is None else rating_counts, "rating"
        )
        .scalar()
        .alias("median_rating")
    )
    return summary.select(*summary.columns[:2], median, *summary.columns[2:])


def approx_quantiles(
    reviews: DataFrame,
    group_column: str = "skin_type",
    fields: Sequence[str] = QUANTILE_FIELDS,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles per group using mergeable sketches.

    Each quantile is an observed value with a relative rank error of at most 1/`accuracy`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.count(field).alias("value_count"),
            F.percentile_approx(
                F.col(field).cast("double"), probabilities, accuracy
            ).alias("quantiles"),
        )
        for field in fields
    ]
    per_field = (
        reviews.groupBy(group_column)
        .agg(F.array(*sketches).alias("fields"))
        .select(group_column, F.inline_outer("fields"))
    )
    return per_field.select(
        "*", F.posexplode("quantiles").alias("place", "quantile_value")
    ).select(
        group_column,
        "field_name",
        F.get(F.lit(list(percentiles)), "place").alias("pct"),
        "value_count",
        "quantile_value",
    )


def approx_distinct_profile(
    reviews: DataFrame, group_column: str = "source_file", precision: int = 14
) -> DataFrame:
    """Estimate distinct product and review text counts per group, plus a grand total row with a null group key.

    Only HyperLogLog sketches of 2 ** `precision` buckets are shuffled; the default has an average error below 1%.
    """
    sketches = reviews.groupBy(group_column).agg(
        F.count("*").alias("review_rows"),
        F.hll_sketch_agg("product_id", precision).alias("products"),
        F.hll_sketch_agg("review_text", precision).alias("texts"),
    )
    grand_total = sketches.agg(
        F.lit(None),
        F.coalesce(F.sum("review_rows"), F.lit(0)),
        F.hll_union_agg("products"),
        F.hll_union_agg("texts"),
    )
    return sketches.union(grand_total).select(
        group_column,
        "review_rows",
        F.hll_sketch_estimate("products").alias("approx_products"),
        F.hll_sketch_estimate("texts").alias("approx_texts"),
    )
