"""Data quality checks: duplicates, missing values, inconsistencies, and row loss or fan-out between stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewloom.functions.parsing import UNKNOWN, lenient_double, strict_date
from reviewloom.functions.predicates import fingerprint, is_present
from reviewloom.operators.facets import stack_metrics
from reviewloom.operators.joins import lookup_join
from reviewloom.operators.tallies import count_rows, sum_of
from reviewloom.plans.cleaning import (
    PROVENANCE_COLUMNS,
    clean_fields,
    has_product_id,
    staged_name,
    typed_reviews,
    with_review_ids,
)
from reviewloom.plans.sums import HIGH_RATING, LOW_RATING, count_listings
from reviewloom.schemas import DOUBLE, PRODUCTS, REVIEWS, TEXT
from reviewloom.scratch import checkpoint, checkpoint_with_metrics
from reviewloom.sources.delimited import NULL_MARKER

# Review fields that are allowed to be missing.
OPTIONAL_FIELDS = (
    "helpfulness",
    "review_title",
    "hair_color",
    "eye_color",
    "is_recommended",
    "skin_tone",
    "skin_type",
)

# Low-cardinality fields whose distribution in a delivery should match that of the stored reviews.
DRIFT_FIELDS = (
    "rating",
    "is_recommended",
    "skin_type",
    "skin_tone",
    "eye_color",
    "hair_color",
)

# Possible outcomes of cleaning a staged numeric value, in order of precedence.
CLEANING_OUTCOMES = (
    "dropped_rows",
    "missing_values",
    "unreadable_values",
    "truncated_values",
    "intact_values",
)

# Product attributes denormalized onto each review, mapped to their mismatch count columns.
DENORMALIZED_FIELDS = {
    "product_name": "name_mismatches",
    "brand_name": "brand_mismatches",
    "price_usd": "price_mismatches",
}


def _canonical_string(field: StructField) -> Column:
    """Cast a column to a canonical string for equality checks. Adding zero normalizes -0.0 to 0.0."""
    value = F.col(field.name)
    return (
        (value + 0.0 if field.dataType == DOUBLE else value)
        .cast("string")
        .alias(field.name)
    )


def _deduplication_key() -> Column:
    """Return a fingerprint of every review column except the id."""
    return fingerprint(*REVIEWS.names[1:]).alias("content")


def _count_if_or_null(df: DataFrame, condition: Column) -> Column:
    """Count matching rows, returning null for an empty table, where 0 could be mistaken for a passed check."""
    return sum_of(df, F.when(condition, 1).otherwise(0))


def duplicate_review_count(reviews: DataFrame) -> DataFrame:
    """Return one row with the number of reviews that duplicate another in every column except the id."""
    duplicate_count = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    return (
        reviews.groupBy(_deduplication_key())
        .count()
        .agg(duplicate_count.alias("exact_duplicate_review_rows"))
    )


def duplicate_review_groups(raw_reviews: DataFrame) -> DataFrame:
    """Return groups of duplicate reviews. One source record indicates a repeated load; several indicate a repost."""
    reviews = with_review_ids(
        typed_reviews(raw_reviews, PROVENANCE_COLUMNS).select(
            *PROVENANCE_COLUMNS, "product_id", _deduplication_key()
        )
    )
    groups = reviews.groupBy("content", "product_id").agg(
        F.min("review_id").alias("first_review_id"),
        F.max("review_id").alias("last_review_id"),
        F.count("*").alias("copies"),
        F.count_distinct(*PROVENANCE_COLUMNS).alias("source_records"),
    )
    return groups.where(F.col("copies") > 1).select(
        "first_review_id", "last_review_id", "product_id", "copies", "source_records"
    )


def rating_noise(
    reviews: DataFrame, high_rating: int = HIGH_RATING, low_rating: int = LOW_RATING
) -> DataFrame:
    """Return one row counting high and low ratings, and those that contradict the recommendation flag.

    `reviews` may be pre-aggregated counts.
    """
    rating = F.col("rating")
    recommended = F.col("is_recommended")
    return reviews.agg(
        count_rows(reviews).alias("review_count"),
        _count_if_or_null(reviews, rating == 5).alias("five_star_reviews"),
        _count_if_or_null(reviews, rating >= high_rating).alias(
            "four_or_five_star_reviews"
        ),
        _count_if_or_null(reviews, rating <= low_rating).alias(
            "one_or_two_star_reviews"
        ),
        _count_if_or_null(reviews, (rating >= high_rating) & (recommended == 0)).alias(
            "high_rating_not_recommended_rows"
        ),
        _count_if_or_null(reviews, (rating <= low_rating) & (recommended == 1)).alias(
            "low_rating_recommended_rows"
        ),
    )


def missingness(
    reviews: DataFrame, fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Count missing values per field. A skin type of 'unknown' counts as missing."""

    def build_missing_metrics(field: str) -> list[Column]:
        value = (
            F.nullif(field, F.lit(UNKNOWN)) if field == "skin_type" else F.col(field)
        )
        return [
            _count_if_or_null(reviews, value.isNull()).alias("missing_count"),
            F.count("*").alias("total_rows"),
        ]

    return stack_metrics(
        reviews, "field_name", {field: build_missing_metrics(field) for field in fields}
    )


def cleaning_losses(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count the values that cleaning drops, nulls, truncates or leaves intact in each staged numeric column."""
    return _count_cleaning_losses(raw_reviews, "raw_reviews", REVIEWS[1:]).union(
        _count_cleaning_losses(raw_products, "raw_products", PRODUCTS)
    )


def _count_cleaning_losses(
    raw: DataFrame, table_name: str, target_schema: StructType
) -> DataFrame:
    numeric_types = {
        staged_name(field.name): field.dataType
        for field in target_schema
        if field.dataType != TEXT
    }
    parsed = raw.select(
        has_product_id().alias("kept"),
        *numeric_types,
        *(lenient_double(F.col(name)).alias(f"{name}_read") for name in numeric_types),
    )

    def classify_outcome(name: str) -> Column:
        parsed_value = F.col(f"{name}_read")
        cast_value = parsed_value.try_cast(numeric_types[name])
        conditions = [
            ~F.col("kept"),
            ~is_present(F.col(name)),
            cast_value.isNull(),
            cast_value != parsed_value,
        ]
        return F.coalesce(
            *(F.when(condition, i) for i, condition in enumerate(conditions)),
            F.lit(len(conditions)),
        ).alias(name)

    # Few outcome combinations occur, so pre-aggregating them leaves very few rows for the wide aggregation.
    combinations = parsed.groupBy(*map(classify_outcome, numeric_types)).count()
    counts = {
        name: [
            F.expr(f"coalesce(sum(IF({name} = {i}, count, 0)), 0) AS {label}")
            for i, label in enumerate(CLEANING_OUTCOMES)
        ]
        for name in numeric_types
    }
    return stack_metrics(combinations, "column_name", counts).select(
        F.lit(table_name).alias("table_name"), "*"
    )


def join_integrity(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product ids that are missing from the catalogue, duplicated in it, or never reviewed."""
    review_counts = reviews.groupBy("product_id").agg(F.count("*").alias("review_rows"))
    listing_counts = products.groupBy("product_id").agg(
        F.count("*").alias("catalogue_rows")
    )
    review_rows = F.col("review_rows")
    catalogue_rows = F.col("catalogue_rows")
    problem = (
        F.when(catalogue_rows == 0, "orphan")
        .when(catalogue_rows > 1, "repeated")
        .when(review_rows == 0, "unreviewed")
    )
    joined_rows = (review_rows * catalogue_rows).alias("joined_rows")
    flagged = (
        review_counts.join(listing_counts, "product_id", "full")
        .fillna(0)
        .where(problem.isNotNull())
    )
    return flagged.select(
        "product_id", problem.alias("problem"), review_rows, catalogue_rows, joined_rows
    )


def rating_reconciliation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews per rating that are orphaned, rejected for an invalid date, or loaded into the collection."""
    date = F.col("submission_time")
    counts = reviews.groupBy("product_id", "rating").agg(
        F.count("*").alias("reviews"),
        F.count_if((date != NULL_MARKER) & strict_date(date).isNull()).alias(
            "bad_dates"
        ),
    )
    return (
        counts.join(count_listings(products), "product_id", "left")
        .groupBy("rating")
        .agg(
            F.expr("sum(reviews) AS review_count"),
            F.expr("sum(IF(listings IS NULL, reviews, 0)) AS orphan_count"),
            F.expr("sum(IF(listings IS NULL, 0, bad_dates)) AS rejected_count"),
            F.expr(
                "sum(IF(listings IS NULL, 0, reviews - bad_dates)) AS document_count"
            ),
            F.expr("sum(reviews * coalesce(listings, 0)) AS exported_rows"),
        )
    )


def catalogue_mismatches(raw_reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products whose reviews have a name, brand or price that matches none of their catalogue rows."""
    fields = [PRODUCTS[name] for name in DENORMALIZED_FIELDS]
    string_columns = [_canonical_string(field) for field in fields]

    def unpivot_attributes(df: DataFrame) -> DataFrame:
        variants = (
            df.groupBy("product_id", *DENORMALIZED_FIELDS)
            .count()
            .select("product_id", "count", *string_columns)
        )
        return variants.unpivot(
            ["product_id", "count"], list(DENORMALIZED_FIELDS), "detail", "value"
        )

    join_keys = ["product_id", "detail", "value"]
    review_values = unpivot_attributes(
        clean_fields(raw_reviews, [PRODUCTS["product_id"], *fields])
    )
    review_values = review_values.groupBy(*join_keys).agg(
        F.sum("count").alias("reviews")
    )
    catalogue_values = (
        unpivot_attributes(products)
        .groupBy(*join_keys)
        .agg(F.lit(True).alias("is_listed"))
    )

    def count_reviews_where(attribute: str, condition: Column) -> Column:
        return F.sum(
            F.when(
                (F.col("detail") == attribute) & condition, F.col("reviews")
            ).otherwise(0)
        )

    is_mismatch = F.col("value").isNotNull() & F.col("is_listed").isNull()
    return (
        review_values.join(catalogue_values, join_keys, "left")
        .groupBy("product_id")
        .agg(
            count_reviews_where("product_name", F.lit(True)).alias("review_count"),
            *(
                count_reviews_where(attribute, is_mismatch).alias(name)
                for attribute, name in DENORMALIZED_FIELDS.items()
            ),
        )
        .where(F.greatest(*DENORMALIZED_FIELDS.values()) > 0)
        .join(products.select("product_id").distinct(), "product_id")
    )


def delivery_drift(
    staged: DataFrame, stored: DataFrame, fields: Sequence[str] = DRIFT_FIELDS
) -> DataFrame:
    """Measure distribution drift between the cleaned `staged` reviews and the `stored` baseline, per file and field.

    Compare `missing_rate` with `stored_missing_rate` to detect a field that is no longer populated. `unseen_count`
    counts reviews with a value absent from the baseline, and `distance` is the total variation distance, from 0 to 1.
    Null is treated as its own value. If `stored` is empty, `stored_missing_rate` and `distance` are null.
    """

    def count_values(reviews: DataFrame, *group_columns: str) -> DataFrame:
        values = [
            F.struct(
                F.lit(name).alias("field"), F.col(name).cast("string").alias("text")
            )
            for name in fields
        ]
        combinations = (
            reviews.groupBy(*group_columns, *fields)
            .count()
            .withColumn("value", F.explode(F.array(*values)))
        )
        return combinations.groupBy(*group_columns, "value").agg(
            F.sum("count").alias("reviews")
        )

    baseline, baseline_metrics = checkpoint_with_metrics(
        count_values(stored), values=F.sum("reviews")
    )
    baseline_total = F.lit((baseline_metrics["values"] or 0) // len(fields))
    is_missing = F.expr(
        f"value.text IS NULL OR (value.field = 'skin_type' AND value.text = '{UNKNOWN}')"
    )
    missing_count = F.sum(F.when(is_missing, F.col("reviews")).otherwise(0))
    field_name = F.col("value.field").alias("field_name")
    baseline_missing_rates = baseline.groupBy(field_name).agg(
        (missing_count / F.sum("reviews")).alias("stored_missing_rate")
    )

    counts = checkpoint(
        count_values(typed_reviews(staged, ["source_file"]), "source_file")
    )
    file_totals = counts.groupBy("source_file").agg(
        F.expr(f"sum(reviews) DIV {len(fields)} AS review_count")
    )
    counts = lookup_join(
        lookup_join(counts, baseline.toDF("value", "stored"), ["value"], "left"),
        file_totals,
        ["source_file"],
    )
    # Baseline values absent from a file need no rows: their count is the baseline total minus the matched counts.
    baseline_count = F.coalesce("stored", F.lit(0))
    abs_diff_sum = F.sum(
        F.abs(
            F.col("reviews") / F.col("review_count")
            - F.try_divide(baseline_count, baseline_total)
        )
    )
    drift = counts.groupBy("source_file", field_name, "review_count").agg(
        (missing_count / F.col("review_count")).alias("missing_rate"),
        F.sum(F.when(baseline_count == 0, F.col("reviews")).otherwise(0)).alias(
            "unseen_count"
        ),
        (
            (
                abs_diff_sum
                + F.try_divide(baseline_total - F.sum(baseline_count), baseline_total)
            )
            / 2
        ).alias("distance"),
    )
    return drift.join(F.broadcast(baseline_missing_rates), "field_name", "left").select(
        "source_file",
        "field_name",
        "review_count",
        "missing_rate",
        "stored_missing_rate",
        "unseen_count",
        "distance",
    )
