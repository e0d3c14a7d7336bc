"""Parse staged text into the typed review, product and ingredient tables.

Cleaning drops only rows without a product id. It does not deduplicate rows or validate ranges; the quality reports
measure duplicates and out-of-range values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from reviewloom.functions.parsing import (
    blank_to_null,
    lenient_int,
    try_parse_number,
    normalize_category,
)
from reviewloom.functions.predicates import is_present
from reviewloom.operators.numbering import with_surrogate_key
from reviewloom.schemas import INGREDIENT_TERMS, PRODUCTS, REVIEWS, TEXT
from reviewloom.session import built_once

SKINCARE = "Skincare"
PROVENANCE_COLUMNS = ("source_file", "source_row_number")

# Cleaned columns whose staged column is not simply `<name>_raw`.
_STAGED_COLUMN_NAMES = {
    "product_rating": "rating_raw",
    "product_review_count": "reviews_raw",
    "new_flag": "new_raw",
}

# Matches the delimiters around ingredient list entries: square brackets, single quotes and double quotes.
LIST_PUNCTUATION = r"""[\[\]'"]"""

# Matches one single- or double-quoted list entry.
QUOTED_ENTRY = r"""(['"])(.*?)\1"""


def staged_name(name: str) -> str:
    """Return the name of the staged source column for a cleaned column."""
    return _STAGED_COLUMN_NAMES.get(name, f"{name}_raw")


@built_once
def cleaned_column(name: str, kind: DataType) -> Column:
    """Build the expression that parses the named column from its staged text."""
    raw_col = F.col(staged_name(name))
    if name == "skin_type":
        return normalize_category(raw_col).alias(name)
    return (
        blank_to_null(raw_col) if kind == TEXT else try_parse_number(raw_col, kind)
    ).alias(name)


def has_product_id() -> Column:
    """Return a predicate for staged rows that have a product id. Cleaning drops all other rows."""
    return is_present(F.col("product_id_raw"))


def clean_fields(
    raw_df: DataFrame,
    fields: Sequence[StructField],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop staged rows without a product id, then select `passthrough_cols` followed by the cleaned `fields`."""
    cleaned_cols = [cleaned_column(field.name, field.dataType) for field in fields]
    return raw_df.where(has_product_id()).select(*passthrough_cols, *cleaned_cols)


def typed_reviews(raw_df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Clean reviews without assigning `review_id`. This is a plain projection, suited to streaming and statistics."""
    return clean_fields(raw_df, REVIEWS.fields[1:], passthrough_cols)


def with_review_ids(reviews: DataFrame) -> DataFrame:
    """Add a consecutive `review_id` from 1, ordered lexically by source file and then numerically by row number."""
    return with_surrogate_key(
        reviews, ["source_file"], lenient_int(F.col("source_row_number")), "review_id"
    )


def clean_reviews(raw_df: DataFrame) -> DataFrame:
    """Build the typed review table, including `review_id`."""
    return with_review_ids(typed_reviews(raw_df, PROVENANCE_COLUMNS)).selectExpr(
        *REVIEWS.names
    )


def clean_products(
    raw_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the typed product table. Duplicate products are preserved."""
    return clean_fields(raw_df, PRODUCTS.fields, passthrough_cols)


def in_category(category: str = SKINCARE) -> Column:
    """Return a predicate for products whose primary category exactly matches `category`."""
    return F.col("primary_category") == category


def ingredient_terms(
    products: DataFrame, category: str = SKINCARE, punctuation: str = LIST_PUNCTUATION
) -> DataFrame:
    """Return one row per ingredient mention in a category's products, lowercased and stripped of list punctuation.

    Lists are split at every comma, so '1,2-Diol' gives '1' and '2-diol'. Duplicates are preserved.
    """
    product_cols = INGREDIENT_TERMS.names[:-1]
    entries = F.split(F.regexp_replace("ingredients", punctuation, ""), ",")
    return (
        products.where(in_category(category))
        .select(*product_cols, F.explode(entries).alias("piece"))
        .where(F.trim("piece") != "")
        .select(*product_cols, F.lower(F.trim("piece")).alias("ingredient"))
    )


def highlight_tags(products: DataFrame) -> DataFrame:
    """Extract distinct (`product_id`, `highlight`) pairs from the marketing tags. A tag may contain commas."""
    tags = F.regexp_extract_all("highlights", F.lit(QUOTED_ENTRY), 2)
    return products.select("product_id", F.explode(tags).alias("highlight")).distinct()
