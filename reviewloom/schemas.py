"""Explicit schemas for every table the library reads or writes. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, in schema order."""
    return {field.name: field.dataType for field in schema}


# Header names of a delivered review shard, excluding its two row index columns.
REVIEW_CSV_FIELDS = (
    "rating",
    "is_recommended",
    "helpfulness",
    "total_feedback_count",
    "total_neg_feedback_count",
    "total_pos_feedback_count",
    "submission_time",
    "review_text",
    "review_title",
    "skin_tone",
    "eye_color",
    "skin_type",
    "hair_color",
    "product_id",
    "product_name",
    "brand_name",
    "price_usd",
)

# Header names of a delivered catalogue file.
PRODUCT_CSV_FIELDS = (
    "product_id",
    "product_name",
    "brand_id",
    "brand_name",
    "loves_count",
    "rating",
    "reviews",
    "size",
    "variation_type",
    "variation_value",
    "variation_desc",
    "ingredients",
    "price_usd",
    "value_price_usd",
    "sale_price_usd",
    "limited_edition",
    "new",
    "online_only",
    "out_of_stock",
    "store_exclusive",
    "highlights",
    "primary_category",
    "secondary_category",
    "tertiary_category",
    "child_count",
    "child_max_price",
    "child_min_price",
)

# Map CSV header names to staging column names.
REVIEW_HEADERS = {"": "loaded_index", "Unnamed: 0": "unnamed_index"} | {
    name: f"{name}_raw" for name in REVIEW_CSV_FIELDS
}
PRODUCT_HEADERS = {name: f"{name}_raw" for name in PRODUCT_CSV_FIELDS}

LINES = schema_of(file_name=TEXT, line_number=LONG, line_text=TEXT)

RAW_REVIEWS = schema_of(
    source_file=TEXT,
    source_row_number=TEXT,
    **dict.fromkeys(REVIEW_HEADERS.values(), TEXT),
)
RAW_PRODUCTS = schema_of(**dict.fromkeys(PRODUCT_HEADERS.values(), TEXT))

APPENDED_SHARDS = schema_of(source_file=TEXT, digest=TEXT)

FEEDBACK_COUNTERS = (
    "total_feedback_count",
    "total_neg_feedback_count",
    "total_pos_feedback_count",
)

# Columns that come from the review itself.
REVIEW_DETAILS = {
    "rating": INT,
    "is_recommended": INT,
    "helpfulness": DOUBLE,
    **dict.fromkeys(FEEDBACK_COUNTERS, INT),
    "submission_time": TEXT,
    "review_text": TEXT,
    "review_title": TEXT,
    "skin_tone": TEXT,
    "eye_color": TEXT,
    "skin_type": TEXT,
    "hair_color": TEXT,
}

# Catalogue columns denormalised into each document.
PRODUCT_DETAILS = {
    "product_name": TEXT,
    "brand_name": TEXT,
    "primary_category": TEXT,
    "secondary_category": TEXT,
    "tertiary_category": TEXT,
    "price_usd": DOUBLE,
}

REVIEWS = schema_of(review_id=LONG, **REVIEW_DETAILS, product_id=TEXT)

PRODUCTS = schema_of(
    product_id=TEXT,
    product_name=TEXT,
    brand_id=INT,
    brand_name=TEXT,
    loves_count=INT,
    product_rating=DOUBLE,
    product_review_count=INT,
    ingredients=TEXT,
    price_usd=DOUBLE,
    limited_edition=INT,
    new_flag=INT,
    online_only=INT,
    out_of_stock=INT,
    store_exclusive=INT,
    highlights=TEXT,
    primary_category=TEXT,
    secondary_category=TEXT,
    tertiary_category=TEXT,
)

# One row per mention of an ingredient.
INGREDIENT_TERMS = schema_of(
    product_id=TEXT,
    brand_name=TEXT,
    product_name=TEXT,
    primary_category=TEXT,
    secondary_category=TEXT,
    ingredient=TEXT,
)

# A review joined to its product, as exported from the warehouse. The date is still an unvalidated string.
EXPORTED_DOCUMENTS = schema_of(
    review_id=LONG, product_id=TEXT, **PRODUCT_DETAILS, **REVIEW_DETAILS
)

# Decoded documents use 64-bit integers until their range is validated on load into the collection.
DECODED_DOCUMENTS = schema_of(
    **{
        name: LONG if data_type == INT else data_type
        for name, data_type in types_of(EXPORTED_DOCUMENTS).items()
    }
)

# Validated documents in the collection, with `submission_time` parsed as a date.
DOCUMENTS = schema_of(**types_of(EXPORTED_DOCUMENTS) | {"submission_time": DATE})

# Stored documents also record the sequence number of their latest update.
STORED_DOCUMENTS = schema_of(**types_of(DOCUMENTS), update_seq=LONG)

DOCUMENT_UPDATES = schema_of(update_seq=LONG, sent_at=TIMESTAMP, **types_of(DOCUMENTS))

SEARCH_REQUESTS = schema_of(
    request_id=LONG,
    search_field=TEXT,
    query_text=TEXT,
    result_size=INT,
    min_rating=INT,
    max_rating=INT,
)
