"""Merge new documents, catalogues and full deliveries into stored and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom import schemas
from reviewloom.jobs import deliveries, staging, updates
from reviewloom.jobs.warehouse import (
    PUBLISHED_COLLECTION,
    PUBLISHED_EXPORT,
    rebuild_tables,
)
from reviewloom.plans.documents import delivered_products, review_documents
from reviewloom.queries.common import open_warehouse, read_documents, read_products
from reviewloom.queries.interchange import DOCUMENT_COLUMNS_SQL, EXPORTED_DOCUMENTS_SQL
from reviewloom.queries.tables import (
    CATALOGUE_RECORDS_SQL,
    CLEANED_PRODUCTS_SQL,
    CLEANED_REVIEWS_SQL,
    DELIVERED_REVIEWS_SQL,
    INGREDIENT_TERMS_SQL,
    PRODUCT_COLUMNS_SQL,
    STAGED_REVIEWS_SQL,
)
from reviewloom.schemas import PRODUCT_DETAILS
from reviewloom.sources.database import describe_columns
from reviewloom.sources.inputs import read_table

DATABASE = "reviewloom"


def document_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert a batch of documents into the collection, keeping the latest version for each review ID."""
    warehouse = open_warehouse(spark, root)
    warehouse.collection.start_with(read_documents(spark, data_dir))
    return updates.upsert_documents(
        read_table(spark, data_dir, "doc_updates"), warehouse
    )


UPDATED_DOCUMENTS_SQL = f"""
SELECT {DOCUMENT_COLUMNS_SQL}, update_seq FROM (FROM review_docs UNION ALL BY NAME FROM doc_updates)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY update_seq DESC NULLS LAST) = 1
"""
MERGED_DOCUMENTS_SQL = f"""
SELECT *, CASE WHEN update_seq IS NULL THEN 'kept'
    WHEN review_id IN (SELECT review_id FROM review_docs) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM ({UPDATED_DOCUMENTS_SQL})
"""


def catalogue_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the newly delivered catalogue into the product table."""
    warehouse = open_warehouse(spark, root)
    warehouse.products.start_with(read_products(spark, data_dir))
    return updates.upsert_catalogue(
        delivered_products(read_table(spark, data_dir, "product_csv_lines")), warehouse
    )


DELIVERED_PRODUCTS_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL} FROM ({CATALOGUE_RECORDS_SQL}) WHERE product_id_raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id_raw ORDER BY file_name DESC, record_number DESC) = 1
"""
MERGED_CATALOGUE_SQL = f"""
WITH stored AS ({CLEANED_PRODUCTS_SQL}), delivered AS ({DELIVERED_PRODUCTS_SQL})
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN delivered USING (product_id)
UNION ALL
SELECT *, CASE WHEN product_id IN (SELECT product_id FROM stored) THEN 'replaced' ELSE 'inserted' END FROM delivered
"""


def refresh_document_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update documents with the new catalogue's names, categories and prices, and return the changed documents."""
    warehouse = open_warehouse(spark, root)
    warehouse.collection.start_with(read_documents(spark, data_dir))
    product_updates = delivered_products(
        read_table(spark, data_dir, "product_csv_lines")
    )
    return updates.refresh_document_products(product_updates, warehouse)


REFRESHED_DOCUMENTS_SQL = f"""
SELECT review_id, product_id, {", ".join(f"delivered.{name}" for name in PRODUCT_DETAILS)},
    stored.price_usd AS old_price_usd
FROM review_docs stored JOIN ({DELIVERED_PRODUCTS_SQL}) delivered USING (product_id)
WHERE {" OR ".join(f"stored.{name} IS DISTINCT FROM delivered.{name}" for name in PRODUCT_DETAILS)}
"""


def apply_delivery(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Idempotently merge the delivered reviews and products into the warehouse and return the changed documents."""
    warehouse = open_warehouse(spark, root)
    if not warehouse.reviews.exists():
        rebuild_tables(
            *(
                read_table(spark, data_dir, name)
                for name in ("raw_reviews", "raw_products")
            ),
            warehouse,
        )
    return deliveries.apply_delivery(data_dir, warehouse)


CHANGED_DOCUMENTS_SQL = f"""
WITH old_reviews AS ({CLEANED_REVIEWS_SQL}),
all_reviews AS (
    FROM old_reviews UNION ALL
    SELECT * REPLACE (review_id + (SELECT count(*) FROM old_reviews) AS review_id) FROM ({DELIVERED_REVIEWS_SQL})),
earlier AS (SELECT {DOCUMENT_COLUMNS_SQL} FROM old_reviews JOIN ({CLEANED_PRODUCTS_SQL}) USING (product_id)),
later AS (SELECT {DOCUMENT_COLUMNS_SQL} FROM all_reviews JOIN ({MERGED_CATALOGUE_SQL}) USING (product_id)),
differing AS ((FROM later EXCEPT ALL FROM earlier) UNION ALL (FROM earlier EXCEPT ALL FROM later))
SELECT *, CASE WHEN review_id IN (SELECT review_id FROM earlier) THEN 'replaced' ELSE 'inserted' END AS outcome
FROM later SEMI JOIN differing USING (review_id)
"""


def publish_database(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Publish the tables to `database`, append and merge updates, and return the resulting column statistics."""
    warehouse = open_warehouse(spark, root)
    rebuild_tables(
        read_table(spark, data_dir, "raw_reviews"),
        read_table(spark, data_dir, "raw_products"),
        warehouse,
    )
    warehouse.exported.overwrite(
        review_documents(warehouse.reviews.read(), warehouse.products.read())
    )
    warehouse.collection.overwrite(read_documents(spark, data_dir))
    warehouse.publish_as(database)

    staging.stage_review_files(
        read_table(spark, data_dir, "review_csv_lines"), warehouse
    )
    staging.append_staged_reviews(warehouse)
    warehouse.collection.merge(read_table(spark, data_dir, "doc_updates"), compact=True)
    return describe_columns(
        spark, database, warehouse.published_names.values(), from_footers=True
    )


PUBLISHED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, unnest({schema.names}) AS column_name,"
    f" unnest(range(1, {len(schema) + 1}))::INT AS column_position,"
    f" unnest({[field.dataType.simpleString() for field in schema]}) AS data_type, count(*) AS row_count,"
    f" unnest([{', '.join(f'count(*) - count({column})' for column in schema.names)}]) AS null_count FROM ({source_sql})"
    for name, schema, source_sql in [
        (
            "raw_reviews_staging",
            schemas.RAW_REVIEWS,
            f"FROM raw_reviews UNION ALL FROM ({STAGED_REVIEWS_SQL})",
        ),
        ("raw_product_info_staging", schemas.RAW_PRODUCTS, "FROM raw_products"),
        ("cleaned_reviews", schemas.REVIEWS, CLEANED_REVIEWS_SQL),
        ("product_info", schemas.PRODUCTS, CLEANED_PRODUCTS_SQL),
        ("ingredient_terms", schemas.INGREDIENT_TERMS, INGREDIENT_TERMS_SQL),
        (PUBLISHED_EXPORT, schemas.EXPORTED_DOCUMENTS, EXPORTED_DOCUMENTS_SQL),
        (PUBLISHED_COLLECTION, schemas.DOCUMENTS, UPDATED_DOCUMENTS_SQL),
    ]
)
