"""Upsert documents and catalogues into stored tables. The previous version stays readable until a merge completes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.joins import (
    MeasuredDataFrame,
    lookup_join,
    checkpoint_and_measure,
)
from reviewloom.plans.cleaning import ingredient_terms
from reviewloom.plans.documents import with_new_details
from reviewloom.schemas import PRODUCT_DETAILS


def _with_outcome(
    existing: DataFrame, merged: DataFrame, changed_keys: MeasuredDataFrame
) -> DataFrame:
    """Add an `outcome` column to the merged rows: 'inserted' or 'replaced' for changed keys, otherwise 'kept'."""
    join_keys = changed_keys.frame.columns
    replaced_keys = lookup_join(
        existing.select(*join_keys), changed_keys, join_keys, "semi"
    ).distinct()
    outcomes = changed_keys.frame.join(
        replaced_keys.withColumn("outcome", F.lit("replaced")), join_keys, "left"
    )
    joined = lookup_join(
        merged, outcomes.fillna({"outcome": "inserted"}), join_keys, "left"
    )
    return joined.selectExpr(*merged.columns, "coalesce(outcome, 'kept') AS outcome")


def upsert_documents(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert full documents into the collection, keeping the version with the highest `update_seq` for each id.

    Returns the merged collection with each document's `outcome`.
    """
    existing = warehouse.collection.read()
    warehouse.collection.merge(updates, compact=True)
    merged = warehouse.collection.read()
    has_update_seq = F.col("update_seq").isNotNull()
    docs_with_outcome = _with_outcome(
        existing,
        merged.where(has_update_seq),
        checkpoint_and_measure(updates.select("review_id").distinct()),
    )
    return docs_with_outcome.union(
        merged.where(~has_update_seq).withColumn("outcome", F.lit("kept"))
    )


def merge_products(updates: MeasuredDataFrame, warehouse: Warehouse) -> None:
    """Upsert products, replacing all stored rows with a matching id. `updates` must have one row per id.

    The ingredient table is rebuilt in the same commit.
    """
    unchanged = lookup_join(
        warehouse.products.read(), updates.select("product_id"), ["product_id"], "anti"
    )
    with warehouse.cleaned.change():
        warehouse.products.publish(unchanged.unionByName(updates.frame))
        warehouse.ingredients.publish(ingredient_terms(warehouse.products.read()))


def upsert_catalogue(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert `products` (one row per id). Returns the merged product table with each row's `outcome`."""
    existing = warehouse.products.read()
    updates = checkpoint_and_measure(products)
    merge_products(updates, warehouse)
    return _with_outcome(
        existing, warehouse.products.read(), updates.select("product_id")
    )


def refresh_document_products(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the stored documents with the names, categories and prices in `products` (one row per id).

    Returns the documents that changed, with their new details and their old price.
    """
    existing = warehouse.collection.read()
    refreshed = with_new_details(
        existing,
        checkpoint_and_measure(products.select("product_id", *PRODUCT_DETAILS)),
    )
    warehouse.collection.publish(refreshed.selectExpr(*existing.columns))
    return refreshed.where("changed").select(
        "review_id", "product_id", *PRODUCT_DETAILS, "old_price_usd"
    )
