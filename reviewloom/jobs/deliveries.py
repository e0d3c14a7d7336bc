"""Incrementally merge a delivery into the cleaned tables and export only the changed documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom import files
from reviewloom.jobs.staging import make_table_quarantine, find_new_shards
from reviewloom.jobs.updates import merge_products
from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.joins import (
    MeasuredDataFrame,
    lookup_join,
    checkpoint_and_measure,
)
from reviewloom.plans.cleaning import clean_reviews
from reviewloom.plans.documents import (
    delivered_products,
    documents_of_changed_products,
    review_documents,
)
from reviewloom.plans.staging import Renames, stage_reviews
from reviewloom.schemas import EXPORTED_DOCUMENTS, TEXT, schema_of, types_of
from reviewloom.scratch import materialize_to_parquet
from reviewloom.sources.delimited import NULL_MARKER, write_delimited
from reviewloom.sources.deliveries import open_delivery
from reviewloom.sources.store import Table, run_concurrently, content_tag

CHANGED_DOCUMENTS_SCHEMA = schema_of(**types_of(EXPORTED_DOCUMENTS), outcome=TEXT)


def apply_delivery(
    folder: str,
    warehouse: Warehouse,
    review_renames: Renames = None,
    product_renames: Renames = None,
) -> DataFrame:
    """Append a folder's reviews with new ids, upsert its catalogue, and return the new or changed documents.

    `outcome` is 'inserted' if the review had no document before, otherwise 'replaced'. The documents are also exported
    to a separate folder under `export/deliveries`. The renames map source header names to the expected ones.

    All tables are committed atomically. The operation is idempotent: reapplying a delivery changes nothing and returns
    the same documents, and previously applied shards are skipped even if they arrive in another delivery.
    """
    shards, catalogue = open_delivery(warehouse.spark, folder)

    def read_reviews() -> tuple[DataFrame, str]:
        staged_df = materialize_to_parquet(
            stage_reviews(
                shards.lines(),
                review_renames,
                make_table_quarantine(warehouse.broken_review_files),
            )
        )
        return staged_df, content_tag(staged_df)

    def read_products() -> tuple[MeasuredDataFrame, str]:
        measured_products = checkpoint_and_measure(
            delivered_products(
                catalogue.lines(),
                product_renames,
                make_table_quarantine(warehouse.broken_product_files),
            )
        )
        return measured_products, content_tag(measured_products.frame)

    parsed = run_concurrently(
        warehouse.spark, {"reviews": read_reviews, "products": read_products}
    )
    (staged_df, products), content_tags = zip(*parsed.values())
    delivery_id = hashlib.sha256(" ".join(content_tags).encode()).hexdigest()[:16]

    # Finish the previous export in case that run was interrupted after its commit.
    if previous_delivery_id := warehouse.cleaned.current().notes.get("last_delivery"):
        _export_changes(_get_changes_table(warehouse, previous_delivery_id), warehouse)
    changes_table = _get_changes_table(warehouse, delivery_id)
    if not changes_table.exists():
        with warehouse.cleaned.change() as commit:
            changes_table.publish(_merge_delivery(staged_df, products, warehouse))
            commit.notes["last_delivery"] = delivery_id
    _export_changes(changes_table, warehouse)
    return changes_table.read()


def _get_changes_table(warehouse: Warehouse, delivery_id: str) -> Table:
    return warehouse.table(
        f"deliveries/{delivery_id}", CHANGED_DOCUMENTS_SCHEMA, warehouse.cleaned
    )


def _merge_delivery(
    staged_df: DataFrame, products: MeasuredDataFrame, warehouse: Warehouse
) -> DataFrame:
    changed_docs_df = documents_of_changed_products(
        warehouse.reviews.read(), warehouse.products.read(), products.frame
    )

    new_shards = find_new_shards(staged_df, warehouse.applied_shards)
    cleaned_df = clean_reviews(
        lookup_join(staged_df, new_shards, ["source_file"], "semi")
    )
    new_reviews_df = materialize_to_parquet(
        cleaned_df.withColumn(
            "review_id", F.col("review_id") + warehouse.reviews.stored_rows()
        )
    )
    warehouse.reviews.append(new_reviews_df)
    warehouse.applied_shards.append(new_shards.frame)
    merge_products(products, warehouse)
    return changed_docs_df.union(
        review_documents(new_reviews_df, warehouse.products.read()).withColumn(
            "outcome", F.lit("inserted")
        )
    )


def _export_changes(changes_table: Table, warehouse: Warehouse) -> None:
    folder = f"{warehouse.delivery_exports}/{changes_table.stamp()}"
    if not files.exists(warehouse.spark, f"{folder}/_SUCCESS"):
        write_delimited(changes_table.read().drop("outcome"), folder, NULL_MARKER)
