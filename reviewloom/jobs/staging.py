"""Stage delivered CSV files as tab-separated files, and append them to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.joins import (
    MeasuredDataFrame,
    lookup_join,
    checkpoint_and_measure,
)
from reviewloom.plans.staging import (
    QuarantineHandler,
    Renames,
    stage_products,
    stage_reviews,
)
from reviewloom.schemas import RAW_PRODUCTS, RAW_REVIEWS
from reviewloom.sources.delimited import read_delimited, write_delimited
from reviewloom.sources.store import Table, content_digest, content_tag


def make_table_quarantine(table: Table) -> QuarantineHandler:
    """Return a quarantine handler that idempotently appends the lines of unreadable files to `table`."""
    return lambda lines: table.append(lines, content_tag(lines))


def stage_review_files(
    lines: DataFrame, warehouse: Warehouse, renames: Renames = None
) -> int:
    """Overwrite the review staging files with a delivery's records. Returns the number of rows written."""
    staged = stage_reviews(
        lines, renames, make_table_quarantine(warehouse.broken_review_files)
    )
    return write_delimited(staged, warehouse.review_staging_files)


def stage_product_files(
    lines: DataFrame, warehouse: Warehouse, renames: Renames = None
) -> int:
    """Overwrite the catalogue staging files with a delivery's records. Returns the number of rows written."""
    staged = stage_products(
        lines, renames, make_table_quarantine(warehouse.broken_product_files)
    )
    return write_delimited(staged, warehouse.product_staging_files)


def find_new_shards(staged: DataFrame, processed_shards: Table) -> MeasuredDataFrame:
    """Return the file name and content digest of each staged review shard that is not in `processed_shards`."""
    shards = staged.groupBy("source_file").agg(content_digest())
    return checkpoint_and_measure(
        shards.join(processed_shards.read(), shards.columns, "anti")
    )


def staged_reviews(warehouse: Warehouse) -> DataFrame:
    """Read the review staging files."""
    return read_delimited(
        warehouse.spark, warehouse.review_staging_files, RAW_REVIEWS.names
    )


def staged_products(warehouse: Warehouse) -> DataFrame:
    """Read the catalogue staging files."""
    return read_delimited(
        warehouse.spark, warehouse.product_staging_files, RAW_PRODUCTS.names
    )


def append_staged_reviews(warehouse: Warehouse) -> DataFrame:
    """Append the review staging files to the staging table, and return before and after row counts per source file.

    Shards are identified by file name and content digest, since names get reused. A previously appended shard is
    skipped, even as part of a larger delivery, while new content under an existing name is appended.
    """
    staged = staged_reviews(warehouse)
    counts_before = (
        warehouse.raw_reviews.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("rows_before"))
    )
    new_shards = find_new_shards(staged, warehouse.appended_shards)
    if new_shards.row_count:
        with warehouse.staged.change():
            warehouse.raw_reviews.append(
                lookup_join(staged, new_shards, ["source_file"], "semi")
            )
            warehouse.appended_shards.append(new_shards.frame)
    counts_after = (
        warehouse.raw_reviews.read()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(F.col("product_id_raw").isNull()).alias("null_product_rows"),
        )
    )
    return (
        counts_after.join(counts_before, "source_file", "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            *counts_after.columns[1:],
        )
    )
