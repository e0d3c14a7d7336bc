"""Shared helpers for reading query inputs and opening the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.operators.layout import ensure_min_partitions
from reviewloom.plans import cleaning
from reviewloom.scratch import new_scratch_path
from reviewloom.sources.inputs import read_table


def open_warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    """Open the warehouse at `root`, defaulting to an empty one in the scratch directory."""
    return Warehouse(spark, root or new_scratch_path(spark))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the reviews. Review IDs are omitted because the statistics do not need them."""
    return cleaning.typed_reviews(read_table(spark, data_dir, "raw_reviews"))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the product catalogue."""
    return cleaning.clean_products(read_table(spark, data_dir, "raw_products"))


def read_ingredient_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue and extract ingredient mentions for skincare products."""
    return cleaning.ingredient_terms(read_products(spark, data_dir))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document collection."""
    return read_table(spark, data_dir, "review_docs")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document collection with enough partitions to run text analysis on all cores."""
    return ensure_min_partitions(read_documents(spark, data_dir), "review_id")
