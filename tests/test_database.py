"""Tests for describing published tables from Parquet footer statistics, using synthetic rows and simulated corruption."""

from __future__ import annotations

from pathlib import Path

import pytest

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.schemas import DOCUMENT_UPDATES, DOCUMENTS, RAW_REVIEWS
from reviewloom.sources.database import describe_columns
from tests.helpers import document, rows, table

DATABASE = "described"


@pytest.fixture
def published(spark, tmp_path):
    """Return a published warehouse with empty tables and appended or merged tables covering nulls, empty strings and duplicates."""
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    warehouse.raw_reviews.overwrite(
        table(spark, RAW_REVIEWS, [{"source_file": "a", "rating_raw": ""}] * 2)
    )
    warehouse.collection.overwrite(
        table(spark, DOCUMENTS, [document(1, rating=1), document(2, review_text="")])
    )
    warehouse.publish_as(DATABASE)
    warehouse.raw_reviews.append(table(spark, RAW_REVIEWS, [{}]))
    warehouse.collection.merge(
        table(
            spark,
            DOCUMENT_UPDATES,
            [document(1, price_usd=float("nan"), update_seq=1)] * 2,
        )
    )
    return warehouse


def describe_published_tables(warehouse, from_footers):
    return rows(
        describe_columns(
            warehouse.spark, DATABASE, warehouse.published_names.values(), from_footers
        )
    )


def corrupt_data_pages(directory):
    """Zero out the data pages of each Parquet file in the directory, leaving only the footers readable."""
    for path in Path(directory).glob("*.parquet"):
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(content[:4] + bytes(footer_start - 4) + content[footer_start:])
        path.with_name(f".{path.name}.crc").write_bytes(b"")


def test_footer_stats_match_full_scan_without_reading_data_pages(spark, published):
    scan_stats = describe_published_tables(published, from_footers=False)
    original_conf = spark.conf.getAll
    assert ("raw_reviews_staging", "rating_raw", 5, "string", 3, 1) in scan_stats
    assert ("product_info", "product_id", 1, "string", 0, 0) in scan_stats
    for published_table in published.published_names:
        corrupt_data_pages(published_table.plain_folder())
    assert describe_published_tables(published, from_footers=True) == scan_stats
    assert spark.conf.getAll == original_conf


def test_scans_only_tables_with_missing_footer_stats(spark, published):
    published.raw_reviews.append(
        table(spark, RAW_REVIEWS, [{"review_text_raw": "long " * 2000}, {}]).coalesce(1)
    )
    scan_stats = describe_published_tables(published, from_footers=False)
    corrupt_data_pages(published.collection.plain_folder())
    assert describe_published_tables(published, from_footers=True) == scan_stats
