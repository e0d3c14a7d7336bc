"""Test that streaming results match batch results regardless of arrival order, batch boundaries and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from reviewloom.jobs.warehouse import Warehouse
from reviewloom.sources.store import Table
from reviewloom.streaming import reviews
from tests.helpers import assert_rows, rows


def inject_failure_after_write(patch, table_name):
    """Fail the stream after it commits to the given table, but before Spark checkpoints the batch as complete."""
    original_commit = Table._commit

    def commit_then_fail(table, *args):
        rows_written = original_commit(table, *args)
        if table.name == table_name:
            raise InterruptedError("stopped for the test")
        return rows_written

    patch.setattr(Table, "_commit", commit_then_fail)


def test_shards_are_staged_exactly_once_on_arrival(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()

    def run_staging_stream():
        reviews.start_staging_stream(
            str(landing_dir), Warehouse(spark, warehouse.root), files_per_batch=1
        ).awaitTermination()
        return warehouse.raw_reviews.read().select(
            "source_file", "source_row_number", "product_id_raw", "rating_raw"
        )

    assert_rows(run_staging_stream(), [])
    (landing_dir / "reviews_1_masked.csv").write_text(
        'product_id,rating\n"P\n1",5\nP2,4\n'
    )
    (landing_dir / "reviews_1_draft.csv").write_text("product_id\nP0\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_after_write(patch, warehouse.raw_reviews.name)
        run_staging_stream()

    late_file = landing_dir / "reviews_[2] 100%_masked.csv"
    late_file.write_text("locale,product_id\nfr,P3\n")
    os.utime(late_file, (86_400, 86_400))
    first_shard_rows = [
        ("reviews_1_masked.csv", "1", "P 1", "5"),
        ("reviews_1_masked.csv", "2", "P2", "4"),
    ]
    assert_rows(
        run_staging_stream(), [*first_shard_rows, (late_file.name, "1", "P3", None)]
    )
