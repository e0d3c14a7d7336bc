"""The end-to-end pipeline, from delivered CSV files to tables, reports and a loaded collection."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewloom import files
from reviewloom.jobs import export, load, reports, staging
from reviewloom.jobs.warehouse import Warehouse, rebuild_tables
from reviewloom.plans.staging import Renames
from reviewloom.schemas import LONG, TEXT, schema_of
from reviewloom.scratch import short_lived_tables
from reviewloom.session import literal_table
from reviewloom.sources.deliveries import open_delivery
from reviewloom.sources.lines import read_lines
from reviewloom.sources.store import run_concurrently

log = logging.getLogger(__name__)

Counts = dict[str, int]

REPORTED_STAGES = (
    "staged_reviews",
    "staged_products",
    "cleaned_reviews",
    "product_info",
    "ingredient_terms",
    "exported",
    "bulk_pairs",
    "rejected",
    "loaded",
)


def full_refresh(
    spark: SparkSession,
    input_folder: str,
    output_root: str,
    expected_count: int | None = None,
    strict: bool = False,
    review_renames: Renames = None,
    product_renames: Renames = None,
) -> DataFrame:
    """Rebuild the warehouse at `output_root` from a delivery, and return the row count of each stage.

    `input_folder` contains the review shards and catalogue files, or their line tables `review_csv_lines` and
    `product_csv_lines`. An interrupted run resumes from the unfinished step, provided the input files are
    unchanged. `expected_count` and `strict` are passed to the load step, which runs before the search report.
    `review_renames` and `product_renames` map source header names to the expected column names.
    """
    reviews, catalogue = open_delivery(spark, input_folder)
    warehouse = Warehouse(spark, output_root)

    def stage_files() -> Counts:
        return run_concurrently(
            spark,
            {
                "staged_reviews": lambda: staging.stage_review_files(
                    reviews.lines(), warehouse, review_renames
                ),
                "staged_products": lambda: staging.stage_product_files(
                    catalogue.lines(), warehouse, product_renames
                ),
            },
        )

    def clean_staged_data() -> Counts:
        return rebuild_tables(
            staging.staged_reviews(warehouse),
            staging.staged_products(warehouse),
            warehouse,
        )

    def write_statistics_report() -> Counts:
        reports.report_on_tables(warehouse)
        return {}

    def export_documents() -> Counts:
        return {
            "exported": export.export_documents(
                warehouse.reviews.read(), warehouse.products.read(), warehouse
            )
        }

    def write_bulk_chunks() -> Counts:
        return {
            "bulk_pairs": export.export_to_bulk(
                read_lines(spark, warehouse.export_files), warehouse
            )
        }

    def load_collection() -> Counts:
        chunks = read_lines(spark, warehouse.bulk_files)
        counts = load.load_collection(chunks, warehouse, expected_count, strict).first()
        return {"rejected": counts.rejected_count, "loaded": counts.loaded_count}

    def write_search_report() -> Counts:
        reports.write_search_report(
            warehouse.collection.read(), warehouse.search_results
        )
        return {}

    steps = {
        "stage": stage_files,
        "clean": clean_staged_data,
        "statistics": write_statistics_report,
        "export": export_documents,
        "bulk": write_bulk_chunks,
        # The step name includes the validation settings so that changing them reruns the load.
        f"load (expected count {expected_count}, strict {strict})": load_collection,
        "searches": write_search_report,
    }
    run_fingerprint = [
        reviews.file_tag(),
        catalogue.file_tag(),
        dict(review_renames or {}),
        dict(product_renames or {}),
    ]
    progress = _ProgressCheckpoint(
        spark, warehouse.path("refresh_progress.json"), run_fingerprint
    )
    counts: Counts = {}
    for name, step in steps.items():
        counts |= progress.once(name, step)
    rows = [(name, counts[name]) for name in REPORTED_STAGES]
    report = literal_table(spark, rows, schema_of(stage=TEXT, row_count=LONG))
    return warehouse.save("checks/stage_counts", report.coalesce(1))


class _ProgressCheckpoint:
    """Tracks a run's completed steps and their row counts in a JSON file alongside the output."""

    def __init__(self, spark: SparkSession, path: str, run: list) -> None:
        self.spark, self.path, self.run = spark, path, run
        try:
            saved_state = json.loads(files.read_text_file(spark, path) or "{}")
        except json.JSONDecodeError:
            log.warning("%s was cut short, so every step runs again", path)
            saved_state = {}
        self.finished: dict[str, Counts] = (
            saved_state["finished"] if saved_state.get("run") == run else {}
        )
        # Save immediately to invalidate another delivery's checkpoint before this run overwrites its output.
        self._save()

    def once(self, name: str, step: Callable[[], Counts]) -> Counts:
        """Run a step unless it has already completed. Steps overwrite their output, so they are safe to retry."""
        if name in self.finished:
            log.info("Skipping finished step %s", name)
        else:
            log.info("Running step %s", name)
            with short_lived_tables():
                self.finished[name] = step()
            self._save()
        return self.finished[name]

    def _save(self) -> None:
        files.write_text_file(
            self.spark,
            self.path,
            json.dumps({"run": self.run, "finished": self.finished}, indent=2),
        )
