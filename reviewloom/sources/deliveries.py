"""Readers for the review shards and product catalogue files in a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom import files
from reviewloom.sources.inputs import read_table, table_path
from reviewloom.sources.lines import read_lines
from reviewloom.sources.store import content_tag

# Glob patterns for delivered files.
REVIEW_SHARDS = "reviews_*_masked.csv"
CATALOGUE_FILES = "product_info*.csv"


class DeliveredFiles:
    """Delivered files of one type, stored in the input folder as raw files or as an archived line table."""

    def __init__(
        self, spark: SparkSession, folder: str, table: str, pattern: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.table = table
        self.pattern = pattern
        self.is_archived = files.exists(spark, table_path(folder, table))

    def lines(self) -> DataFrame:
        """Read the files as a line table."""
        if self.is_archived:
            return read_table(self.spark, self.folder, self.table)
        return read_lines(self.spark, self.folder, self.pattern)

    def file_tag(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only file metadata."""
        path, pattern = (
            (table_path(self.folder, self.table), "*")
            if self.is_archived
            else (self.folder, self.pattern)
        )
        return content_tag(
            self.spark.read.load(path, "binaryFile", pathGlobFilter=pattern).drop(
                "content"
            )
        )


def open_delivery(
    spark: SparkSession, folder: str
) -> tuple[DeliveredFiles, DeliveredFiles]:
    """Return the review shards and catalogue files in `folder`, which must exist."""
    files.require_folder(spark, folder)
    return (
        DeliveredFiles(spark, folder, "review_csv_lines", REVIEW_SHARDS),
        DeliveredFiles(spark, folder, "product_csv_lines", CATALOGUE_FILES),
    )
