"""Readers for the input tables in a data folder, each a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewloom import schemas

INPUT_SCHEMAS = {
    "review_csv_lines": schemas.LINES,
    "product_csv_lines": schemas.LINES,
    "raw_reviews": schemas.RAW_REVIEWS,
    "raw_products": schemas.RAW_PRODUCTS,
    "export_lines": schemas.LINES,
    "bulk_lines": schemas.LINES,
    "review_docs": schemas.DOCUMENTS,
    "doc_updates": schemas.DOCUMENT_UPDATES,
    "search_requests": schemas.SEARCH_REQUESTS,
}

BYTES_PER_BATCH = 256 * 2**30

# By default, a file stream ignores files modified more than a week before the newest file it has seen.
ANY_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, processing existing files and then new files as they arrive."""
    # The file stream source rejects a single file's path, but accepts a glob that matches only that path.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=ANY_FILE_AGE
    )
    return reader.schema(INPUT_SCHEMAS[name]).parquet(pattern)
