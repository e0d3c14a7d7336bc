"""Parse delivered CSV files into staging rows: unvalidated strings, sanitized for storage as tab-separated lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.parsing import sanitize_text
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.schemas import (
    PRODUCT_HEADERS,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    REVIEW_HEADERS,
)
from reviewloom.sources.csv_records import read_headers, read_records, split_records
from reviewloom.sources.deliveries import REVIEW_SHARDS
from reviewloom.sources.lines import name_matches

Renames = Mapping[str, str] | None
QuarantineHandler = Callable[[DataFrame], object] | None


def stage_reviews(
    lines: DataFrame,
    renames: Renames = None,
    quarantine: QuarantineHandler = None,
    pattern: str = REVIEW_SHARDS,
) -> DataFrame:
    """Parse the review shards in `lines` into one staging row per record, with its source file and record number.

    `renames` maps source header names to the expected ones. `quarantine` is called with the lines of malformed files.
    """
    shards = lines.where(name_matches(pattern))
    records = read_records(
        shards, REVIEW_HEADERS, sanitize_text, renames=renames, quarantine=quarantine
    )
    provenance = [
        "file_name AS source_file",
        "CAST(record_number AS STRING) AS source_row_number",
    ]
    return records.selectExpr(*provenance, *RAW_REVIEWS.names[2:])


def stage_products(
    lines: DataFrame,
    renames: Renames = None,
    quarantine: QuarantineHandler = None,
    with_provenance: bool = False,
) -> DataFrame:
    """Parse catalogue `lines` into one staging row per record, optionally prepending `file_name` and `record_number`."""
    provenance = ["file_name", "record_number"] if with_provenance else []
    records = read_records(
        lines, PRODUCT_HEADERS, sanitize_text, renames=renames, quarantine=quarantine
    )
    return records.selectExpr(*provenance, *RAW_PRODUCTS.names)


def audit_csv_files(
    lines: DataFrame, headers: Mapping[str, str], pattern: str = "*"
) -> DataFrame:
    """Report per-file issues that staging silently tolerates: missing or unknown columns, and wrong field counts.

    A file with only blank lines or with an unclosed quote is reported with no records and every column missing.
    """
    records, malformed_lines, _ = split_records(lines)
    file_headers = checkpoint_and_measure(read_headers(records))
    field_count_diff = F.size("fields") - F.col("width")
    record_counts = (
        lookup_join(
            records,
            file_headers.select("file_name", "size(header) AS width"),
            ["file_name"],
        )
        .select("file_name", field_count_diff.alias("surplus"))
        .groupBy("file_name")
        .agg(
            (F.count("*") - 1).alias("record_count"),
            F.count_if(F.col("surplus") < 0).alias("short_records"),
            F.count_if(F.col("surplus") > 0).alias("long_records"),
        )
    )
    malformed_files = malformed_lines.groupBy("file_name").agg(
        F.lit(True).alias("has_unclosed_quote")
    )
    audit = lines.select("file_name").distinct()
    for file_metadata in (record_counts, file_headers.frame, malformed_files):
        audit = audit.join(file_metadata, "file_name", "left")
    expected_header = F.lit(list(headers))
    actual_header = F.coalesce("header", F.array())
    return (
        audit.fillna(0)
        .fillna(False)
        .select(
            "file_name",
            (name_matches(pattern) & ~F.col("has_unclosed_quote")).alias("is_staged"),
            "record_count",
            "short_records",
            "long_records",
            F.to_json(F.array_except(expected_header, actual_header)).alias(
                "absent_columns"
            ),
            F.to_json(F.array_except(actual_header, expected_header)).alias(
                "unknown_columns"
            ),
            "has_unclosed_quote",
        )
    )
