"""Read folders of text files as line tables: `file_name`, a 1-based `line_number`, and `line_text` without its LF.

Every text format is parsed from a line table, whether read from a folder or archived as Parquet. The parsers
operate on blocks of consecutive lines, so even a single large file is processed by many tasks in parallel.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reviewloom import files
from reviewloom.operators.joins import lookup_join, checkpoint_and_measure
from reviewloom.operators.layout import repartition_for_expansion
from reviewloom.operators.numbering import exclusive_running_sum
from reviewloom.scratch import materialize_to_parquet, new_scratch_path

log = logging.getLogger(__name__)

BLOCK_LINES = 4096
BLOCK_KEYS = ["file_name", "block"]


def scan_text(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read the lines of text files into a `value` column, without line numbers. LF is the only line separator."""
    return spark.read.text(
        paths if isinstance(paths, str) else list(paths),
        lineSep="\n",
        pathGlobFilter=pattern,
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read the files in `folder` that match `pattern` as a line table, optionally restricted to `paths`.

    File names are relative to the folder. As usual in Spark, names that start with '_' or '.' are skipped.
    Large files are read in splits; a line's number is its position in its split plus the line count of earlier splits.
    """
    files.require_folder(spark, folder)
    sources = folder if paths is None else list(map(files.escape_glob, paths))
    # Materialize the scan, because two scans of the same files may produce different splits.
    raw_lines = materialize_to_parquet(
        scan_text(spark, sources, pattern).selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    folder_prefix = rf"\A[^/]*(?://[^/]*)?/(?:[^/]*/){{{files.depth(spark, folder)}}}"
    file_name = F.url_decode(
        F.replace(F.regexp_replace("path", folder_prefix, ""), F.lit("+"), F.lit("%2B"))
    )
    lines_before = exclusive_running_sum(
        F.col("lines"), Window.partitionBy("path").orderBy("split")
    )
    splits = checkpoint_and_measure(
        raw_lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            "path",
            "split",
            file_name.alias("file_name"),
            (lines_before + 1 - F.col("first_place")).alias("shift"),
        )
    )
    if not splits.row_count:
        log.warning("No lines in any file that matches %s in %s", pattern, folder)
    lines_with_offsets = lookup_join(raw_lines, splits, ["path", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "place + shift AS line_number", "line_text"
    )


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but also read dotfiles.

    Spark sources skip dotfiles, so they are first copied to the shared scratch folder under non-hidden names.
    """
    lines = read_lines(spark, folder)
    if not (hidden_files := files.list_hidden_files(spark, folder)):
        return lines
    scratch_dir = new_scratch_path(spark)
    for name in hidden_files:
        files.copy_file(spark, f"{folder}/{name}", f"{scratch_dir}/x{name}")
    return lines.union(
        read_lines(spark, scratch_dir).withColumn(
            "file_name", F.substr("file_name", F.lit(2))
        )
    )


def name_matches(pattern: str) -> Column:
    """Return a predicate that matches `file_name` against a case-sensitive pattern with '*' wildcards."""
    return F.col("file_name").like(
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
    )


def with_blocks(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add a `block` index shared by up to `lines_per_block` consecutive lines, and repartition by file and block.

    Spark would otherwise size tasks by the compressed size of the lines, which greatly underestimates the parsing cost.
    """
    blocks = lines.selectExpr(
        "*", f"(line_number - 1) DIV {lines_per_block:d} AS block"
    )
    # Spark would infer this filter on only one side of the summary join. Applying it to both enables shuffle reuse.
    return repartition_for_expansion(
        blocks.where("file_name IS NOT NULL AND block IS NOT NULL"), *BLOCK_KEYS
    )


def block_lines_window() -> WindowSpec:
    """Return a window over the lines of each block, ordered by line number."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy("line_number")


def file_blocks_window() -> WindowSpec:
    """Return a window over each file's block summaries (one row per block), ordered by block."""
    return Window.partitionBy("file_name").orderBy("block")
