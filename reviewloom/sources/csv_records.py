"""Parse quoted CSV files into numbered records, resolving columns from each file's own header.

Spark's CSV source is unsuitable here. In multiline mode it reads a whole file in one task, it maps the columns of
all files in a folder by their position in the first file's header, and it cannot number records.

Whether a line ends inside quotes depends on whether it started inside them, so the end state of each line, and then
of each block of lines, is computed for both start states. Chaining a file's block summaries gives each block its
actual start state and the number of preceding records.

An unclosed quote would merge the records that follow it. It is detected when a file ends inside quotes, or when a
multiline field is closed by a later quote in the middle of a field. The entire file is then quarantined, regardless
of its size, and the remaining files are read as usual.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join
from reviewloom.operators.numbering import join_block_summaries, exclusive_running_sum
from reviewloom.schemas import LINES
from reviewloom.scratch import materialize_to_parquet
from reviewloom.sources.lines import (
    BLOCK_KEYS,
    BLOCK_LINES,
    file_blocks_window,
    block_lines_window,
    with_blocks,
)

log = logging.getLogger(__name__)

# A quote only opens a quoted field at the start of the field. Elsewhere, as in 4" x 2", it is a literal character.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_FIELD_PREFIX})?+[^,]*+)"
_CLOSES_WITHIN_FIELD = r'\A(?:[^"]++|"")*+"(?!,|\r?\z)'

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class ParsedFiles(NamedTuple):
    """Records from valid files, raw lines from files with an unclosed quote, and the first malformed file's name."""

    records: DataFrame
    broken_lines: DataFrame
    first_broken: str | None


def read_records(
    lines: DataFrame,
    header_to_column: Mapping[str, str],
    clean_value: Callable[[Column], Column] = lambda value: value,
    lines_per_block: int = BLOCK_LINES,
    renames: Mapping[str, str] | None = None,
    quarantine: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Parse a line table into data records: `file_name`, a 1-based `record_number`, and a string column per header.

    `header_to_column` maps header names to column names, and `renames` maps alternative header names to the expected
    ones. Other fields are ignored. `clean_value` is applied to every value; empty results and fields missing from the
    file or record become null. Files with an unclosed quote yield no records: a warning is logged and their lines are
    passed to `quarantine`.
    """
    records, malformed_lines, first_malformed_file = split_records(
        lines, lines_per_block
    )
    if first_malformed_file is not None:
        log.warning(
            "Files with an unclosed quote are set aside, the first being %s",
            first_malformed_file,
        )
        if quarantine:
            quarantine(malformed_lines)
    header = F.col("header")
    if renames:
        rename_map = F.map_from_arrays(
            F.lit(list(renames)), F.lit(list(renames.values()))
        )
        header = F.transform(
            header, lambda name: F.coalesce(F.try_element_at(rename_map, name), name)
        )
    indices = F.transform(
        F.lit(list(header_to_column)),
        lambda name: F.array_position(header, name).cast("int") - 1,
    )
    indices_by_file = read_headers(records).select("file_name", indices.alias("places"))
    values = F.transform("places", lambda index: clean_value(F.get("fields", index)))
    columns = [
        f"nullif(values[{i}], '') AS `{name}`"
        for i, name in enumerate(header_to_column.values())
    ]
    return (
        lookup_join(
            records.where(F.col("record_number") > 0), indices_by_file, ["file_name"]
        )
        .select("file_name", "record_number", values.alias("values"))
        .selectExpr("file_name", "record_number", *columns)
    )


def read_headers(records: DataFrame) -> DataFrame:
    """Return each file's `header` from the records produced by `split_records`."""
    return records.where(F.col("record_number") == 0).select(
        "file_name", F.col("fields").alias("header")
    )


def split_records(lines: DataFrame, lines_per_block: int = BLOCK_LINES) -> ParsedFiles:
    """Parse a line table into records with `file_name`, `record_number` (0 for the header) and unquoted `fields`."""
    observation = Observation()
    first_malformed_file = F.expr("min(IF(is_broken, file_name, NULL)) AS first_broken")
    all_lines = materialize_to_parquet(
        _number_records(lines, lines_per_block).observe(
            observation, first_malformed_file
        )
    )
    valid_lines = all_lines.where("NOT is_broken")
    single_line = valid_lines.where("is_whole").select(
        "file_name", "record_number", "line_text"
    )
    fragments = F.sort_array(F.collect_list(F.struct("line_number", "line_text")))[
        "line_text"
    ]
    multiline = (
        valid_lines.where("NOT is_whole")
        .groupBy("file_name", "record_number")
        .agg(F.array_join(fragments, "\n"))
    )

    text = F.col("line_text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    records = single_line.union(multiline).select(
        "file_name", "record_number", F.transform(raw_fields, _unquote).alias("fields")
    )
    return ParsedFiles(
        records,
        all_lines.where("is_broken").select(*LINES.names),
        observation.get["first_broken"],
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _number_records(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add `record_number`, `is_whole` (the line is a complete record) and `is_broken` (its file is malformed).

    Empty lines outside quotes are dropped from valid files.
    """
    text = F.col("line_text")
    has_bom = (F.col("line_number") == 1) & text.startswith(BYTE_ORDER_MARK)
    has_quote = text.contains('"')
    lines = lines.withColumn(
        "line_text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    )
    lines = with_blocks(lines, lines_per_block).withColumns(
        {
            "is_empty": text.isin("", "\r"),
            "if_outside": has_quote & text.rlike(_ENDS_INSIDE_QUOTES),
            "if_inside": ~has_quote
            | F.concat(F.lit('"'), text).rlike(_ENDS_INSIDE_QUOTES),
        }
    )
    lines = _accumulate_quote_states(lines, block_lines_window())

    ends_in_quotes = F.when(F.col("block_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    ends_record = ~ends_in_quotes & ~F.col("is_empty")
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(block_lines_window()), "block_inside"
    )
    return (
        join_block_summaries(lines, _compute_block_start_states(lines), BLOCK_KEYS)
        .withColumns(
            {
                "record_number": F.col("records_before")
                + exclusive_running_sum(ends_record.cast("int"), block_lines_window()),
                "is_whole": ends_record & ~starts_in_quotes,
            }
        )
        .where(ends_in_quotes | ends_record | F.col("is_broken"))
        .select(
            "file_name",
            "record_number",
            "is_whole",
            "is_broken",
            "line_number",
            "line_text",
        )
    )


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over a window.

    In the input, `if_outside` and `if_inside` indicate whether a row ends inside quotes, given the row's start state.
    In the output, they are relative to the window's start state. Each transition preserves the state, toggles it, or
    resets it to a fixed value, so the state is the parity of the toggles since the last reset.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggle = F.col("if_outside").cast("int")
    resets_state = F.col("if_outside") == F.col("if_inside")
    transitions = transitions.withColumn("_flips", F.sum(toggle).over(running_window))
    transitions = transitions.withColumn(
        "_outdated",
        F.max(F.when(resets_state, F.col("_flips") - toggle)).over(running_window),
    )
    end_states = {
        name: (F.col("_flips") - F.coalesce("_outdated", F.lit(-start_state))) % 2 == 1
        for start_state, name in enumerate(["if_outside", "if_inside"])
    }
    return transitions.withColumns(end_states).drop("_flips", "_outdated")


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state, the count of records ending before it, and a malformed-file flag."""
    state_cols = ("if_outside", "if_inside")
    closes_mid_field = F.col("line_text").rlike(_CLOSES_WITHIN_FIELD)
    lines = lines.withColumns(
        {
            f"stray_{name}": F.lag(name, 1, name == "if_inside").over(
                block_lines_window()
            )
            & closes_mid_field
            for name in state_cols
        }
    )
    blocks = lines.groupBy(*BLOCK_KEYS).agg(
        *(F.max_by(name, "line_number").alias(name) for name in state_cols),
        *(
            F.count_if(~F.col(name) & ~F.col("is_empty")).alias(f"records_{name}")
            for name in state_cols
        ),
        *(F.bool_or(f"stray_{name}").alias(f"stray_{name}") for name in state_cols),
    )
    blocks = _accumulate_quote_states(blocks, file_blocks_window())
    blocks = blocks.withColumn(
        "block_inside", F.lag("if_outside", 1, False).over(file_blocks_window())
    )
    record_count = F.when(F.col("block_inside"), F.col("records_if_inside")).otherwise(
        F.col("records_if_outside")
    )
    has_stray_quote = F.when(F.col("block_inside"), F.col("stray_if_inside")).otherwise(
        F.col("stray_if_outside")
    )
    file_window = file_blocks_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.select(
        *BLOCK_KEYS,
        "block_inside",
        exclusive_running_sum(record_count, file_blocks_window()).alias(
            "records_before"
        ),
        (
            F.bool_or(has_stray_quote).over(file_window)
            | F.last("if_outside").over(file_window)
        ).alias("is_broken"),
    )
