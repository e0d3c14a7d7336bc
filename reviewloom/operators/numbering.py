"""Global running totals and consecutive row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewloom.scratch import checkpoint_with_metrics
from reviewloom.session import literal_array

BLOCK_BITS = 12
MAX_BLOCK_ROWS = 2**16

# Maximum number of batch boundaries (32 MB) sent to every task.
MAX_BROADCAST_BOUNDS = 2**22


def exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    """Return the sum of `value` over the preceding rows of an ordered window; 0 for the first row."""
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def join_block_summaries(
    df: DataFrame, summaries: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Join rows to their block's single-row summary, reusing the shuffle required by a window over blocks.

    The hint is required: Spark greatly overestimates the size of the summaries and may broadcast `df` instead.
    """
    return df.join(summaries.hint("shuffle_hash"), list(block_cols))


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition and sort rows, adding `_range`, a 0-based `_place` in it, and the total weight `_before` it.

    Spark samples the range boundaries, so a checkpoint fixes them before the partition totals are computed.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id are the row index within the partition.
    row_index = F.monotonically_increasing_id() % 2**33
    partitioned = partitioned.withColumns(
        {"_range": F.spark_partition_id(), "_place": row_index}
    )
    partitioned, metrics = checkpoint_with_metrics(partitioned, last=F.max("_range"))
    if not metrics["last"]:
        return partitioned.withColumn("_before", F.lit(0))
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(metrics["last"])),
        initial=0,
    )
    return partitioned.withColumn(
        "_before", F.get(literal_array(offsets, "long"), "_range")
    )


def with_running_offset(
    df: DataFrame, order: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of the integer `weight` over all preceding rows in `order`."""
    local_sum = exclusive_running_sum(
        weight, Window.partitionBy("_range").orderBy("_place")
    )
    return _range_partition_with_offsets(df, order, weight).select(
        *df.columns, (F.col("_before") + local_sum).alias(output_col)
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with 1-based row numbers in `order`. Even large groups of tied rows are split across tasks."""
    # A counter breaks ties between duplicate rows. Sorting first keeps it deterministic across task retries.
    hashed = df.withColumn("_hash", F.xxhash64("*")).sortWithinPartitions("_hash")
    with_tiebreaker = hashed.withColumn("_copy", F.monotonically_increasing_id())
    partitioned = _range_partition_with_offsets(
        with_tiebreaker, [*order, "_hash", "_copy"], F.lit(1)
    )
    return partitioned.selectExpr(*df.columns, f"_before + _place + 1 AS {output_col}")


def with_surrogate_key(
    df: DataFrame,
    by: Sequence[str],
    position: Column,
    output_col: str,
    max_block_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add `output_col` with 1-based row numbers, ordered by `by` and then the integer `position`, nulls first.

    Adjacent positions are grouped into blocks. Block sizes are computed from the sort columns alone, so full rows
    are shuffled once and never materialized. Blocks and tie-breaking depend only on values, so task retries give
    the same numbers. Falls back to `number_rows` if duplicate or null positions push a block over `max_block_rows`.
    """
    rows = df.withColumn("_position", position)
    rows = rows.withColumn(
        "_block",
        F.struct(*by, F.shiftright("_position", BLOCK_BITS).alias("_positions")),
    )
    block_counts, metrics = checkpoint_with_metrics(
        rows.groupBy("_block").count(), largest=F.max("count")
    )
    if (metrics["largest"] or 0) > max_block_rows:
        return number_rows(df, [*by, position], output_col)
    block_offsets = with_running_offset(
        block_counts, ["_block"], F.col("count"), "_start"
    ).drop("count")
    block_window = Window.partitionBy("_block").orderBy("_position", F.xxhash64("*"))
    row_number = F.col("_start") + F.row_number().over(block_window)
    return join_block_summaries(rows, block_offsets, ["_block"]).select(
        *df.columns, row_number.alias(output_col)
    )


def binary_search_floor(sorted_array: Column, value: Column, length: int) -> Column:
    """Binary-search an ascending array for the 0-based index of the last element <= `value`; 0 if there is none."""
    steps = literal_array(
        (1 << bit for bit in reversed(range(length.bit_length()))), "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(sorted_array, i + step) <= value, i + step
        ).otherwise(i),
    )


def number_batches(
    df: DataFrame,
    key: str,
    size: int,
    output_col: str,
    max_bounds: int = MAX_BROADCAST_BOUNDS,
) -> DataFrame:
    """Add `output_col` with 1-based batch numbers, for batches of `size` rows ordered by a unique integer `key`.

    Batch boundaries are computed from the keys alone, so full rows are not shuffled. With more than
    `max_bounds` batches, this falls back to numbering every row, which gives the same result.
    """
    numbered_keys = with_surrogate_key(df.select(key), [], F.col(key), output_col)
    starts, metrics = checkpoint_with_metrics(
        numbered_keys.where((F.col(output_col) - 1) % size == 0), batches=F.count(key)
    )
    if metrics["batches"] > max_bounds:
        numbered = with_surrogate_key(df, [], F.col(key), output_col)
        return numbered.withColumn(
            output_col, F.expr(f"({output_col} - 1) DIV {size:d} + 1")
        )
    bounds = literal_array(
        sorted(starts.select(key).toArrow()[key].to_pylist()), "long"
    )
    return df.withColumn(
        output_col,
        binary_search_floor(bounds, F.col(key), metrics["batches"]).cast("long") + 1,
    )
