"""Reshape long-format tables for charts and spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def pivot_cells(
    cells: DataFrame,
    row_key: str,
    pivot_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot to one row per non-null `row_key`. `aliases` maps values of `pivot_col` to output column names."""
    aggregates = [
        F.max(F.when(F.col(pivot_col) == key, F.col(value_col))).alias(name)
        for key, name in aliases.items()
    ]
    return cells.where(F.col(row_key).isNotNull()).groupBy(row_key).agg(*aggregates)


def filter_by_coverage(
    cells: DataFrame, row_key: str, value_col: str, min_cells: int
) -> DataFrame:
    """Keep cells whose `row_key` is non-null and has at least `min_cells` non-null values."""
    counted = cells.withColumn(
        "_filled", F.count(value_col).over(Window.partitionBy(row_key))
    )
    return counted.where(
        F.col(row_key).isNotNull() & (F.col("_filled") >= min_cells)
    ).drop("_filled")


def fill_missing_cells(
    cells: DataFrame, row_key: str, pivot_values: DataFrame
) -> DataFrame:
    """Return a cell for each row key and each value in the single-column `pivot_values`; added cells are null."""
    (pivot_col,) = pivot_values.columns
    rows = (
        cells.select(row_key)
        .distinct()
        .withColumn(pivot_col, pivot_values.agg(F.collect_set(pivot_col)).scalar())
    )
    return rows.withColumn(pivot_col, F.explode(pivot_col)).join(
        cells, [row_key, pivot_col], "left"
    )


def min_max_scale_cells(cells: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add `output_col` with `value_col` min-max scaled to [0, 1] across all cells; null if min equals max."""
    min_value, max_value = (
        cells.agg(agg_fn(value_col)).scalar() for agg_fn in (F.min, F.max)
    )
    return cells.withColumn(
        output_col, F.try_divide(F.col(value_col) - min_value, max_value - min_value)
    )


def relabel(value: Column, labels: Mapping[str, str]) -> Column:
    """Map values to their labels, leaving unmapped values unchanged."""
    return F.coalesce(
        *(F.when(value == old, new) for old, new in labels.items()), value
    )


def position_in(value: Column, order: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in `order`, or null if it is not listed."""
    return F.nullif(F.array_position(F.lit(list(order)), value), F.lit(0)).cast("int")


def to_long_format(
    df: DataFrame, result_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a result with up to two key columns to one row per cell, so results of any shape share one schema."""

    def build_stack_args(column: str) -> str:
        is_numeric = isinstance(df.schema[column].dataType, NumericType)
        number_expr, text_expr = (column, "NULL") if is_numeric else ("NULL", column)
        return f"'{column}', CAST({number_expr} AS DOUBLE), CAST({text_expr} AS STRING)"

    first_key, second_key = [*key_cols, "NULL", "NULL"][:2]
    stack_args = [
        build_stack_args(column) for column in df.columns if column not in key_cols
    ]
    return df.selectExpr(
        f"'{result_name}' AS result_name",
        f"CAST({first_key} AS STRING) AS key_1",
        f"CAST({second_key} AS STRING) AS key_2",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (metric, number_value, text_value)",
    )
