"""Single-pass counts and statistics per value or per named condition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.operators.ranking import top_k
from reviewloom.operators.tallies import count_of, count_rows, mean_of, sum_of


def stack_metrics(
    df: DataFrame, label_col: str, metrics: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per entry of `metrics`, with its name in `label_col` and its aggregates over all of `df`.

    Equivalent to a union of single-row aggregates, but scans `df` once. Rows are returned even if `df` is empty.
    """
    rows = [
        F.struct(F.lit(name).alias(label_col), *aggregates)
        for name, aggregates in metrics.items()
    ]
    return df.agg(F.array(*rows).alias("_rows")).select(F.inline_outer("_rows"))


def label_rows(
    df: DataFrame, label_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `label_col`."""
    labels = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn(label_col, F.explode(labels)).where(
        F.col(label_col).isNotNull()
    )


def field_stats(value: Column, name: str, df: DataFrame | None = None) -> list[Column]:
    """Return count, min, max, mean and sum aggregates over non-null values. The sum is 0 if there are none.

    Pass the input as `df` if it may be a tally (pre-aggregated rows).
    """
    return [
        count_of(df, value).alias(f"{name}_count"),
        F.min(value).alias(f"min_{name}"),
        F.max(value).alias(f"max_{name}"),
        mean_of(df, value).alias(f"avg_{name}"),
        F.coalesce(sum_of(df, value), F.lit(0)).alias(f"sum_{name}"),
    ]


def terms_facet(
    df: DataFrame,
    field: str,
    size: int,
    metrics: Sequence[Column] = (),
    order: Sequence[Column | str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `size` non-null values of a field, overall or per group. `df` may be a pre-aggregated tally.

    The result contains `by`, the field, `doc_count`, the `metrics`, `rank`, and `sum_other_doc_count`, which counts
    rows whose value is not listed. The default `order` is descending frequency, with ties broken by value.
    """
    value, count = F.col(field), F.col("doc_count")
    counts = (
        df.where(value.isNotNull())
        .groupingSets([[*by, field], list(by)], *by, field)
        .agg(count_rows(df).alias("doc_count"), *metrics)
    )
    # Keep each group's subtotal row (null value) with its top values to avoid a second pass for the total.
    top_values = top_k(
        counts, [value.isNotNull(), *(order or [count.desc(), value])], size + 1, by
    )
    other_count = F.sum(F.when(value.isNull(), count).otherwise(-count)).over(
        Window.partitionBy(*by)
    )
    return top_values.withColumns(
        {"rank": F.col("rank") - 1, "sum_other_doc_count": other_count}
    ).where(value.isNotNull())
