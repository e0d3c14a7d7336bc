"""Pre-aggregated counts, which let several metrics share one table scan.

A pre-aggregated table has one row per combination of grouping values, weighted by the number of source rows. The
aggregates here return the same result for raw and pre-aggregated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.scratch import checkpoint

_WEIGHT_COLUMN = "_times"


def preaggregate_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by `columns` and eagerly checkpoint the result. Intended for low-cardinality columns."""
    return checkpoint(df.groupBy(*columns).agg(count_rows(df).alias(_WEIGHT_COLUMN)))


def is_preaggregated(df: DataFrame | None) -> bool:
    """Return whether `df` has the weight column added by `preaggregate_counts`."""
    return df is not None and _WEIGHT_COLUMN in df.columns


def sum_of(df: DataFrame | None, value: Column) -> Column:
    """Build an aggregate over `df` that sums the non-null values, or is null if there are none."""
    return F.sum(value * F.col(_WEIGHT_COLUMN) if is_preaggregated(df) else value)


def count_of(df: DataFrame | None, value: Column) -> Column:
    """Build an aggregate over `df` that counts the non-null values."""
    return (
        F.coalesce(sum_of(df, value.isNotNull().cast("int")), F.lit(0))
        if is_preaggregated(df)
        else F.count(value)
    )


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate over `df` that counts rows, optionally only those matching `condition`."""
    return count_of(df, F.lit(1) if condition is None else F.when(condition, 1))


def mean_of(df: DataFrame | None, value: Column) -> Column:
    """Build an aggregate over `df` that averages the non-null values."""
    return (
        F.try_divide(sum_of(df, value.cast("double")), count_of(df, value))
        if is_preaggregated(df)
        else F.avg(value)
    )
