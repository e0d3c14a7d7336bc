"""Quantiles computed from a distributed histogram, so that no task holds all values of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join
from reviewloom.operators.numbering import with_running_offset
from reviewloom.operators.tallies import count_of


def _histogram(df: DataFrame, field: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each non-null `value` with its `count` and the cumulative count `below` it, including earlier groups."""
    counts = df.groupBy(*by, F.col(field).cast("double").alias("value")).agg(
        count_of(df, F.col(field)).alias("count")
    )
    return with_running_offset(
        counts.where(F.col("count") > 0), [*by, "value"], F.col("count"), "below"
    )


def interpolated_quantile(
    df: DataFrame, field: str, probability: float = 0.5
) -> DataFrame:
    """Return one row with the `quantile` of a field, linearly interpolating the CDF between distinct values.

    On a coarse scale this distinguishes distributions with the same ordinary median: ratings 1, 2, 3, 4 and
    six 5s give 4.17. `df` may be a pre-aggregated tally.
    """
    histogram = _histogram(df, field)
    histogram = histogram.withColumn(
        "wanted", histogram.agg(F.sum("count") * probability).scalar()
    )
    reaches_target = F.col("below") + F.col("count") >= F.col("wanted")
    fraction = (F.col("wanted") - F.col("below")) / F.col("count")
    interval = histogram.agg(
        F.max(F.when(~reaches_target, F.col("value"))).alias("start"),
        F.min(F.when(reaches_target, F.col("value"))).alias("end"),
        F.min_by(fraction, F.when(reaches_target, F.col("value"))).alias("part"),
    )
    interpolated = F.col("start") + F.col("part") * (F.col("end") - F.col("start"))
    return interval.select(F.coalesce(interpolated, "end").alias("quantile"))


def exact_medians(df: DataFrame, field: str, by: str) -> DataFrame:
    """Return a field's exact `median` per non-null value of `by`, averaging the two middle values for even counts."""
    histogram = _histogram(df, field, [by])
    midpoints = histogram.groupBy(by).agg(
        (F.min("below") + (F.sum("count") - 1) / 2).alias("centre")
    )

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col("value")))

    median = (value_at(F.floor("centre")) + value_at(F.ceil("centre"))) / 2
    return (
        lookup_join(histogram, midpoints, [by]).groupBy(by).agg(median.alias("median"))
    )
