"""Ranking and top-k operators. Each `order` should be a total ordering so that results are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.operators.joins import lookup_join
from reviewloom.operators.numbering import number_rows


def rank_globally(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based `rank` without moving all rows to a single partition."""
    return number_rows(df, order, "rank").withColumn("rank", F.col("rank").cast("int"))


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` within each group. Intended for aggregated data with small groups."""
    return df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def rank_large_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Like `rank_within_groups`, but for groups that may be too large for one task. Keys must be non-null."""
    numbered = number_rows(df, [*by, *order], "rank")
    ranked = lookup_join(
        numbered, numbered.groupBy(*by).agg(F.min("rank").alias("_first")), by
    )
    return ranked.select(
        *df.columns, (F.col("rank") - F.col("_first") + 1).cast("int").alias("rank")
    )


def window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest `k` for which Spark limits each partition to the top `k` rows per group before a shuffle."""
    return int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k(
    df: DataFrame, order: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based `rank`.

    Each partition is first reduced to its local top `k` per group, so no task receives an entire large group.
    """
    if not by:
        return rank_within_groups(df.orderBy(*order).limit(k), by, order)
    if k > window_group_limit_threshold(df):
        locally_ranked = rank_within_groups(
            df.withColumn("_task", F.spark_partition_id()), [*by, "_task"], order
        )
        df = locally_ranked.where(F.col("rank") <= k).select(*df.columns)
    return rank_within_groups(df, by, order).where(F.col("rank") <= k)
