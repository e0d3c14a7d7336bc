"""Partitioning and query plan helpers that control where and how often Spark evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before expanding or parsing rows. By default, Spark would size tasks by input bytes alone."""
    return df.repartition(shuffle_partitions(df), *keys)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan that has fewer splits than there are cores. Larger scans are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that blocks filter pushdown.

    Pushing a filter below a projection inlines every expression it references, along with their dependencies.
    After a parsing step, that means parsing each row dozens of times.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
