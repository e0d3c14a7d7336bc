"""Remove duplicate passages from tokenized text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_LENGTH = 6

_POSITIONS = 2**31


def _positions(count: Column) -> Column:
    """Return an array of the integers from 0 to `count` - 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def mask_repeats(
    docs: DataFrame, id_col: str, by: Sequence[str] = (), run_length: int = RUN_LENGTH
) -> DataFrame:
    """Add `kept`, the `terms` array without the terms covered by a duplicate n-gram.

    An n-gram of `run_length` terms is a duplicate if it occurs earlier in the same `by` group, ordered by integer
    document id and then position. `docs` is scanned twice, so materialize it first if it is expensive to compute.

    Only first occurrences are computed, since all others are duplicates. This takes an aggregation, which
    reduces boilerplate to one row per task, followed by a join on the document id. N-grams are never used as
    join keys and are shuffled as 128-bit hashes rather than text.
    """
    terms = F.col("terms")
    starts = _positions(F.size(terms) - run_length + 1)
    ngram = [F.get(terms, F.col("start") + offset) for offset in range(run_length)]
    # Pack id and position into one sortable fixed-width number so that Spark can use hash aggregation.
    occurrence = F.expr(f"CAST({id_col} AS DECIMAL(20, 0)) * {_POSITIONS} + start")
    first_starts = (
        docs.select(id_col, *by, terms, F.explode(starts).alias("start"))
        .withColumns(
            {"run_high": F.xxhash64(*ngram), "run_low": F.xxhash64(F.lit(1), *ngram)}
        )
        .groupBy("run_high", "run_low", *by)
        .agg(F.min(occurrence).alias("first"))
        .withColumn("start", F.pmod("first", _POSITIONS).cast("int"))
        .groupBy(F.expr(f"(first - start) DIV {_POSITIONS}").alias(id_col), *by)
        .agg(F.collect_list("start").alias("_first_starts"))
    )
    duplicate_starts = F.coalesce(F.array_except(starts, "_first_starts"), starts)
    masked_positions = F.flatten(
        F.transform(
            duplicate_starts, lambda start: F.sequence(start, start + run_length - 1)
        )
    )
    deduplicated = F.transform(
        F.array_except(_positions(F.size(terms)), masked_positions),
        lambda i: F.get(terms, i),
    )
    return docs.join(first_starts, [id_col, *by], "left").select(
        *docs.columns, deduplicated.alias("kept")
    )
