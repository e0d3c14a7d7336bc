"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.operators.layout import repartition_for_expansion, shuffle_partitions
from reviewloom.scratch import checkpoint_with_metrics
from reviewloom.session import get_size_setting_bytes

ROWS_PER_SALT = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Takes a DataFrame, a lookup table and the join keys. Must keep every matching row; false positives are allowed.
KeyFilter = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return get_size_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


@dataclass(frozen=True)
class MeasuredDataFrame:
    """A checkpointed DataFrame whose size is measured rather than estimated."""

    frame: DataFrame
    row_count: int
    byte_count: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the session's broadcast threshold."""
        return self.byte_count <= broadcast_limit(self.frame.sparkSession)

    def select(self, *columns: str) -> MeasuredDataFrame:
        """Select columns, optionally aliased with AS. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*columns))

    def where(self, condition: Column) -> MeasuredDataFrame:
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def checkpoint_and_measure(df: DataFrame) -> MeasuredDataFrame:
    """Checkpoint `df` and measure its size in the same pass."""
    row_bytes = f"octet_length(CAST(struct(*) AS STRING)) + {8 * len(df.columns)}"
    checkpointed, metrics = checkpoint_with_metrics(
        df, rows=F.expr("count(1)"), bytes=F.expr(f"sum({row_bytes})")
    )
    return MeasuredDataFrame(checkpointed, metrics["rows"], metrics["bytes"] or 0)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join. Intended for DataFrames built by exploding arrays.

    Spark estimates their size from the compressed source file, as if each array produced one short row. It could
    then collect hundreds of megabytes on the driver, assuming they fit the broadcast threshold.
    """
    return df.hint("merge")


def key_hash(reference_df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in `reference_df`, since the hash is type-dependent."""
    return F.xxhash64(
        *(F.col(name).cast(reference_df.schema[name].dataType) for name in key_cols)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MeasuredDataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large, skewed DataFrame to a lookup table. `how` is inner, left, semi or anti.

    The lookup is measured first. If it fits the broadcast threshold, `df` is not shuffled; otherwise the
    join is salted, which scans `df` twice.
    """
    lookup = (
        lookup
        if isinstance(lookup, MeasuredDataFrame)
        else checkpoint_and_measure(lookup)
    )
    if lookup.fits_broadcast:
        return df.join(F.broadcast(lookup.frame), list(on), how)
    return salted_join(df, lookup.frame, on, how, rows_per_salt)


def partial_broadcast_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    prefilter: KeyFilter | None = None,
) -> DataFrame:
    """Run an inner `lookup_join` optimized for wide rows concentrated on a small fraction of the keys.

    If the full lookup is too large to broadcast, the most frequent keys that fit are broadcast, and
    only the rows with other keys are shuffled.

    If the lookup covers only some keys, `prefilter` drops unmatched rows before any shuffle. When it drops at
    least half of the rows and leaves no hot key, the rest are joined in one pass instead of two.
    """
    full_lookup = checkpoint_and_measure(lookup)
    max_broadcast_keys = (
        full_lookup.row_count
        * broadcast_limit(df.sparkSession)
        // max(2 * full_lookup.byte_count, 1)
    )
    if full_lookup.fits_broadcast or max_broadcast_keys < 1:
        return lookup_join(df, full_lookup, on)
    key_counts = df.groupBy(*on).count()
    if prefilter:
        key_counts, metrics = checkpoint_with_metrics(key_counts, rows=F.sum("count"))
        key_counts = prefilter(key_counts, full_lookup.frame, on)
        df = prefilter(df, full_lookup.frame, on)
        if _is_small_and_balanced(key_counts, metrics["rows"] or 0):
            return df.join(full_lookup.frame.hint("shuffle_hash"), list(on))
    top_keys = key_counts.orderBy(F.desc("count"), *on).limit(max_broadcast_keys)
    hot_lookup = checkpoint_and_measure(
        full_lookup.frame.join(top_keys, list(on), "semi")
    )
    if not hot_lookup.fits_broadcast:
        return lookup_join(df, full_lookup, on)
    # Long-tail keys have no more rows than any broadcast key, so they need no salting.
    tail = lookup_join(df, hot_lookup.select(*on), on, "anti").join(
        full_lookup.frame.hint("shuffle_hash"), list(on)
    )
    return lookup_join(df, hot_lookup, on).unionByName(tail)


def _is_small_and_balanced(key_counts: DataFrame, total_rows: int) -> bool:
    """Return whether the keys cover at most half of all rows and no key exceeds one task's share."""
    row_count, max_key_rows = (
        value or 0 for value in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    return 2 * row_count <= total_rows and max_key_rows <= max(
        ROWS_PER_SALT, total_rows / shuffle_partitions(key_counts)
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows for each salt.

    Adaptive query execution splits skewed partitions only when both sides come directly from a shuffle, which is
    not true of a side just aggregated on the join key. Detecting hot keys costs one pass over the key columns.
    """
    hashed_key = key_hash(df, on)
    num_salts = F.least(
        F.ceil(F.col("count") / rows_per_salt), F.lit(4 * shuffle_partitions(df))
    )
    hot_keys = checkpoint_and_measure(
        df.groupBy(hashed_key.alias("_key"))
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .select("_key", num_salts.alias("_salts"))
    )
    if not hot_keys.row_count:
        return df.join(lookup, list(on), how)

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_key", hashed_key)
            .join(F.broadcast(hot_keys.frame), "_key", "left")
            .fillna({"_salts": 1})
        )

    # The partition id spreads exact duplicate rows across salts and is stable across task retries.
    row_salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), F.col("_salts"))
    lookup_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    left = with_salt_count(df).select(*df.columns, row_salt.alias("_salt"))
    right = with_salt_count(lookup).select(*lookup.columns, lookup_salts.alias("_salt"))
    # Without the hint Spark may broadcast the salted side, which would put a hot key back into one task.
    return (
        repartition_for_expansion(left, *on, "_salt")
        .join(right.hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )
