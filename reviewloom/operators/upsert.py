"""Deduplicate and upsert rows, keeping the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.joins import key_hash

# Caps the bitmap at 2 ** 20 words, however many keys change. Ten million keys give a false positive rate of 1 in 7.
BITMAP_BITS = 2**26


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Return the full row with the highest `version` for each key, treating a null version as the oldest.

    Partial aggregation reduces a key with many versions to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version)).alias("_row")
    )
    return latest.selectExpr(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def _split_by_keys(
    df: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches for `keys` and definite non-matches, using a broadcast bitmap of key hashes."""
    bit_index = F.pmod(key_hash(df, key), BITMAP_BITS)
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_mask"))
    )
    in_bitmap = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_mask")) != 0)
    return df.join(bitmap, in_bitmap, "semi"), df.join(bitmap, in_bitmap, "anti")


def possibly_changed(
    df: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `changes`, plus any bitmap false positives, without shuffling `df`."""
    return _split_by_keys(df, changes, key)[0]


def deduplicate_by_version(
    materialized_df: DataFrame, key: Sequence[str], version: Sequence[Column | str]
) -> DataFrame:
    """Apply `latest_per_key` to a wide, materialized table with mostly unique keys, which bypass the shuffle."""
    possible_duplicates, unique_rows = _split_by_keys(
        materialized_df,
        materialized_df.groupBy(*key).count().where(F.col("count") > 1),
        key,
    )
    return unique_rows.union(latest_per_key(possible_duplicates, key, version))


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    version: Sequence[Column | str],
) -> DataFrame:
    """Merge `changes` into `target`, keeping the highest version of each key. Keys in `target` must be unique.

    The merge is safe for duplicate, late and out-of-order changes. Rows that cannot match a changed key bypass
    the shuffle. Bitmap false positives are shuffled but do not affect the result.
    """
    changes = changes.selectExpr(*target.columns)
    candidate_rows, unchanged_rows = _split_by_keys(target, changes, key)
    return unchanged_rows.union(
        latest_per_key(candidate_rows.union(changes), key, version)
    )
