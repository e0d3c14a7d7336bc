"""Row predicates and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(text: Column) -> Column:
    """Check that a value is not null, empty or all spaces."""
    return text.isNotNull() & (F.trim(text) != "")


def in_range(
    value: Column, low: Column | int | None = None, high: Column | int | None = None
) -> Column:
    """Check that a value is within inclusive bounds. Null bounds are ignored; a null value fails any non-null bound."""
    low, high = F.lit(low), F.lit(high)
    return (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, for use as a grouping key that avoids shuffling long strings."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join([*columns, *(f"{name} IS NULL" for name in columns)])
    return F.expr(
        f"named_struct('high', xxhash64(1, {hash_inputs}), 'low', xxhash64(2, {hash_inputs}))"
    )
