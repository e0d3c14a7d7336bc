"""Validation checks that fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewloom.sources.store import Store

INVALID_CHUNKS_TABLE = "checks/faulty_chunks"

_MAX_NAMES_IN_MESSAGE = 1000


class LoadError(RuntimeError):
    """Bulk files, or the collection loaded from them, failed validation."""


class StaleIndexError(RuntimeError):
    """The collection has changed since its text index was last built or refreshed."""


def require_no_invalid_chunks(
    invalid_df: DataFrame, name_col: str, reason: str, store: Store
) -> None:
    """If any chunks are invalid, save them all and raise `LoadError` with the output path and chunk names."""
    if not invalid_df.isEmpty():
        saved_df = store.save(INVALID_CHUNKS_TABLE, invalid_df)
        count = saved_df.count()
        names = [
            str(row[name_col])
            for row in saved_df.select(name_col)
            .orderBy(name_col)
            .head(_MAX_NAMES_IN_MESSAGE)
        ]
        names_preview = ", ".join(names + ["..."] * (count > len(names)))
        raise LoadError(
            f"{count} chunk(s) {reason}, all listed in {store.path(INVALID_CHUNKS_TABLE)}: {names_preview}"
        )
