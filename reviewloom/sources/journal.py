"""Commit log that provides a single atomic commit point for changes to stored tables."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from reviewloom import files

# A stream only replays its last micro-batch, so only a few idempotency tags need to be retained.
MAX_RETAINED_TAGS = 64


@dataclass
class CommitMarker:
    """Snapshot of each table's folders and row counts (oldest first), recent commit tags, and caller metadata."""

    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    tags: list[str] = field(default_factory=list)
    notes: dict[str, str] = field(default_factory=dict)


class CommitLog:
    """Numbered commit markers, the latest of which defines the state of a set of tables. Single writer only."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._pending: CommitMarker | None = None
        self._afterwards: list[Callable[[], None]] = []

    def current(self) -> CommitMarker:
        """Return the latest committed marker, or the pending marker during a transaction."""
        if self._pending:
            return self._pending
        version = self._newest()
        return (
            CommitMarker(
                **json.loads(files.read_text_file(self.spark, self._path(version)))
            )
            if version
            else CommitMarker()
        )

    @contextmanager
    def change(self, afresh: bool = False) -> Iterator[CommitMarker]:
        """Open a transaction that atomically commits all changes the block makes to this log's tables.

        With `afresh`, it starts with no tables, tags or notes. A nested transaction joins the enclosing one.
        """
        if self._pending:
            yield self._pending
            return
        self._pending, self._afterwards = (
            CommitMarker() if afresh else self.current()
        ), []
        try:
            yield self._pending
            del self._pending.tags[:-MAX_RETAINED_TAGS]
            temp_path = f"{self.folder}/{uuid.uuid4().hex}.draft"
            files.write_text_file(
                self.spark, temp_path, json.dumps(asdict(self._pending), indent=1)
            )
            files.move(self.spark, temp_path, self._path(self._newest() + 1))
        finally:
            self._pending = None
        for callback in self._afterwards:
            callback()

    def afterwards(self, callback: Callable[[], None]) -> None:
        """Register a callback to run after the current transaction commits."""
        self._afterwards.append(callback)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:09d}.json"

    def _newest(self) -> int:
        """Find the latest version by binary search, avoiding a full listing. Versions are consecutive from 1."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
