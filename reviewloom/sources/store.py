"""Storage for job output: named Parquet tables and folders of text files under a common root."""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewloom import files
from reviewloom.operators.upsert import latest_per_key, upsert
from reviewloom.session import literal_table
from reviewloom.sources.journal import CommitLog

log = logging.getLogger(__name__)

T = TypeVar("T")

CONCURRENT_WRITES = 8
PARTS_BEFORE_COMPACTION = 16

# Folders written by this application, keyed by table path and folder name. Only these are ever deleted.
_owned_folders: defaultdict[str, dict[str, files.OwnedFolder]] = defaultdict(dict)


def write_counted(
    df: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> int:
    """Overwrite `path` with `df`, then log and return the row count observed during the write."""
    observation = Observation()
    with files.replacing(df.sparkSession, path) as target:
        df.observe(observation, F.expr("count(1) AS written")).write.save(
            target, file_format, **options
        )
    rows_written = observation.get["written"]
    log.info("Wrote %d rows to %s", rows_written, path)
    return rows_written


def content_digest() -> Column:
    """Return an aggregate that computes an order-independent digest from the row count and the sum of row hashes."""
    hash_sum = "sum(CAST(xxhash64(CAST(struct(*) AS STRING)) AS DECIMAL(38, 0)))"
    return F.expr(f"concat_ws('x', count(1), {hash_sum}) AS digest")


def content_tag(df: DataFrame) -> str:
    """Return the digest of all rows in `df`, used to detect batches that were already processed."""
    return df.agg(content_digest()).first().digest


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that the small stages of one overlap with the others."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task)
            )
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


class Table:
    """A single-writer Parquet table with atomic commits.

    Each write creates a folder under `_versions`, which becomes visible once a marker in the commit log references it.
    Readers never see partial writes, and an interrupted job leaves the table unchanged. Tables that share a commit log
    can be updated in one transaction. Tagged writes are idempotent, so replaying a batch has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        journal: CommitLog | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema
        self.journal = journal or CommitLog(spark, f"{path}/_journal")
        self.on_change: Callable[[Table], None] = lambda table: None

    def read(self) -> DataFrame:
        """Read the current snapshot. The result is empty if the table has a schema but has never been written."""
        return self._scan(self._folders())

    def overwrite(self, df: DataFrame) -> int:
        """Rebuild the table from scratch and return the row count. Files left over from earlier runs are logged."""
        with self.journal.change() as marker:
            marker.tags.clear()
            rows_written = self.publish(df)
            self.journal.afterwards(self._drop_history)
        return rows_written

    def append(self, df: DataFrame, tag: str | None = None) -> int:
        """Append rows atomically and return the number written, or 0 if `tag` was already committed."""
        return self._commit(df, tag, lambda old, new: self._compacted(old | new))

    def publish(self, df: DataFrame, tag: str | None = None) -> int:
        """Replace all rows atomically. `df` may read from this table, since the previous version stays readable."""
        return self._commit(df, tag, lambda old, new: new)

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self._folders())

    def stored_rows(self) -> int:
        """Return the row count of the table's current folders as recorded at write time, without scanning data."""
        return sum(self._folders().values())

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with `df` if it does not exist yet."""
        if not self.exists():
            self.publish(df)

    def has(self, tag: str) -> bool:
        """Return whether a recent commit used this tag."""
        return tag in self.journal.current().tags

    def stamp(self) -> str:
        """Return an identifier for the current snapshot, which changes with every write."""
        return "+".join(self._folders())

    def plain_folder(self) -> str:
        """Return a single plain Parquet folder with the current rows. Appended files are moved there, not rewritten."""
        base, *appended = folders = self._folders()
        for folder in map(self._path, appended):
            for name in files.list_names(self.spark, folder):
                if name.endswith(".parquet"):
                    files.move(
                        self.spark, f"{folder}/{name}", f"{self._path(base)}/{name}"
                    )
        if appended:
            with self.journal.change() as marker:
                marker.folders[self.name] = {base: sum(folders.values())}
        return self._path(base)

    def _folders(self) -> dict[str, int]:
        return self.journal.current().folders.get(self.name, {})

    def _path(self, folder: str = "") -> str:
        return f"{self.path}/_versions/{folder}"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = list(map(self._path, folders))
        if self.schema is None:
            files.require_folder(self.spark, self.path)
            return self.spark.read.parquet(*(paths or [self.path]))
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if set(files.list_names(self.spark, self.path)) - {"_versions", "_journal"}:
            raise FileNotFoundError(
                f"{self.path} holds files that no journal accounts for; rebuild the table"
            )
        return literal_table(self.spark, [], self.schema)

    def _write(self, df: DataFrame) -> dict[str, int]:
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        folder = _owned_folders[self.path][name] = files.OwnedFolder(
            self.spark, self._path(name)
        )
        return {name: write_counted(df, folder.path)}

    def _commit(
        self,
        df: DataFrame,
        tag: str | None,
        combine_folders: Callable[[dict, dict], dict],
    ) -> int:
        if tag is not None and self.has(tag):
            return 0
        self.schema = self.schema or df.schema
        with self.journal.change() as marker:
            old_folders = self._folders()
            new_folders = self._write(df)
            marker.folders[self.name] = combine_folders(old_folders, new_folders)
            marker.tags += [] if tag is None else [tag]
            self.journal.afterwards(lambda: self.on_change(self))
            self.journal.afterwards(lambda: self._release(spared=old_folders))
        return sum(new_folders.values())

    def _compacted(self, folders: dict[str, int]) -> dict[str, int]:
        """Limit the folder count by compacting the newest with those of similar size, for low write amplification."""
        if len(folders) <= PARTS_BEFORE_COMPACTION:
            return folders
        names = list(folders)
        row_counts = list(folders.values())
        start = len(names) - 2
        while start and row_counts[start - 1] <= 2 * sum(row_counts[start:]):
            start -= 1
        return dict(zip(names[:start], row_counts)) | self._write(
            self._scan(names[start:])
        )

    def _release(self, spared: Collection[str] = ()) -> None:
        """Delete this application's unreferenced folders, except `spared`, so long runs do not accumulate versions."""
        owned = _owned_folders[self.path]
        for name in owned.keys() - self._folders().keys() - set(spared):
            owned.pop(name).remove()

    def _drop_history(self) -> None:
        self._release()
        for name in sorted(
            set(files.list_names(self.spark, self._path())) - self._folders().keys()
        ):
            files.log_obsolete_folder(self.spark, self._path(name))


class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the highest version per key, regardless of arrival order.

    `merge` writes each batch as a delta, at a cost that depends only on the batch, and `read` resolves the
    versions. Deltas are periodically compacted into the base table to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[Column | str],
        parts_before_compaction: int = PARTS_BEFORE_COMPACTION,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.version = version
        self.parts_before_compaction = parts_before_compaction

    def read(self) -> DataFrame:
        """Return the row with the highest version for each key."""
        folders = list(self._folders())
        base_df = self._scan(folders[:1])
        return (
            upsert(base_df, self._scan(folders[1:]), self.key, self.version)
            if folders[1:]
            else base_df
        )

    def merge(
        self, changes: DataFrame, tag: str | None = None, compact: bool = False
    ) -> None:
        """Upsert a batch of changes. With `compact`, rewrite the whole table immediately."""
        folders = list(self._folders())
        changes = changes.selectExpr(*self.schema.names)
        if compact or len(folders) > self.parts_before_compaction:
            changes = self._scan(folders[1:]).union(changes)
            self.publish(
                upsert(self._scan(folders[:1]), changes, self.key, self.version), tag
            )
        else:
            self._commit(
                latest_per_key(changes, self.key, self.version),
                tag,
                lambda old, new: old | new,
            )

    def plain_folder(self) -> str:
        """Return a single plain Parquet folder with the current rows, compacting any pending deltas first."""
        if len(self._folders()) > 1:
            self.publish(self.read())
        return super().plain_folder()


class Store:
    """The root folder of a job's tables and files, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """The path of an entry below the root."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"Not the name of an entry below the root: {name!r}")
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        journal: CommitLog | None = None,
    ) -> Table:
        """Return the named table. Without a schema, it can also read output written by `save`."""
        return Table(self.spark, self.path(name), schema, journal)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        version: Sequence[Column | str],
    ) -> KeyedTable:
        """Return the named table as a `KeyedTable`, which is read and upserted by key."""
        return KeyedTable(self.spark, self.path(name), schema, key, version)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named plain Parquet folder with `df` and return a DataFrame that reads it back."""
        write_counted(df, self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
