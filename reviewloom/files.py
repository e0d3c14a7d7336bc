"""File system operations that PySpark does not expose. They work on any Hadoop-compatible URI.

The library, including this module, only deletes files written by the running application.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise if an input folder is missing, so it is not mistaken for an empty delivery."""
    recover_interrupted_replace(spark, folder)
    if not exists(spark, folder):
        raise FileNotFoundError(f"Input folder not found: {folder}")


def depth(spark: SparkSession, folder: str) -> int:
    """Return the number of components in a folder's absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the dotfiles in a folder, excluding the file system's checksum files."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/.?*")
    return [
        status.getPath().getName()
        for status in fs.globStatus(hadoop_path) or []
        if status.isFile()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to `target`, which must not exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def log_obsolete_folder(spark: SparkSession, path: str) -> None:
    """Log an obsolete folder and how much space deleting it would free."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    log.warning(
        "Left behind and no longer read: %s (%d bytes)",
        path,
        fs.getContentSummary(hadoop_path).getLength(),
    )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused output path whose contents replace `folder` when the block exits.

    Existing data stays readable during the write and is left intact if the block fails. On success it is moved
    to a sibling `_replaced` folder, so a bad delivery or a mistyped path can be rolled back. A marker file commits
    the swap: if an interruption leaves the folder missing, `recover_interrupted_replace` completes it.
    """
    recover_interrupted_replace(spark, folder)
    if not exists(spark, folder):
        yield folder
        return
    parent, name = _split_path(spark, folder)
    versioned_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    yield f"{parent}/_incoming/{versioned_name}"
    write_text_file(spark, f"{parent}/_incoming/{name}.next", versioned_name)
    move(spark, folder, f"{parent}/{REPLACED_FOLDER}/{versioned_name}")
    recover_interrupted_replace(spark, folder)
    log_obsolete_folder(spark, f"{parent}/{REPLACED_FOLDER}/{versioned_name}")


def recover_interrupted_replace(spark: SparkSession, folder: str) -> None:
    """Move the staged data into place if an incomplete replace left `folder` missing."""
    if not exists(spark, folder):
        parent, name = _split_path(spark, folder)
        versioned_name = read_text_file(spark, f"{parent}/_incoming/{name}.next")
        if versioned_name and exists(spark, f"{parent}/_incoming/{versioned_name}"):
            move(spark, f"{parent}/_incoming/{versioned_name}", folder)


def _split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString(), hadoop_path.getName()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not (
        fs.mkdirs(fs.makeQualified(target_path).getParent())
        and fs.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


class OwnedFolder:
    """A folder that this run can safely delete, because its path did not exist when the run claimed it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. No-op if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
