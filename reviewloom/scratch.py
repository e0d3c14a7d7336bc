"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is held only on an executor, so losing one never loses an intermediate result.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reviewloom import files

_RUN_FOLDER = f"reviewloom-{uuid.uuid4().hex}"

_scoped_folders: ContextVar[list[files.OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or active_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reviewloom-")
    if not active_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint folder. Data written there is kept until the application exits."""
    run_folder = f"{get_checkpoint_folder(spark)}/{_RUN_FOLDER}"
    files.make_temporary_folder(spark, run_folder)
    return f"{run_folder}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Use for narrow or aggregated results that are reread in full."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the named aggregates over it in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


def materialize_to_parquet(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back. Use for large results that need predicate pushdown or column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    if (temp_folders := _scoped_folders.get()) is not None:
        temp_folders.append(files.OwnedFolder(spark, path))
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables created by `materialize_to_parquet` in this block on exit, instead of at application shutdown."""
    temp_folders: list[files.OwnedFolder] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
