"""Tests for table storage and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reviewloom import files, scratch
from reviewloom.schemas import LONG, schema_of
from reviewloom.sources import store
from reviewloom.sources.store import KeyedTable
from tests.helpers import assert_rows, stops, table


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(100).select(
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )


def test_overwrite_replaces_files_and_commits(spark, warehouse):
    numbers_table = warehouse.table("numbers")
    numbers_table.overwrite(spark.range(3))
    numbers_table.append(spark.range(3, 5), "delivery")
    assert numbers_table.overwrite(spark.range(10, 12)) == 2
    assert (
        ids(numbers_table.read())
        == ids(spark.read.parquet(numbers_table.plain_folder()))
        == [10, 11]
    )
    assert not numbers_table.has("delivery")


def test_replaced_files_are_recoverable(spark, warehouse):
    existing_dir = Path(warehouse.path("numbers"))
    existing_dir.mkdir(parents=True)
    (existing_dir / "notes.txt").write_text("keep me")
    warehouse.save("numbers", spark.range(2))
    assert not (existing_dir / "notes.txt").exists()
    assert [
        path.read_text()
        for path in Path(warehouse.root, files.REPLACED_FOLDER).rglob("notes.txt")
    ] == ["keep me"]


def test_read_raises_if_data_files_have_no_journal(spark, warehouse):
    spark.range(2).write.parquet(warehouse.path("numbers"))
    with pytest.raises(FileNotFoundError, match="no journal"):
        warehouse.table("numbers", schema_of(id=LONG)).read()


def test_append_is_idempotent_per_tag_across_runs(spark, warehouse):
    assert warehouse.table("numbers").append(spark.range(2), "2024-01-01") == 2
    assert warehouse.table("numbers").append(spark.range(2), "2024-01-01") == 0
    assert warehouse.table("numbers").append(spark.range(2), "2024-01-02") == 2
    assert ids(warehouse.table("numbers").read()) == [0, 0, 1, 1]


@pytest.mark.parametrize("change", ["overwrite", "append", "publish"])
def test_failed_write_leaves_table_unchanged(spark, warehouse, change):
    numbers_table = warehouse.table("numbers")
    numbers_table.overwrite(spark.range(3))
    tag_args = [] if change == "overwrite" else ["batch"]
    with pytest.raises(Exception, match="stop"):
        getattr(numbers_table, change)(make_failing_df(spark), *tag_args)
    assert ids(warehouse.table("numbers").read()) == [0, 1, 2]
    assert (
        getattr(numbers_table, change)(
            numbers_table.read().selectExpr("id + 10 AS id"), *tag_args
        )
        == 3
    )
    assert ids(numbers_table.read())[-3:] == [10, 11, 12]


@pytest.mark.parametrize("kind", ["table", "result"])
def test_rebuild_is_atomic_at_every_failure_point(spark, warehouse, monkeypatch, kind):
    def rebuild(num_rows):
        df = spark.range(num_rows)
        (
            warehouse.table("numbers").overwrite(df)
            if kind == "table"
            else warehouse.save("numbers", df)
        )

    row_counts = []
    for failure_point in stops(monkeypatch):
        rebuild(2)
        with failure_point:
            rebuild(3)
        row_counts.append(warehouse.table("numbers").read().count())
    assert row_counts[0] == 2 and set(row_counts[1:]) == {3}


def test_cleanup_removes_only_superseded_versions_from_same_run(
    spark, warehouse, caplog
):
    def get_version_row_counts():
        return sorted(
            spark.read.parquet(str(path)).count()
            for path in Path(numbers_table.path, "_versions").iterdir()
        )

    numbers_table = warehouse.table("numbers")
    numbers_table.publish(spark.range(1))
    previous_run_dir = numbers_table.plain_folder()
    store._owned_folders.pop(numbers_table.path)
    for num_rows in range(2, 6):
        numbers_table.publish(spark.range(num_rows), f"size{num_rows}")
    assert get_version_row_counts() == [1, 4, 5]
    assert numbers_table.has("size2")

    warehouse.table("numbers").overwrite(spark.range(6))
    assert get_version_row_counts() == [1, 6]
    assert [
        message
        for message in caplog.messages
        if previous_run_dir in message and message.endswith("bytes)")
    ]


def test_repeated_appends_are_compacted_without_listing_markers(
    spark, warehouse, monkeypatch
):
    numbers_table = warehouse.table("numbers", schema_of(id=LONG))
    rows_written = []
    original_write = store.write_counted
    monkeypatch.setattr(
        store,
        "write_counted",
        lambda *args: rows_written.append(original_write(*args)) or rows_written[-1],
    )
    monkeypatch.setattr(files, "list_names", None)
    for batch_id in range(200):
        numbers_table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    assert ids(numbers_table.read()) == list(range(200))
    assert (
        len({Path(path).parent for path in numbers_table.read().inputFiles()})
        <= store.PARTS_BEFORE_COMPACTION
    )
    assert sum(rows_written) <= 4 * 200


def test_keyed_table_resolves_versions_before_and_after_compaction(spark, warehouse):
    schema = schema_of(id=LONG, version=LONG)
    keyed_table = KeyedTable(
        spark,
        warehouse.path("keyed"),
        schema,
        ["id"],
        ["version"],
        parts_before_compaction=2,
    )
    assert keyed_table.read().count() == 0
    latest_versions = {}
    for batch in (
        [(1, 5), (2, 1)],
        [(1, 3), (3, 1)],
        [(2, 9), (2, 2)],
        [(2, 4), (3, 2)],
    ):
        keyed_table.merge(table(spark, schema, batch))
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0))
        assert_rows(keyed_table.read(), latest_versions.items())


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/etc"])
def test_warehouse_rejects_paths_not_below_root(warehouse, name):
    with pytest.raises(ValueError, match="below the root"):
        warehouse.path(name)


def test_intermediate_tables_use_checkpoint_dir_with_scoped_cleanup(spark):
    long_lived_df = scratch.materialize_to_parquet(spark.range(5))
    with scratch.short_lived_tables():
        short_lived_df = scratch.materialize_to_parquet(spark.range(5))
    paths = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (long_lived_df, short_lived_df)
    ]
    assert paths[0].is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
    assert [path.exists() for path in paths] == [True, False]


def test_cluster_requires_configured_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=mock_context, conf={})
        )
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert scratch.get_checkpoint_folder(configured_session) == "hdfs:///scratch"
