"""Tests that sharding balances shard sizes, preserves all rows and assigns contiguous slots."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from reviewloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_corpus,
    edge_case_texts,
    generate_text,
    with_colliding_columns,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shard_sizes_are_balanced_with_skewed_input(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "20"})
    rng = random.Random(13)
    random_texts = [
        generate_text(rng, rng.randrange(1, 20), 10**6) for _ in range(4000)
    ]
    texts = [
        (n, "the same text again and again" if n % 3 == 0 else rng.choice(random_texts))
        for n in range(12_000)
    ]
    docs_df = make_corpus(spark, texts)
    sharded_df = assign_shards(docs_df, 7, tolerance=0.01)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    shards = group_by_shard(sharded_df.collect())
    mean_size = sum(len(text) + 16 for _, text in texts) / 7
    assert all(
        abs(sum(row.size for row in shards[shard]) - mean_size) <= 0.01 * mean_size
        for shard in range(7)
    )
    shard_count_by_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert {text for text, count in shard_count_by_text.items() if count > 1} == {
        texts[0][1]
    }

    write_shards(docs_df.repartition(3), str(tmp_path / "shards"), 7, tolerance=0.01)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(written_df.collect()) == sorted(
        row for shard_rows in shards.values() for row in shard_rows
    )


def test_edge_case_rows_with_more_shards_than_rows(spark):
    docs_df = with_colliding_columns(make_corpus(spark, edge_case_texts())).selectExpr(
        "*", "'stale' AS shard", "'stale' AS size"
    )
    rows = assign_shards(docs_df, 40).collect()
    assert set(group_by_shard(rows)) <= set(range(40))
    expected = Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in edge_case_texts()
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    assert_colliding_columns_preserved(rows)


def test_empty_corpus(spark):
    assert assign_shards(make_corpus(spark, []), 3).collect() == []
